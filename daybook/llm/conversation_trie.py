"""A trie of conversations: who shares which first turns, and how many tokens sharing saves.

Conversations are inserted in batches into a z-fast trie. Its compacted nodes are
hashed by one prefix each, that at the "two-fattest" depth of the edge above
them, which a binary search over depths can find without walking down. A batch's
edges are then expanded into one row per node, so that an opening shared by a
million conversations leaves each batch as a single row.

The nodes of all batches are added up by their prefix. Sums over subtrees need
no walk over the tree either: each node belongs to its smallest conversation,
and what a conversation owns is always the end of its path. So a subtree's sum is
what its top's owner has from there on, plus what all conversations own that leave
the paths of smaller ones further down.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.sources.workspace import stage

#: Turns that are inserted before the trie is emptied.
BATCH_TURNS = 200_000
#: Conversation ids written into one string before strings are joined.
IDS_PER_CHUNK = 10_000

#: Bytes of a prefix's hash, and that of the prefix without turns.
KEY = 16
ROOT = bytes(KEY)

_WORD = r"[^\x20\x09-\x0D]+"
_ROWS = "conv_id long, depth long, node binary, parent binary, words long, n_convs long, ends boolean"


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Path:
    """A conversation's prefixes as one string of hashes, and the words of its turns."""

    __slots__ = ("conv_id", "keys", "words", "owned_from")

    def __init__(self, conv_id: int, turns: Iterable[tuple[bytes, int]]):
        self.conv_id = conv_id
        self.keys = bytearray(ROOT)
        self.words = [0]
        for turn, words in turns:
            self.keys += md5(self.keys[-KEY:] + turn).digest()
            self.words.append(words)
        self.owned_from = len(self.words)

    def __getitem__(self, depth: int) -> bytes:
        return bytes(self.keys[KEY * depth : KEY * depth + KEY])

    @property
    def length(self) -> int:
        return len(self.words) - 1


class Node:
    """A compacted node: the depths above ``low`` up to ``high`` along the path that made it."""

    __slots__ = ("low", "high", "path", "parent", "members")

    def __init__(self, low: int, high: int, path: Path, parent: Node | None):
        self.low, self.high, self.path, self.parent, self.members = low, high, path, parent, 0

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.low, self.high)]


class ZFastTrie:
    """A trie of the paths of one batch, inserted in ascending order of their conversation."""

    def __init__(self, first: Path):
        self.root = Node(0, 0, first, None)
        first.owned_from = 0
        self.nodes = [self.root]
        self._by_handle: dict[bytes, Node] = {}
        self._by_first: dict[bytes, Node] = {}

    def _locate(self, path: Path) -> Node:
        """The deepest node found by handle whose whole edge the path follows."""
        found, low, high = self.root, 0, path.length
        while low < high:
            middle = two_fattest(low, high)
            node = self._by_handle.get(path[middle])
            if node is None:
                high = middle - 1
            elif node.high <= path.length and path[node.high] == node.path[node.high]:
                found, low = node, node.high
            else:
                # The path leaves within this node's edge.
                return node.parent
        return found

    def insert(self, path: Path) -> None:
        """Counts the path as ending at its last turn, with new nodes for turns that no other has."""
        above = self._locate(path)
        while above.high < path.length:
            below = self._by_first.get(path[above.high + 1])
            if below is None:
                path.owned_from = min(path.owned_from, above.high + 1)
                above = self._add(Node(above.high, path.length, path, above))
                break
            common = self._common(path, below)
            above = below if common == below.high else self._split(below, common)
        above.members += 1

    @staticmethod
    def _common(path: Path, node: Node) -> int:
        """How deep the path follows the node's edge, of which it shares the first turn."""
        low, high = node.low + 1, min(node.high, path.length)
        while low < high:
            middle = (low + high + 1) // 2
            if path[middle] == node.path[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self._by_handle[node.handle] = node
        self._by_first[node.path[node.low + 1]] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Parts an edge at ``depth`` and returns its upper half."""
        del self._by_handle[node.handle]
        upper = self._add(Node(node.low, depth, node.path, node.parent))
        node.low, node.parent = depth, upper
        self._by_handle[node.handle] = node
        self._by_first[node.path[depth + 1]] = node
        return upper

    def expand(self) -> Iterator[tuple[Path, int, int]]:
        """Every depth of every edge, with its path and the number of conversations that pass or end there."""
        for node in sorted(self.nodes, key=lambda node: -node.high):
            if node.parent:
                node.parent.members += node.members
            for depth in range(node.low + 1, node.high + 1) if node.parent else [0]:
                yield node.path, depth, node.members


def _batch_rows(paths: list[Path]) -> Iterator[tuple]:
    """Rows of a batch: all nodes on the path of each conversation that has any of its own, and all ends."""
    trie = ZFastTrie(paths[0])
    for path in paths:
        trie.insert(path)
    members = {(id(path), depth): n for path, depth, n in trie.expand()}
    for path in paths:
        last = path.length
        for depth in range(0 if path.owned_from <= last else last, last + 1):
            yield (
                path.conv_id,
                depth,
                path[depth],
                path[depth - 1] if depth else None,
                path.words[depth],
                members.get((id(path), depth), 0),
                depth == last,
            )


def _insert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of conversations, whose turns come in order; ``turn_hash`` is null for one without turns."""
    names = [part.split()[0] for part in _ROWS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]

    def emit(paths: list[Path]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _batch_rows(paths):
            rows.append(row)
            if len(rows) == 50_000:
                yield to_batch(rows)
                rows = []
        if rows:
            yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    paths, size = [], 0
    for conv_id, group in groupby(turns, key=lambda row: row[0]):
        path = Path(conv_id, ((turn, words) for _, turn, words in group if turn is not None))
        paths.append(path)
        size += path.length + 1
        if size > BATCH_TURNS:
            yield from emit(paths)
            paths, size = [], 0
    if paths:
        yield from emit(paths)


def _digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined in chunks first. A node's chunks then stream through its
    hash in order, so no row ever holds all ids of a node.
    """
    chunks = (
        ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "chunk")
        .select("node", "ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for node, group in groupby(rows, key=lambda row: row[0]):
            total = sha256()
            for i, (_, ids) in enumerate(group):
                total.update((b"," if i else b"") + ids.encode())
            found.append((node, total.hexdigest()))
            if len(found) == 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])

    return chunks.mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns come in the
    order of ``turn``, null first, and equal ones in any fixed order. A null role
    or text is empty. ``conversations`` may name further ids (``conv_id``), which
    then count as conversations without turns. Rows without ``conv_id`` belong
    to no conversation and are left out; an empty table has no nodes.

    A node is an opening of ``depth`` turns and has as ``conv_id`` the smallest
    conversation that starts with it. ``n_convs`` do, ``n_children`` are the
    openings one turn longer, and ``n_leaves`` the longest ones below it.
    ``saved_tokens`` are the words that need no second computation if the turns
    from this node on are shared. ``ends_sha256`` covers the ids of the
    conversations that are over here.
    """
    text = F.coalesce("text", F.lit(""))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.lit(1).alias("real"), F.col("turn").alias("turn")).alias("place"),
        F.unhex(F.concat(F.md5(F.coalesce("role", F.lit(""))), F.md5(text))).alias("turn_hash"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )
    if conversations is not None:
        place = F.lit(None).cast(hashed.schema["place"].dataType)
        bare = conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"),
            place.alias("place"),
            F.lit(None).cast("binary").alias("turn_hash"),
            F.lit(0).cast("long").alias("words"),
        )
        hashed = hashed.unionByName(bare)
    rows = stage(
        hashed.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place", "turn_hash")
        .select("conv_id", "turn_hash", "words")
        .mapInArrow(_insert_batches, _ROWS),
        "trie-rows",
    )

    merged = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("parent").alias("parent"),
        F.max("words").alias("words"),
        F.sum("n_convs").alias("n_convs"),
    )
    nodes = stage(merged, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = (
        nodes.join(children, "node", "left")
        .join(above, "parent", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    )
    # What the owner has from a node on.
    downwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    full = stage(
        full.withColumns({"own_leaves": F.sum("leaf").over(downwards), "own_saved": F.sum("saved").over(downwards)}),
        "trie-sums",
    )
    # What each conversation owns, for the nodes above that on its path.
    owned = full.groupBy("conv_id").agg(
        F.min("depth").alias("owned_from"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")
    )
    joined = (
        rows.select("conv_id", "depth", "node")
        .join(owned, "conv_id")
        .where(F.col("depth") < F.col("owned_from"))
        .groupBy("node")
        .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    )
    return (
        full.join(joined, "node", "left")
        .join(_digests(rows.where("ends").select("node", "conv_id")), "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            (F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
        )
    )
