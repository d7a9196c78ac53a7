"""Groups too large for one task: comparing their members, and joining linked ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.workspace import stage

#: Meetings of so many rows are compared many at once.
FEW = 32

#: Edges that a task turns into stars at once.
EDGES_AT_A_TIME = 1_000_000


def spread_pairs(rows: DataFrame, group: list[str], member: str, sizes: DataFrame, limit: int) -> DataFrame:
    """Deals the rows of each group out so that any two of them meet exactly once.

    ``sizes`` has each group's number of rows, ``n``. A group of more than
    ``limit`` rows falls into tiles by a hash of ``member``, and every two tiles
    meet. ``meeting`` names the meeting and ``tile`` a row's side in it: rows of one
    side are only to be compared with each other where there is one side.
    """
    tiles = F.ceil(F.col("n") / limit).cast("int")
    dealt = rows.join(sizes, group).withColumn("own", F.pmod(F.hash(member), tiles))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    sides = [f("own", "other") for f in (F.least, F.greatest)]
    return dealt.withColumns({"meeting": F.xxhash64(*group, *sides), "tile": F.col("own")}).drop("own", "other", "n")


def meetings(batches, key: str) -> Iterator[pa.RecordBatch]:
    """All rows of one key after another, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.concat_batches([*held, batch.slice(a, b - a)]) if held else batch.slice(a, b - a)
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.concat_batches(held)


def merge_labels(labels: np.ndarray, links: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """Gives linked members the same label, in place. ``links`` has a member and those it links with."""
    for one, others in links:
        joined = labels[others]
        joined = joined[joined != labels[one]]
        if len(joined):
            old = np.append(np.unique(joined), labels[one])
            labels[np.isin(labels, old)] = old.min()
    return labels


def stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Edges that join the same nodes as ``a, b``: one from each node to the smallest it is joined with."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = places[: len(a)], places[len(a) :]
    labels = np.arange(len(nodes))
    while len(one):
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        one, other = labels[one], labels[other]
        apart = one != other
        one, other = one[apart], other[apart]
    return star_edges(nodes, labels)


def _stars_of_batches(batches):
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > EDGES_AT_A_TIME:
            yield stars(*(np.concatenate([x.column(c).to_numpy() for x in held]) for c in ("a", "b")))
            held, rows = [], 0
    if rows:
        yield stars(*(np.concatenate([x.column(c).to_numpy() for x in held]) for c in ("a", "b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a, b``): the smallest node that links lead to.

    Every task first turns its share of the edges into stars. In each round every
    node then joins the neighbour that ranks first, unless it ranks first itself,
    and joined nodes become one. The smallest node ranks first in every other round,
    which settles stars at once. In between a hash of the round ranks them, so a
    constant share of the nodes goes, whatever the graph's shape.
    """

    def fewer(pairs: DataFrame) -> DataFrame:
        return stage(pairs.distinct().mapInArrow(_stars_of_batches, "a long, b long"), "edges")

    edges = fewer(edges.filter("a <> b").select("a", "b"))
    steps: list[DataFrame] = []
    rest = edges
    while not rest.isEmpty():
        rank = lambda node: F.xxhash64(F.col(node), F.lit(len(steps))) if len(steps) % 2 else F.col(node)
        both = rest.union(rest.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("to"))).alias("best"))
        parent = F.when(F.col("best.rank") < rank("a"), F.col("best.to")).otherwise(F.col("a"))
        parents = stage(best.select(F.col("a").alias("node"), parent.alias("label")), "parents")
        for _ in range(2):
            further = parents.select(F.col("node").alias("label"), F.col("label").alias("further"))
            parents = parents.join(further, "label").select("node", F.col("further").alias("label"))
        steps.append(parents := stage(parents, "labels"))
        side = lambda name: parents.select(F.col("node").alias(name), F.col("label").alias(f"{name}2"))
        rest = rest.join(side("a"), "a").join(side("b"), "b").filter("a2 <> b2")
        rest = fewer(rest.select(F.col("a2").alias("a"), F.col("b2").alias("b")))

    def follow(labels: DataFrame, step: DataFrame) -> DataFrame:
        step = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
        return labels.join(step, "label", "left").select("node", F.coalesce("next", "label").alias("label"))

    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = stage(reduce(follow, steps), "components")
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")


def star_edges(members: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """One edge from each member to the member whose place its label gives."""
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch([pa.array(members[moved]), pa.array(members[labels[moved]])], names=["a", "b"])


def link_groups(
    rows: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str = "a long, b long",
    compare_few: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Edges ``a, b`` (or rows of another ``schema``) that ``compare`` finds in each meeting of :func:`spread_pairs`.

    ``compare_few``, where given, takes many meetings of at most ``FEW`` rows at once.
    """

    def run(batches):
        found: list[pa.RecordBatch] = []

        def without_small(batches):
            for batch in batches:
                keys = batch.column("meeting").to_numpy()
                if not len(keys):
                    continue
                lengths = np.diff(np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)])
                small = lengths <= FEW
                # These may go on in the batches before and after.
                small[[0, -1]] = False
                small = np.repeat(small, lengths)
                if small.any():
                    found.append(compare_few(batch.filter(pa.array(small))))
                yield batch.filter(pa.array(~small))

        for group in meetings(without_small(batches) if compare_few else batches, "meeting"):
            if group.num_rows > 1 and (edges := compare(group)).num_rows:
                found.append(edges)
            if len(found) > 100:
                found = [pa.concat_batches(found)]
                if found[0].num_rows > 50_000:
                    yield found.pop()
        if found:
            yield pa.concat_batches(found)

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, schema)
