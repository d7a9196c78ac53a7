"""Passages that documents share, found without moving every passage.

A window is a run of ``size`` units (bytes or words) of one text. In each window
one short run of units, the window's anchor, has the smallest hash; equal windows
have equal anchors in the same place. Consecutive windows mostly keep their
anchor, so they form a segment, and a text has one segment for a dozen windows or
more. That gives four steps:

1. Blocks of documents are staged once, compressed.
2. Each block asks which of its anchors occur anywhere else. Only hashes travel.
3. Segments with such an anchor travel as strings to where equal anchors meet.
   Windows are compared there by their text, and each learns whether it also
   starts in a document with a smaller ``doc_id``.
4. The answers go back to their blocks.

A block settles equal segments of its own documents first and sends one of them,
so a passage that a third of all documents hold travels once for each block. Where
segments of all blocks meet, equal ones are settled the same way, and only the
windows of different segments are sorted.
Where such a passage begins and ends, though, windows also hold each document's
own text and all differ. An anchor with more segments than one task should hold
is therefore split: its windows travel singly, dealt by a hash of their whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.llm.text import column_bytes, gram_hashes, ranges, span_bytes, span_hashes, text_blocks
from daybook.sources.workspace import stage

#: Hashes that one task compares.
HASHES_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Units:
    """Texts as units: a hash of each, where each begins and ends in ``data``, and each text's first unit."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``size`` units, with anchors of ``anchor`` units.

    ``keys`` gives segments the number by which they are sorted into buckets; equal
    anchors need equal keys. ``seen_before`` takes a bucket's segments, sorted by
    key, and tells for each window whether a smaller ``doc_id`` holds it.
    """

    size: int
    anchor: int
    units: Callable[[np.ndarray, np.ndarray], Units]
    keys: Callable[[Units, "Segments"], np.ndarray]
    seen_before: Callable[["Arrived"], np.ndarray]


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows with one anchor: their text, first window, number, and the anchor's hash and place."""

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Arrived:
    """Segments that share a bucket: key, text, its windows, the anchor's place in it, and the document."""

    keys: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    docs: np.ndarray


def segments(units: Units, windows: Windows) -> Segments:
    """All segments of a block of texts."""
    grams = gram_hashes(units.hashes, windows.anchor)
    width = windows.size - windows.anchor + 1
    n = np.maximum(np.diff(units.rows) - windows.size + 1, 0)
    if not n.sum():
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none.astype(np.uint64), none)
    # The hash leads and the place follows: of equal hashes the first one counts.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    least = least.astype(np.uint32)
    # A text's last units begin no window, so windows of two texts are never neighbours.
    whole = np.repeat(np.tile([True, False], len(n)), np.stack([n, np.diff(units.rows) - n], axis=1).ravel())[: len(least)]
    begins, ends = whole.copy(), whole.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    ends[:-1] &= begins[1:] | ~whole[1:]
    firsts = np.flatnonzero(begins)
    places = least[firsts].astype(np.int64)
    rows = np.searchsorted(units.rows, firsts, side="right") - 1
    return Segments(rows, firsts, np.flatnonzero(ends) + 1 - firsts, grams[places], places)


def stage_blocks(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (``doc_id, text`` and ``carry``) as a staged table of compressed blocks, ``block, size, data``."""

    def pack(batches):
        block = TaskContext.get().partitionId() << 32
        for rows in text_blocks(batches):
            size = int(column_bytes(rows.column("text"))[0][-1])
            yield pa.record_batch([pa.array([block]), pa.array([size]), pa.array([pack_rows(rows)])], names=["block", "size", "data"])
            block += 1

    packed = docs.select(F.col("doc_id").cast("long"), "text", *carry).mapInArrow(pack, "block long, size long, data binary")
    return stage(packed, "blocks")


def unpack_block(data: bytes) -> pa.RecordBatch:
    """The documents of a block."""
    return pa.ipc.open_stream(data).read_next_batch()


def _each_row(batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _short(hashes: np.ndarray) -> np.ndarray:
    """Hashes without their last two bytes, which don't travel; a chance match only costs a comparison."""
    return hashes & np.uint64(0xFFFFFFFFFFFF0000)


def _buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal ranges of hashes begins and ends in the sorted ``hashes``."""
    edges = np.array([(i << 64) // n for i in range(n)], np.uint64)
    return np.r_[np.searchsorted(hashes, edges), len(hashes)]


def _frequent(asked: list[np.ndarray], extra: list[np.ndarray], every: np.ndarray, most: int) -> np.ndarray:
    """Hashes that occur more than ``most`` times: once for each block in ``every``, and ``extra`` times in a block."""
    values, place = np.unique(np.concatenate([h[n > 0] for h, n in zip(asked, extra)]), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([n[n > 0] for n in extra]), minlength=len(values))
    totals += np.searchsorted(every, values, side="right") - np.searchsorted(every, values)
    return np.union1d(values[totals > most], every[most:][every[most:] == every[: max(len(every) - most, 0)]])


def shared_hashes(
    blocks: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], per_byte: float, most: int | None = None
) -> DataFrame:
    """Which of each block's hashes occur more than once in the corpus: ``block, shared``.

    ``hashes`` gives a block's hashes, about ``per_byte`` for a byte of text.
    ``shared`` is a bit for each distinct hash of the block in ascending order, in
    one piece for each bucket. With ``most``, a piece also names those of its hashes
    that occur more often than that.
    """
    total = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n = int(total * per_byte) // HASHES_PER_BUCKET + 1

    def ask(batches):
        for row in _each_row(batches):
            found, counts = np.unique(_short(hashes(unpack_block(row["data"]))), return_counts=True)
            cuts = _buckets(found, n)
            pieces = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            yield pa.record_batch(
                [
                    pa.array([i for i, _, _ in pieces], pa.int32()),
                    pa.array([row["block"]] * len(pieces), pa.int64()),
                    pa.array([found[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for _, a, b in pieces], pa.binary()),
                    pa.array([np.packbits(counts[a:b] > 1).tobytes() for _, a, b in pieces], pa.binary()),
                    pa.array([(counts[a:b][counts[a:b] > 1] - 1).astype("<u4").tobytes() if most else b"" for _, a, b in pieces], pa.binary()),
                ],
                names=["bucket", "block", "hashes", "again", "extra"],
            )

    def answer(table: pa.Table) -> pa.Table:
        asked = []
        for sent in table.column("hashes"):
            whole = np.zeros((len(sent.as_py()) // 6, 8), np.uint8)
            whole[:, 2:] = np.frombuffer(sent.as_py(), np.uint8).reshape(-1, 6)
            asked.append(whole.view("<u8").ravel())
        again = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(h)) for x, h in zip(table.column("again"), asked)]
        every = np.sort(np.concatenate(asked))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        often = np.zeros(0, np.uint64)
        if most:
            extra = [np.zeros(len(h), np.int64) for h in asked]
            for counts, flags, sent in zip(extra, again, table.column("extra")):
                counts[flags > 0] = np.frombuffer(sent.as_py(), "<u4")
            often = _frequent(asked, extra, every, most)
        frequent = [own[np.isin(own, often)].astype("<u8").tobytes() if len(often) else b"" for own in asked]
        answers = []
        for own, repeated in zip(asked, again):
            place = np.minimum(np.searchsorted(twice, own), max(len(twice) - 1, 0))
            elsewhere = twice[place] == own if len(twice) else np.zeros(len(own), bool)
            answers.append(np.packbits(elsewhere | (repeated > 0)).tobytes())
        return pa.table(
            {
                "block": table.column("block"),
                "bucket": table.column("bucket"),
                "bits": pa.array(answers, pa.binary()),
                "frequent": pa.array(frequent, pa.binary()),
            }
        )

    asked = blocks.select("block", "data").mapInArrow(ask, "bucket int, block long, hashes binary, again binary, extra binary")
    answered = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket int, bits binary, frequent binary")
    return answered.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "bits", "frequent"))).alias("shared")).withColumn("buckets", F.lit(n))


def shared_flags(hashes: np.ndarray, shared: list[dict], buckets: int) -> np.ndarray:
    """For each hash of a block, whether :func:`shared_hashes` found it anywhere else."""
    found, inverse = np.unique(_short(hashes), return_inverse=True)
    cuts = _buckets(found, buckets)
    flags = np.zeros(len(found), np.uint8)
    for piece in shared:
        a, b = cuts[piece["bucket"]], cuts[piece["bucket"] + 1]
        flags[a:b] = np.unpackbits(np.frombuffer(piece["bits"], np.uint8), count=b - a)
    return flags[inverse] > 0


def _single_windows(found: Segments, split: np.ndarray) -> Segments:
    """``found`` with each segment in ``split`` replaced by one segment for each of its windows."""
    pieces = np.where(split, found.counts, 1)
    of = np.repeat(np.arange(len(pieces)), pieces)
    firsts = found.firsts[of] + ranges(np.zeros(len(pieces), np.int64), pieces)
    counts = np.where(split, 1, found.counts)[of]
    return Segments(found.rows[of], firsts, counts, found.anchors[of], found.places[of])


#: Text of segments that one task compares.
SEGMENT_BYTES_PER_BUCKET = 4 << 20

#: Text of segments that a task gathers from its blocks before it sends them, so that each bucket gets few pieces.
SEGMENT_BYTES_AT_A_TIME = 24 << 20

_SHIPPED = pa.schema(
    [("key", pa.uint64()), ("text", pa.large_binary()), ("count", pa.int32()), ("place", pa.int32())]
    + [("doc", pa.int64()), ("block", pa.int64()), ("row", pa.int32()), ("first", pa.int32())]
)


def _pieces(gathered: list[tuple[np.ndarray, pa.RecordBatch]]) -> pa.RecordBatch:
    """One piece for each bucket (``bucket, block, data``; no block) from several blocks' segments, each sorted by the buckets beside them."""
    names = np.unique(np.concatenate([buckets for buckets, _ in gathered]))
    cuts = np.stack([np.r_[np.searchsorted(buckets, names), len(buckets)] for buckets, _ in gathered])
    data = []
    for i in range(len(names)):
        own = [sent.slice(a, b - a) for (_, sent), a, b in zip(gathered, cuts[:, i], cuts[:, i + 1]) if a < b]
        data.append(pack_rows(pa.concat_batches(own)))
    return pa.record_batch([pa.array(names, pa.int32()), pa.nulls(len(names), pa.int64()), pa.array(data, pa.binary())], names=["bucket", "block", "data"])


def held_earlier(texts: pa.Array, docs: np.ndarray) -> np.ndarray:
    """Which segments a smaller document holds as a whole, so that all their windows are settled."""
    same = texts.dictionary_encode().indices.to_numpy()
    least = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, same, docs)
    return docs > least[same]


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """``batch`` compressed, for :func:`unpack_block`."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _candidates(row: dict, windows: Windows) -> tuple[pa.RecordBatch, Units, Segments]:
    """A block's documents and those of its segments whose anchor occurs elsewhere."""
    docs = unpack_block(row["data"])
    units = windows.units(*column_bytes(docs.column("text")))
    found = segments(units, windows)
    known = ~np.asarray(docs.column("doc_id").is_null())
    take = shared_flags(found.anchors, row["shared"], row["buckets"]) & known[found.rows]
    return docs, units, Segments(*(getattr(found, f)[take] for f in found.__dataclass_fields__))


def repeated_windows(blocks: DataFrame, windows: Windows, splitters: Callable[[DataFrame, int], np.ndarray]) -> DataFrame:
    """Windows that also start in a document with a smaller ``doc_id``: ``block, spans``.

    ``spans`` holds pieces of 32-bit triples: row in the block, first window, number
    of windows. ``splitters`` gives the borders of a number of buckets.
    """
    anchors = lambda docs: segments(windows.units(*column_bytes(docs.column("text"))), windows).anchors
    most = WINDOWS_AT_A_TIME // (windows.size - windows.anchor + 1)
    # Both joins of the blocks are left joins on the same columns, so Spark shuffles the blocks once.
    asking = blocks.select("block", "data").join(
        shared_hashes(blocks, anchors, 2 / (windows.size - windows.anchor), most), "block", "left"
    )
    total = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    borders = splitters(blocks, total // SEGMENT_BYTES_PER_BUCKET + 1)

    def ship(batches):
        gathered, size = [], 0
        for row in _each_row(batches):
            if row["shared"] is None:
                continue
            docs, units, found = _candidates(row, windows)
            if not len(found.rows):
                continue
            often = np.frombuffer(b"".join(piece["frequent"] for piece in row["shared"]), "<u8")
            if len(often):
                found = _single_windows(found, np.isin(_short(found.anchors), often))
            single = np.isin(_short(found.anchors), often)
            starts = units.starts[found.firsts]
            ends = units.ends[found.firsts + found.counts + windows.size - 2]
            ids = docs.column("doc_id").fill_null(0).to_numpy()[found.rows]
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                len(starts),
                [None, pa.py_buffer(np.r_[0, np.cumsum(ends - starts)]), pa.py_buffer(span_bytes(units.data, starts, ends))],
            )
            # Of equal segments, those of the smallest document travel; the others are settled.
            goes = ~held_earlier(texts, ids)
            first = found.firsts - units.rows[found.rows]
            settled = np.stack([found.rows, first, found.counts], axis=1)[~goes].astype("<i4").tobytes()
            keys = windows.keys(units, found)
            buckets = np.searchsorted(borders, keys, side="right")
            # A key that fills several buckets stands at several borders; its anchors are dealt among them.
            alike = np.maximum(buckets - np.searchsorted(borders, keys), 1)
            buckets -= (found.anchors % alike.astype(np.uint64)).astype(np.int64)
            if single.any():
                keys = np.where(single, span_hashes(units.data, starts, ends), keys)
                buckets = np.where(single, (keys % np.uint64(len(borders) + 1)).astype(np.int64), buckets)
            buckets = np.where(goes, buckets, -1)
            order = np.lexsort((keys, buckets))[np.count_nonzero(~goes) :]
            home = np.full(len(keys), row["block"])
            columns = [keys, texts, found.counts, found.places - found.firsts, ids, home, found.rows, first]
            sent = pa.record_batch(
                [c.take(pa.array(order)) if isinstance(c, pa.Array) else pa.array(c[order], f.type) for c, f in zip(columns, _SHIPPED)],
                schema=_SHIPPED,
            )
            gathered.append((buckets[order], sent))
            size += sent.nbytes
            if settled:
                yield pa.record_batch([pa.array(buckets[order[:1]], pa.int32()), pa.array([row["block"]]), pa.array([settled], pa.binary())], names=["bucket", "block", "data"])
            if size > SEGMENT_BYTES_AT_A_TIME:
                yield _pieces(gathered)
                gathered, size = [], 0
        if gathered:
            yield _pieces(gathered)

    def compare(table: pa.Table) -> pa.Table:
        # Rows with a block hold spans that it settled itself.
        settled = table.filter(pc.is_valid(table.column("block"))).select(["block", "data"]).rename_columns(["block", "spans"])
        every = pa.Table.from_batches([unpack_block(x.as_py()) for x in table.filter(pc.is_null(table.column("block"))).column("data")])
        gone = held_earlier(every.column("text").combine_chunks(), every.column("doc").to_numpy())
        whole = every.select(["block", "row", "first", "count"]).filter(pa.array(gone))
        every = every.filter(pa.array(~gone))
        order = np.argsort(every.column("key").to_numpy(), kind="stable")
        rows, firsts, counts = (every.column(c).to_numpy()[order] for c in ("row", "first", "count"))
        keys = every.column("key").to_numpy()[order]
        seen = []
        # Pieces end where a key ends, so equal windows are always in one piece.
        at = 0
        before = np.cumsum(counts)
        sizes = np.cumsum(pc.binary_length(every.column("text")).to_numpy()[order])
        while at < len(order):
            to = int(np.searchsorted(before, before[at] + WINDOWS_AT_A_TIME))
            to = min(to, int(np.searchsorted(sizes, sizes[at] + TEXT_AT_A_TIME)))
            to = int(np.searchsorted(keys, keys[min(to, len(keys) - 1)], side="right"))
            piece = every.take(pa.array(order[at:to]))
            offsets, data = column_bytes(piece.column("text").combine_chunks())
            seen.append(
                windows.seen_before(
                    Arrived(keys[at:to], offsets, data, counts[at:to], piece.column("place").to_numpy(), piece.column("doc").to_numpy())
                )
            )
            at = to
        seen = np.concatenate(seen)
        owner = np.repeat(np.arange(len(order)), counts)
        window = ranges(np.zeros(len(order), np.int64), counts)
        edge = np.r_[True, (owner[1:] != owner[:-1]) | (seen[1:] != seen[:-1])]
        begins = np.flatnonzero(edge)
        lengths = np.diff(np.r_[begins, len(seen)])
        begins, lengths = begins[seen[begins]], lengths[seen[begins]]
        spans = np.stack([rows[owner[begins]], firsts[owner[begins]] + window[begins], lengths], axis=1).astype("<i4")
        spans = np.r_[spans, np.stack([whole.column(c).to_numpy() for c in ("row", "first", "count")], axis=1)]
        home = np.r_[every.column("block").to_numpy()[order[owner[begins]]], whole.column("block").to_numpy()]
        by_home = np.argsort(home, kind="stable")
        blocks, firsts = np.unique(home[by_home], return_index=True)
        found = [part.tobytes() for part in np.split(spans[by_home], firsts[1:])] if len(blocks) else []
        return pa.concat_tables([settled, pa.table({"block": pa.array(blocks, pa.int64()), "spans": pa.array(found, pa.binary())})])

    shipped = asking.select("block", "data", "shared", "buckets").mapInArrow(ship, "bucket int, block long, data binary")
    compared = shipped.groupBy("bucket").applyInArrow(compare, "block long, spans binary")
    return compared.groupBy("block").agg(F.collect_list("spans").alias("spans"))


#: Windows compared at once, unless more share a key. An anchor that may have more is split.
WINDOWS_AT_A_TIME = 500_000

#: Bytes of their text, which is long where windows travel singly.
TEXT_AT_A_TIME = 16 << 20


def covered_units(spans: list[bytes] | None, rows: np.ndarray, size: int) -> np.ndarray:
    """For each unit of a block, whether one of the windows in ``spans`` covers it."""
    change = np.zeros(int(rows[-1]) + 1, np.int64)
    if spans:
        row, first, n = np.frombuffer(b"".join(spans), "<i4").reshape(-1, 3).T.astype(np.int64)
        np.add.at(change, rows[row] + first, 1)
        np.add.at(change, rows[row] + first + n + size - 1, -1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(blocks: DataFrame, spans: DataFrame, summarize: Callable[[pa.RecordBatch, list[bytes] | None], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """``summarize`` of each block's documents and spans."""

    def finish(batches):
        for row in _each_row(batches):
            yield summarize(unpack_block(row["data"]), row["spans"])

    return blocks.select("block", "data").join(spans, "block", "left").select("data", "spans").mapInArrow(finish, schema)
