"""Best-fit packing of tokenized documents into sequences of a fixed size.

Best-fit decreasing takes pieces from long to short and puts each into the open
sequence with the least room that still holds it. What it does depends only on
how many pieces there are of each length, and pieces of one length are alike.
So the placement is worked out on that table of at most ``capacity`` rows, for
whole runs of equal pieces at a time, and every piece then finds its place by its
number among the pieces of its length. No task ever sees all pieces.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.tokens import encode_blocks, id_checksums, share_tokenizer
from daybook.sources.workspace import stage


class RoomTree:
    """Segment tree over the rooms 0 to ``capacity`` that open sequences have left."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._used = [0] * (2 * self._leaves)

    def add(self, room: int, sequences: int) -> None:
        node = room + self._leaves
        while node:
            self._used[node] += sequences
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of ``length`` or more that any open sequence has."""
        node = length + self._leaves
        while not self._used[node]:
            while node & 1:
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._used[2 * node] else 2 * node + 1
        return node - self._leaves


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    A row ``(length, first, sequence, each, offset)`` says: from number
    ``first`` on, pieces of that length go ``each`` to a sequence, beginning
    with ``sequence``, one behind another from ``offset``. It holds up to the
    next row's first number.
    """
    tree, open_runs, places, next_sequence = RoomTree(capacity), {}, [], 0

    def keep(room: int, sequence: int, n: int) -> None:
        if n and room:
            open_runs.setdefault(room, []).append((sequence, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = tree.tightest(length)
            if room is None:
                room, n = capacity, -(-(total - done) // (capacity // length))
                sequence, next_sequence = next_sequence, next_sequence + n
            else:
                sequence, n = open_runs[room].pop()
                tree.add(room, -n)
            # One after another, pieces fill a sequence up before they touch the next.
            each = room // length
            full = min(n, (total - done) // each)
            places.append((length, done, sequence, each, capacity - room))
            keep(room - each * length, sequence, full)
            done += full * each
            if full < n:
                rest, done = total - done, total
                keep(room - rest * length, sequence + full, 1 if rest else 0)
                untouched = full + (1 if rest else 0)
                keep(room, sequence + untouched, n - untouched)
    return places


def cut_documents(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    Only a document of more than ``capacity`` ids is cut; all its pieces but the
    first are full. ``task`` and ``number`` say which of its task's pieces of
    that length a piece is.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches):
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for block, ids, offsets in encode_blocks(batches, shared.value, end_id):
            totals = np.diff(offsets)
            pieces = -(-totals // capacity)
            rows = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = (totals - (pieces - 1) * capacity)[rows]
            start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
            length = np.where(piece == 0, first, capacity)
            order = np.argsort(length, kind="stable")
            runs = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(rows), np.int64)
            number[order] = np.arange(len(rows)) - (np.cumsum(runs) - runs)[length[order]]
            number += seen[length]
            seen += runs
            begin = offsets[:-1][rows] + start
            yield pa.record_batch(
                [
                    block.column("doc_id").take(pa.array(rows)),
                    pa.array(piece, pa.int32()),
                    pa.array(start),
                    pa.array(length),
                    pa.array(id_checksums(ids, begin, begin + length)),
                    pa.array(np.full(len(rows), task, np.int32)),
                    pa.array(number),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    )


def pack_documents(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Packs all documents (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Every document ends with ``end_id``, so an empty or
    null text is a piece of one token. Repeated rows are packed once each; a null
    ``doc_id`` stays null. No documents give no rows.
    """
    pieces = stage(cut_documents(docs, capacity, end_id, tokenizer), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # At most ``capacity`` rows.
    counts = dict(pieces.groupBy("length").count().collect())
    places = np.array(sorted(best_fit_decreasing(counts, capacity)), np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def place(batches):
        lengths, firsts, sequences, each, offsets = shared.value.T
        keys = (lengths << 48) | firsts
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = np.searchsorted(keys, (length << 48) | number, side="right") - 1
            later = number - firsts[row]
            yield pa.record_batch(
                batch.columns[:5]
                + [pa.array(sequences[row] + later // each[row]), pa.array(offsets[row] + later % each[row] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    numbered = pieces.join(by_task, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number")
    )
    return numbered.mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
