"""Removal of byte strings that an earlier document already holds.

The suffixes that begin at anchors are sorted, which is enough to meet every
repeated string of :data:`STRING_BYTES` bytes: it holds an anchor, and equal
strings hold it in the same place. Splitters sampled from the suffixes' leading
bytes part them into ranges. In each range the strings around an anchor are
sorted by multikey quicksort, eight bytes at a time. Ranges meet between
different leading bytes; leading bytes that fill several ranges are dealt among
them by their anchors. So no run of equal strings crosses a border.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daybook.llm.repeats import (
    Arrived,
    Segments,
    Units,
    Windows,
    covered_units,
    repeated_windows,
    stage_blocks,
    unpack_block,
    without_repeats,
)
from daybook.llm.text import _BYTE_VALUES, column_bytes, ranges

STRING_BYTES = 50

ANCHOR_BYTES = 20

#: Leading bytes looked at to place the splitters, for each range.
SAMPLES_PER_RANGE = 200


def _byte_units(offsets: np.ndarray, data: np.ndarray) -> Units:
    places = np.arange(len(data))
    return Units(data, _BYTE_VALUES[data], places, places + 1, offsets)


def _leading(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each start on as a number that sorts as they do."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    # One overlapping number for each byte of the text; only those asked for are read.
    return np.ndarray(len(data) - 7, ">u8", np.ascontiguousarray(data), strides=(1,))[starts].astype(np.uint64)


def _suffix_keys(units: Units, found: Segments) -> np.ndarray:
    return _leading(units.data, found.places)


def multikey_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts the strings of :data:`STRING_BYTES` bytes at ``starts``, eight bytes at a time.

    Returns the order and, in that order, the number of each string's run of
    equals. Further bytes are read only of strings that all bytes before left equal.
    """
    first = _leading(data, starts)
    order = np.argsort(first)
    first = first[order]
    run = np.cumsum(np.r_[False, first[1:] != first[:-1]])
    for at in (*range(8, STRING_BYTES - 8, 8), STRING_BYTES - 8):
        same = run[1:] == run[:-1]
        tied = np.flatnonzero(np.r_[False, same] | np.r_[same, False])
        if not len(tied):
            break
        values = _leading(data, starts[order[tied]] + at)
        within = np.lexsort((values, run[tied]))
        order[tied] = order[tied][within]
        values = values[within]
        new = np.zeros(len(order), np.int64)
        new[tied[1:]] = (values[1:] != values[:-1]) & (run[tied[1:]] == run[tied[:-1]])
        run = run + np.cumsum(new)
    return order, run


def _seen_before(arrived: Arrived) -> np.ndarray:
    starts = ranges(arrived.offsets[:-1], arrived.counts)
    docs = np.repeat(arrived.docs, arrived.counts)
    order, run = multikey_runs(arrived.data, starts)
    least = np.minimum.reduceat(docs[order], np.flatnonzero(np.r_[True, run[1:] != run[:-1]]))
    seen = np.empty(len(docs), bool)
    seen[order] = docs[order] > least[run]
    return seen


STRINGS = Windows(STRING_BYTES, ANCHOR_BYTES, _byte_units, _suffix_keys, _seen_before)


def _splitters(blocks: DataFrame, n: int) -> np.ndarray:
    """Borders of ``n`` ranges with about equal numbers of suffixes, from a sample of all blocks."""
    per_block = max(1, SAMPLES_PER_RANGE * n // max(1, blocks.count()))

    def sample(batches):
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                offsets, text = column_bytes(unpack_block(data.as_py()).column("text"))
                if len(text) > 8:
                    starts = np.random.default_rng(block).integers(0, len(text) - 8, per_block)
                    yield pa.record_batch([pa.array(_leading(text, starts).view(np.int64))], names=["leading"])

    # The number of samples follows the number of ranges, not the text.
    leading = blocks.select("block", "data").mapInArrow(sample, "leading long").toPandas()["leading"].to_numpy()
    ordered = np.sort(leading.astype(np.int64).view(np.uint64))
    return ordered[np.arange(1, n) * len(ordered) // n] if len(ordered) else ordered


def _summary(docs: pa.RecordBatch, spans: list[bytes] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, data = column_bytes(docs.column("text"))
    return offsets, data, covered_units(spans, offsets, STRING_BYTES)


def remove_repeated_strings(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """What is left of each document (``doc_id, text``): ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Removed is every byte covered by a string of 50 bytes that also starts in a
    document with a smaller ``doc_id``. ``kept`` is binary, as a cut may part a
    character. A null text is empty. A document without ``doc_id`` stays whole and
    takes nothing from others; documents with equal ``doc_id`` don't affect each
    other. An empty table gives an empty result. Columns
    named in ``carry`` follow unchanged.
    """

    def finish(docs, spans):
        offsets, data, gone = _summary(docs, spans)
        kept = data[~gone]
        removed = np.r_[0, np.cumsum(gone)]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = gone[edges]
        bounds = offsets - removed[offsets]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(bounds), pa.py_buffer(kept)])
        return pa.record_batch(
            [
                docs.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array(np.diff(removed[offsets])),
                pa.array(np.diff(np.r_[0, np.cumsum(begins)][offsets])),
                texts.cast(pa.binary()),
                *map(docs.column, carry),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *carry],
        )

    blocks = stage_blocks(docs, carry)
    spans = repeated_windows(blocks, STRINGS, _splitters)
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    schema = StructType(schema.fields + [docs.schema[name] for name in carry])
    return without_repeats(blocks, spans, finish, schema)
