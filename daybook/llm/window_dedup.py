"""Removal of runs of words that an earlier document already holds.

Consecutive windows of :data:`WINDOW_WORDS` words that share a minimiser travel
as one packed string, their words joined by single spaces, to the bucket of that
minimiser. Sorting the bucket's windows brings equal ones together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.llm.repeats import (
    Arrived,
    Segments,
    Units,
    Windows,
    covered_units,
    repeated_windows,
    stage_blocks,
    without_repeats,
)
from daybook.llm.text import column_bytes, ranges, span_bytes, span_hashes, word_spans

WINDOW_WORDS = 50

MINIMISER_WORDS = 8


def _word_units(offsets: np.ndarray, data: np.ndarray) -> Units:
    """Words, with the text rewritten to have one space after each."""
    starts, ends, rows = word_spans(offsets, data)
    lengths = ends - starts
    packed_starts = np.cumsum(lengths + 1) - lengths - 1
    packed = np.full(int((lengths + 1).sum()), 32, np.uint8)
    packed[ranges(packed_starts, lengths)] = data[ranges(starts, lengths)]
    return Units(packed, span_hashes(data, starts, ends), packed_starts, packed_starts + lengths, rows)


def _minimisers(units: Units, found: Segments) -> np.ndarray:
    return found.anchors


def run_names(names: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` neighbours in ``names``, equal for equal runs alone.

    Sorting pairs of numbered runs numbers the runs of twice their length.
    """
    length = 1
    while length < size:
        step = min(length, size - length)
        pairs = names[:-step] * (names.max() + 1) + names[step:]
        names = np.unique(pairs, return_inverse=True)[1]
        length += step
    return names


def _seen_before(arrived: Arrived) -> np.ndarray:
    starts, ends, rows = word_spans(arrived.offsets, arrived.data)
    lengths = ends - starts
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(np.r_[0, np.cumsum(lengths)]), pa.py_buffer(span_bytes(arrived.data, starts, ends))],
    )
    names = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    windows = run_names(names, WINDOW_WORDS)[ranges(rows[:-1], arrived.counts)]
    docs = np.repeat(arrived.docs, arrived.counts)
    order = np.argsort(windows)
    run = np.flatnonzero(np.r_[True, np.diff(windows[order]) > 0])
    least = np.repeat(np.minimum.reduceat(docs[order], run), np.diff(np.r_[run, len(order)]))
    seen = np.empty(len(docs), bool)
    seen[order] = docs[order] > least
    return seen


WORDS = Windows(WINDOW_WORDS, MINIMISER_WORDS, _word_units, _minimisers, _seen_before)


def _hash_ranges(blocks: DataFrame, n: int) -> np.ndarray:
    return np.array([(i << 64) // n for i in range(1, n)], np.uint64)


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """What is left of each document (``doc_id, text``): ``doc_id, n_words, n_removed, kept``.

    Removed is every word in a window of 50 consecutive words that also starts in
    a document with a smaller ``doc_id``; ``kept`` joins the others by single
    spaces. A null text has no words. A document without ``doc_id`` stays whole and
    takes nothing from others; documents with equal ``doc_id`` don't affect each
    other. An empty table gives an empty result.
    """

    def finish(docs, spans):
        units = _word_units(*column_bytes(docs.column("text")))
        stays = np.flatnonzero(~covered_units(spans, units.rows, WINDOW_WORDS))
        lengths = units.ends[stays] - units.starts[stays] + 1
        kept = span_bytes(units.data, units.starts[stays], units.ends[stays] + 1)
        edges = np.searchsorted(stays, units.rows)
        bounds = np.r_[0, np.cumsum(lengths)][edges]
        text = kept.tobytes()
        return pa.record_batch(
            [
                docs.column("doc_id"),
                pa.array(np.diff(units.rows)),
                pa.array(np.diff(units.rows) - np.diff(edges)),
                pa.array([text[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )

    blocks = stage_blocks(docs)
    spans = repeated_windows(blocks, WORDS, _hash_ranges)
    return without_repeats(blocks, spans, finish, "doc_id long, n_words long, n_removed long, kept string")
