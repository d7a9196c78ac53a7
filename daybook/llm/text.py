"""Whole columns of text as byte arrays, for work inside Arrow batches.

A word is a run of bytes other than the space and the control characters 9 to
13. In UTF-8 none of those occurs inside another character, so words can be
found and hashed on the bytes, for a whole batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at a time; longer single documents are handled whole.
BLOCK_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {}


def text_blocks(batches, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``block_bytes`` of text, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, _ = column_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the rows and all their UTF-8 bytes; a null is an empty text."""
    array = column.cast(pa.large_binary()) if column.type != pa.large_binary() else column
    if array.null_count:
        array = array.fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(array) + 1, offset=8 * array.offset)
    if data is None or offsets[0] == offsets[-1]:
        return offsets - offsets[0], np.zeros(0, np.uint8)
    data = np.frombuffer(data, dtype=np.uint8, count=int(offsets[-1] - offsets[0]), offset=int(offsets[0]))
    return offsets - offsets[0], data


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = n + (1 << 17)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all bits depend on all others."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each row where its words begin in that list."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same for equal bytes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_ODD, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_ODD_INVERSE, len(data))[starts])


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbours; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= np.uint64(_ODD)
        total += hashes[i : i + n]
    return mix(total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, np.int64) - before, lengths) + np.arange(int(lengths.sum()))


#: Spans copied at a time; their places take eight times the memory of their bytes, and more while they are made.
_SPANS_COPIED = 1 << 12


def span_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of every span, one span after another."""
    lengths = ends - starts
    bounds = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    copied = np.empty(bounds[-1], np.uint8)
    for at in range(0, len(starts), _SPANS_COPIED):
        some = slice(at, at + _SPANS_COPIED)
        copied[bounds[at] : bounds[min(at + _SPANS_COPIED, len(starts))]] = data[ranges(starts[some], lengths[some])]
    return copied
