"""Token counts of sections, from one encoding of each whole document.

Encoding sections one by one gives other counts than the document has, since a
token may reach across a border. Here each document is encoded once. A byte-level
token stands for a fixed number of bytes, so running sums give every token's span,
and the spans are matched with the sections by position. A token that lies in two
sections or more counts for the one that holds most of its bytes; of equals, for
the first.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.text import column_bytes, text_blocks
from daybook.llm.tokens import share_tokenizer, word_tokenizer


def token_bytes(definition: str) -> np.ndarray:
    """Bytes that each id of a byte-level tokenizer stands for."""
    parts = json.loads(definition)
    lengths = {number: len(token) for token, number in parts["model"]["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in parts["added_tokens"]}
    sizes = np.zeros(max(lengths) + 1, np.int64)
    sizes[list(lengths)] = list(lengths.values())
    return sizes


def attribute_tokens(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The section of each token: ``ends`` and ``borders`` are where tokens and sections end, from byte 0 on.

    A section may be empty; none of them gets a token.
    """
    starts = np.r_[0, ends[:-1]]
    first = np.searchsorted(borders, starts, side="right")
    last = np.searchsorted(borders, ends, side="left")
    chosen = first.copy()
    crossing = np.flatnonzero(last > first)
    held = lambda tokens, sections: np.minimum(borders[sections], ends[tokens]) - np.maximum(
        np.where(sections > 0, borders[sections - 1], 0), starts[tokens]
    )
    most = held(crossing, first[crossing])
    for step in range(1, int((last - first).max(initial=0)) + 1):
        reaches = first[crossing] + step <= last[crossing]
        crossing, most = crossing[reaches], most[reaches]
        share = held(crossing, first[crossing] + step)
        more = share > most
        chosen[crossing[more]] = first[crossing[more]] + step
        most = np.maximum(most, share)
    return chosen


def section_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each line of each document (``doc_id, text``): ``doc_id, n_tokens, section_tokens``.

    A section is a line with its line break. ``section_tokens`` has the count of
    each section in order and adds up to ``n_tokens``, the document's own count. An
    empty or null text has no sections. Repeated rows each get a row. An empty table
    gives an empty result.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def count(batches):
        known = word_tokenizer(shared.value)
        sizes = token_bytes(shared.value)
        for block in text_blocks(batches, block_bytes=8 << 20):
            offsets, data = column_bytes(block.column("text"))
            ids, edges = known.encode(offsets, data)
            # Documents end sections too, and no token reaches past its document.
            borders = np.unique(np.r_[np.flatnonzero(data == 10) + 1, offsets[1:][offsets[1:] > 0]])
            sections = attribute_tokens(np.cumsum(sizes[ids]), borders)
            counts = np.bincount(sections, minlength=len(borders))
            of_doc = np.r_[0, np.searchsorted(borders, offsets[1:], side="right")]
            yield pa.record_batch(
                [
                    block.column("doc_id"),
                    pa.array(np.diff(edges)),
                    pa.ListArray.from_arrays(pa.array(of_doc, pa.int32()), pa.array(counts, pa.int64())),
                ],
                names=["doc_id", "n_tokens", "section_tokens"],
            )
        known.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_tokens long, section_tokens array<long>"
    )
