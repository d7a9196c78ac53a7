"""Token ids of whole texts, encoded once per distinct word of a block.

A byte-level tokenizer splits a text into words before it merges bytes, so equal
words always get equal ids. Each block of texts is cut where the tokenizer is
sure to cut as well, and only words that the process hasn't met go through it.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from daybook.llm.text import column_bytes, ranges, text_blocks

#: Distinct words that a process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

#: Words that the tokenizer's splitter surely leaves whole.
_PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[*range(9, 14), 32]] = True


def tokenizer_file(path: str | None = None) -> str:
    """The byte-level tokenizer's file: ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A tokenizer file's text, sent once to every executor."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _word_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Places where the tokenizer's own splitting is sure to begin a new word.

    These are the start of a text, a space after a visible character, anything
    else in ASCII after a letter, and a letter after a single line break.
    Letters here are those of ASCII and of the two-byte range that begins with
    0xC3; every other character is left to the tokenizer.
    """
    letter = _LETTER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter[:-1] |= accented
    letter[1:] |= accented
    ascii = data < 128
    visible = letter | (ascii & ~_SPACE[data])
    starts = np.zeros(len(data), bool)
    starts[1:] = (data[1:] == 32) & visible[:-1]
    starts[1:] |= letter[:-1] & ascii[1:] & ~letter[1:]
    starts[2:] |= letter[2:] & (data[1:-1] == 10) & visible[:-2]
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(starts)


class WordTokenizer:
    """Encodes blocks of texts exactly as the tokenizer encodes each text alone.

    Special marks such as ``<|endoftext|>`` inside a text get their own id, unless
    ``marks_are_text``.
    """

    def __init__(self, definition: str, marks_are_text: bool = False):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = marks_are_text
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        self._by_word = (
            parts["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter["add_prefix_space"]
            and all(token["special"] for token in parts["added_tokens"])
            and not any(token[rule] for token in parts["added_tokens"] for rule in ("single_word", "lstrip", "rstrip"))
        )
        # Of marks that begin at one place the longest counts.
        marks = sorted((token["content"].encode() for token in parts["added_tokens"]), key=len, reverse=True)
        self._marks = re.compile(b"|".join(map(re.escape, marks))) if marks and not marks_are_text else None
        # Byte-level models spell each byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        self._spelling = dict(zip(others, map(chr, range(256, 256 + len(others)))))
        self.forget()

    def forget(self) -> None:
        """Gives back the memory that remembered words take."""
        self._places: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode("utf-8") for word in words]
        ids: list[list[int]] = [[]] * len(words)
        others = []
        tokenize = self._tokenizer.model.tokenize
        for i, text in enumerate(texts):
            if self._by_word and _PLAIN(text):
                if text.isascii():
                    spelled = text.replace(" ", self._spelling[32])
                else:
                    spelled = words[i].decode("latin-1").translate(self._spelling)
                ids[i] = [token.id for token in tokenize(spelled)]
            else:
                others.append(i)
        encoded = self._tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)
        for i, found in zip(others, encoded):
            ids[i] = found.ids
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        ends = self._ends[-1] + np.cumsum([len(x) for x in ids])
        self._ends = np.concatenate([self._ends, ends])
        self._places.update(zip(words, range(len(self._places), len(self._places) + len(words))))

    def _mark_spans(self, offsets: np.ndarray, data: np.ndarray) -> list[tuple[int, int]]:
        """Where special marks begin and end."""
        text = data.tobytes() if self._marks else b""
        if not text or not self._marks.search(text):
            return []
        return [mark.span() for a, b in pairwise(offsets.tolist()) for mark in self._marks.finditer(text, a, b)]

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the offsets of each text in it."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self._by_word:
            starts = _word_starts(offsets, data)
            if marks := self._mark_spans(offsets, data):
                # A mark is one word, and the text between marks is split as if it stood alone.
                begins, ends = np.array(marks).T
                within = np.searchsorted(begins, starts, side="right") > np.searchsorted(ends, starts, side="right")
                starts = np.union1d(starts[~within], np.r_[begins, ends[ends < len(data)]])
        else:
            starts = np.unique(offsets[:-1][offsets[:-1] < len(data)])
        bounds = np.r_[starts, len(data)].astype(np.int64)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        ends, letters = column_bytes(words.dictionary)
        letters = letters.tobytes()
        distinct = [letters[a:b] for a, b in pairwise(ends.tolist())]
        if len(self._places) > REMEMBERED_WORDS:
            self.forget()
        if new := [word for word in distinct if word not in self._places]:
            self._learn(new)
        places = np.fromiter(map(self._places.__getitem__, distinct), np.int64, len(distinct))
        places = places[words.indices.to_numpy()]
        lengths = self._ends[places + 1] - self._ends[places]
        ids = self._ids[ranges(self._ends[places], lengths)]
        return ids, np.r_[0, np.cumsum(lengths)][np.searchsorted(starts, offsets)]


_known: dict[tuple[int, bool], WordTokenizer] = {}


def word_tokenizer(definition: str, marks_are_text: bool = False) -> WordTokenizer:
    """This process's tokenizer for ``definition``, with the words that it remembers."""
    key = hash(definition), marks_are_text
    if key not in _known:
        _known[key] = WordTokenizer(definition, marks_are_text)
    return _known[key]


def encode_blocks(batches, definition: str, end_id: int):
    """Each block of rows with all its ids, ``end_id`` after every text, and the offsets of its texts.

    Rows need a ``text``; a null one is empty and has the end id alone.
    """
    tokenizer = word_tokenizer(definition)
    for block in text_blocks(batches, block_bytes=8 << 20):
        ids, offsets = tokenizer.encode(*column_bytes(block.column("text")))
        rows = np.arange(len(offsets))
        ended = np.full(len(ids) + len(rows) - 1, end_id, np.uint32)
        ended[ranges((offsets + rows)[:-1], np.diff(offsets))] = ids
        yield block, ended, offsets + rows
    # Python workers live on after a task, and the next one may need the memory.
    tokenizer.forget()


def id_checksums(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ids as little-endian unsigned 32-bit integers."""
    view = memoryview(ids.astype("<u4", copy=False)).cast("B")
    return np.fromiter((crc32(view[4 * a : 4 * b]) for a, b in zip(starts, ends)), np.int64, len(starts))
