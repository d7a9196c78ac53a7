"""SentencePiece encoding and decoding with one search for all words of a block.

A text is normalized as the model asks and every space becomes a mark, so it falls
into marked words that the model never joins. The distinct words of a block are
sorted, which lays them out as a trie in depth-first order. A Viterbi search walks
it: after each character it holds the best last piece of the text so far, and a
word starts from what it shares with the word before.

In a unigram model the best last piece has the highest total score. In a byte-pair
model it is the only piece that merging would leave at the end there: it and the
piece before it must come out of merging their own text unchanged.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.text import text_blocks

MARK = "▁"

#: Marks in a row and the characters up to the next mark.
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall

#: Words that a process remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

#: Rows whose texts are decoded before they are sent on.
DECODED_ROWS = 500

#: A character without a piece costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0


def model_file(path: str | None = None) -> str:
    """The SentencePiece model: ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _is_merging(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether scores are whole merge ranks, as byte-pair training writes them, and not log probabilities."""
    return all(model.get_score(i).is_integer() for i in range(len(model)))


class PieceEncoder:
    """Ids of marked words, equal to those of the model's own encoder."""

    def __init__(self, definition: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.pieces = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        # Lengths of the pieces that end in two given characters, long ones first.
        lengths: dict[str, set[int]] = {}
        for piece in self.pieces:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        self.merging = _is_merging(model)
        self.least = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Words may be encoded apart only if no piece has a mark behind another character.
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in self.pieces)
        self.fits = lru_cache(1 << 17)(self._fits)
        self.known: dict[str, list[int]] = {}

    def _merge(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: the best neighbours first, the left ones of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = max(range(len(scores)), key=scores.__getitem__)
            if scores[at] == -np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        return self._merge(before + piece) == [before, piece]

    def _last(self, word: str, end: int, lasts: list[str], totals: list[float]) -> None:
        """Adds the best last piece of ``word[:end]`` and its total score."""
        best, total = None, -np.inf
        for length in self.lengths.get(word[max(0, end - 2) : end], (1,)):
            start = end - length
            if start < 0:
                continue
            piece = word[start:end]
            score = self.scores.get(piece)
            if score is None:
                if length > 1:
                    continue
                score = self.least
            if not self.merging:
                if totals[start] + score > total:
                    best, total = piece, totals[start] + score
            elif start == 0:
                if len(piece) == 1 or self._merge(piece) == [piece]:
                    best = piece
                    break
            elif self.fits(lasts[start], piece):
                best = piece
                break
        lasts.append(best)
        totals.append(total)

    def learn(self, words: list[str]) -> None:
        """Encodes new words in sorted order, each from the prefix it shares with the one before."""
        before, lasts, totals = "", [""], [0.0]
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del lasts[shared + 1 :], totals[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                self._last(word, end, lasts, totals)
            ids: list[int] = []
            end = len(word)
            while end:
                piece = lasts[end]
                number = self.pieces.get(piece)
                ids.extend([number] if number is not None else self._spelled(piece))
                end -= len(piece)
            self.known[word] = ids[::-1]
            before = word

    def _spelled(self, char: str) -> list[int]:
        """Byte pieces of a character without a piece, last one first; the unknown id if the model has none."""
        ids = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode("utf-8")]
        unknown = self.model.unk_id()
        return [unknown] if unknown in ids else ids[::-1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts."""
        split = []
        for text in texts:
            text = self.model.normalize(text) if text else ""
            split.append(_WORDS(text) if self.by_word else [text] if text else [])
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        self.learn(list({word for words in split for word in words} - self.known.keys()))
        return [[number for word in words for number in self.known[word]] for words in split]


_encoders: dict[int, PieceEncoder] = {}


def piece_encoder(definition: bytes) -> PieceEncoder:
    """This process's encoder for a model, with the words that it remembers."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]


def _share_model(docs: DataFrame, path: str | None):
    with open(model_file(path), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, piece_ids`` of each text in ``docs`` (``doc_id, text``), without begin or end marks.

    A null or empty text has no ids. Repeated rows each get a row. An empty table
    gives an empty result.
    """
    shared = _share_model(docs, model)

    def encode(batches):
        encoder = piece_encoder(shared.value)
        for block in text_blocks(batches, block_bytes=512 << 10):
            ids = encoder.encode(block.column("text").fill_null("").to_pylist())
            yield pa.record_batch([block.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "piece_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, piece_ids, text``: the normalized text that each row's ids spell. Null ids spell an empty text."""
    shared = _share_model(encoded, model)

    def decode(batches):
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                rows = batch.slice(at, DECODED_ROWS)
                texts = [model.decode(ids.as_py() or []) for ids in rows.column("piece_ids")]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id long, piece_ids array<int>, text string")
