"""Toxic documents, told from ordinary ones by which of two dictionaries compresses them better.

One zstandard dictionary is trained on ordinary text. The other holds the same
and, besides, a part trained on what toxic texts say more often. A document is
cut into short windows at spaces, and each is compressed with both. As the
dictionaries agree in all else, a window gets shorter with the second one only
where it repeats toxic text. How much of that a document needs is calibrated on
labelled documents that the dictionaries have not seen.

Only the text is ever looked at. Learning uses a bounded sample of labelled rows
on the driver; what it yields, two dictionaries and a few numbers, has a fixed
size and goes to every task. Scoring then is a single pass without a shuffle.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.text import text_blocks

#: Bytes of a window, to which the rest of its last word is added.
WINDOW = 64
#: Bytes of the ordinary and of the toxic part of the dictionaries.
ORDINARY_BYTES = 90 << 10
TOXIC_BYTES = 8 << 10
#: Labelled documents of each class that learning reads, and the longest that it takes.
SAMPLE = 4000
SAMPLE_TEXT_BYTES = 32 << 10
#: Share of the sampled documents kept for the calibration.
CALIBRATION = 0.25
#: A word is typical of toxic texts if so many hold it, and so many times the share of ordinary ones.
TYPICAL_TEXTS = 5
TYPICAL_RATIO = 5

#: Every trained dictionary starts with coding tables that end in these three offsets.
_TABLES_END = struct.pack("<3I", 1, 4, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries without and with toxic text, and the weights that turn their comparison into a score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()


def windows(text: bytes) -> list[bytes]:
    """The text in pieces of at least ``WINDOW`` bytes that end after a space; the last may be shorter."""
    pieces, at = [], 0
    while at < len(text):
        end = text.find(b" ", at + WINDOW) + 1 or len(text)
        pieces.append(b" " + text[at:end])
        at = end
    return pieces


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        19,
        source_size=WINDOW,
        dict_size=len(dictionary),
        strategy=zstandard.STRATEGY_BTOPT,
        min_match=4,
        search_log=8,
        target_length=64,
        hash_log=18,
        chain_log=18,
        write_content_size=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Comparison:
    """Compresses texts with both dictionaries of a model."""

    def __init__(self, model: ToxicityModel):
        self._ordinary = _compressor(model.ordinary).compress
        self._toxic = _compressor(model.toxic).compress

    def features(self, text: bytes) -> tuple[float, ...]:
        """How much shorter the windows get with toxic text in the dictionary.

        The mean stresses windows that gain much; beside it come the share of
        those and the mean of the best three. An empty text has zeros.
        """
        gains = np.array([len(self._ordinary(piece)) - len(self._toxic(piece)) for piece in windows(text)], float)
        if not len(gains):
            return 0.0, 0.0, 0.0
        best = np.sort(gains)[-3:]
        return float(np.log(np.exp(gains / 2).mean())), float((gains >= 3).mean()), float(best.mean())


def score_of(features: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    """Scores between 0 and 1 of rows of features."""
    return 1 / (1 + np.exp(-np.clip(features @ np.array(weights[1:]) + weights[0], -30, 30)))


def calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression whose score 0.5 parts both classes best.

    "Best" is the highest sum of the shares of toxic and of ordinary documents
    that are told right, so a rare class counts as much as a frequent one.
    """
    rows = np.c_[np.ones(len(features)), features]
    balance = np.where(toxic, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        expected = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (balance * (toxic - expected)) - 1e-3 * weights
        curve = (rows * (balance * expected * (1 - expected))[:, None]).T @ rows + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    values = rows @ weights
    order = np.argsort(values)
    told = np.cumsum(np.where(toxic[order], -1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1)))
    best = int(np.argmax(told))
    above = values[order][min(best + 1, len(order) - 1)]
    weights[0] -= (values[order][best] + above) / 2
    return tuple(float(w) for w in weights)


def _typical_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Each toxic text reduced to the words that such texts hold much more often than ordinary ones."""
    counts = [Counter(word for text in texts for word in set(text.split())) for texts in (toxic, ordinary)]
    typical = {
        word
        for word, n in counts[0].items()
        if n >= TYPICAL_TEXTS and n * len(ordinary) > TYPICAL_RATIO * (counts[1][word] + 1) * len(toxic)
    }
    reduced = (b" ".join(word for word in text.split() if word in typical) for text in toxic)
    return [words + b" " for words in reduced if words]


def _train(samples: list[bytes], size: int, segment: int) -> tuple[bytes, bytes]:
    """Coding tables and content of a dictionary; too few samples make one without tables."""
    try:
        trained = zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"", b"".join(dict.fromkeys(samples))[-size:]
    end = trained.index(_TABLES_END) + len(_TABLES_END)
    return trained[:end], trained[end:]


def _sample(documents: DataFrame, labels: DataFrame, size: int) -> list[list[bytes]]:
    """Distinct texts of about ``size`` ordinary and as many toxic documents.

    Ids are drawn by their hash, so the same ones every time. Only they meet
    the documents, as a small broadcast table, and only their texts are collected.
    """
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    parts = []
    for label in (0, 1):
        ids = labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull())
        share = min(size / max(ids.count(), 1), 1)
        parts.append(ids.where(drawn < int(share * (1 << 30)) + 1).select("doc_id", "toxic").limit(2 * size))
    length = F.octet_length("text")
    texts = documents.where((length > 0) & (length <= SAMPLE_TEXT_BYTES)).select("doc_id", "text")
    rows = texts.join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select("toxic", "text").collect()
    return [sorted({row.text.encode() for row in rows if row.toxic == label}, key=crc32) for label in (0, 1)]


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learns from the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``: 0 or 1) covers.

    About ``sample`` documents of each class are read; copies count once.
    Other labels, and labels or documents without an id, are left out. Where
    one class is missing, or nothing is typical of toxic texts, every document
    scores 0.
    """
    taken = _sample(documents, labels, sample)
    held = [max(int(len(texts) * CALIBRATION), 1) for texts in taken]
    ordinary, toxic = (texts[n:] for texts, n in zip(taken, held))
    words = _typical_words(toxic, ordinary)
    if not ordinary or not words:
        return ToxicityModel(b"", b"")
    tables, common = _train([piece for text in ordinary for piece in windows(text)], ORDINARY_BYTES, 12)
    _, typical = _train(words, TOXIC_BYTES, 16)
    model = ToxicityModel(tables + common, tables + typical + common)
    compare = Comparison(model)
    features = np.array([compare.features(text) for texts, n in zip(taken, held) for text in texts[:n]])
    return ToxicityModel(model.ordinary, model.toxic, calibrate(features, np.repeat([False, True], held)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic texts) and ``predicted`` (1 from a score of 0.5 on).

    One row per row of ``documents``, of which only ``doc_id`` and ``text`` are
    used. Null and empty texts score like a text without any sign of either class.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    key = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compare = Comparison(shared.value) if shared.value.weights else None
        for block in text_blocks(batches):
            scores = np.zeros(block.num_rows)
            if compare:
                texts = block.column("text").cast(pa.large_binary())
                features = np.array([compare.features(text.as_py() or b"") for text in texts])
                scores = score_of(features, shared.value.weights)
            columns = [block.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double, predicted int")
