"""How two tokenizers cut the same texts: groups of tokens with common borders, and which tokens meet.

Copies of a text align alike, so texts are first shuffled by their full content
and each distinct one is tokenized and aligned once. Its pairs count as often as
the text occurs, and the measures go back to all its documents by digest.

Both tokenizers spell the text preceded by a space, byte for byte, so the ends
of their tokens are places in one byte string. Where ends of both coincide, a
group ends. Every stretch between two neighbouring ends of any kind lies in
exactly one token of each side, so these stretches are the links.

Texts are aligned in blocks. A block lists each pair of ids once and its texts
refer to that list, so that counting the pairs of the whole corpus, and telling
every text what its own pairs count, moves one row per block and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.sentence_pieces import model_file
from daybook.llm.text import column_bytes, ranges, text_blocks
from daybook.llm.tokens import share_tokenizer, word_tokenizer
from daybook.sources.workspace import stage

#: Text aligned at a time.
BLOCK_BYTES = 3 << 19

_MEASURES = "digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_BLOCK = (
    f"block binary, texts array<struct<{_MEASURES}>>, "
    "ends array<int>, places array<int>, times array<int>, pairs array<long>, documents array<long>"
)
_RESULT = f"{_MEASURES}, n_best long, count_sum long"

_DIGITS = np.array([list(f"{i:05d}".encode()) for i in range(100_000)], np.uint8)
_WIDTHS = np.array([len(str(i)) for i in range(100_000)])


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of a row of tokens."""
        return self._bytes[ranges(self._starts[ids], self.lengths[ids])]


def byte_level_tokens(definition: str) -> list[bytes]:
    """Bytes of a byte-level tokenizer's tokens by id."""
    tokenizer = Tokenizer.from_str(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        found[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return found


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of a SentencePiece model's pieces by id; control pieces have none."""
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[3:5], 16)]))
        else:
            found.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode())
    return found


class Aligner:
    """Both tokenizers, ready to align blocks of texts."""

    def __init__(self, definition: str, model: bytes):
        self._words = word_tokenizer(definition, marks_are_text=True)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._spellings = Spelling(byte_level_tokens(definition)), Spelling(piece_tokens(self._pieces))

    def forget(self) -> None:
        """Gives back the memory that remembered words take."""
        self._words.forget()

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts, and where each text's ids begin, by either tokenizer."""
        spaced = [b" " + text for text in texts]
        first = self._words.encode(*column_bytes(pa.array(spaced, pa.large_binary())))
        pieces = self._pieces.encode([text.decode() for text in texts], num_threads=1)
        offsets = np.r_[0, np.cumsum([len(ids) for ids in pieces], dtype=np.int64)]
        return [first, (np.fromiter(chain.from_iterable(pieces), np.int64, offsets[-1]), offsets)]

    def spells(self, texts: list[bytes], encoded: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Which texts both tokenizers spell as a space and the text itself."""
        right = np.ones(len(texts), bool)
        for (ids, offsets), spelling in zip(encoded, self._spellings):
            spelled = spelling.spell(ids).tobytes()
            ends = np.r_[0, np.cumsum(spelling.lengths[ids])][offsets]
            for i, text in enumerate(texts):
                right[i] &= spelled[ends[i] : ends[i + 1]] == b" " + text
        return right

    def ends(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """For each byte of the joined texts, whether a token of either side ends there."""
        found = []
        for (ids, _), spelling in zip(encoded, self._spellings):
            lengths = spelling.lengths[ids]
            marks = np.zeros(int(lengths.sum()), bool)
            marks[np.cumsum(lengths) - 1] = True
            found.append(marks)
        return found


def _only(encoded: tuple[np.ndarray, np.ndarray], kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts in ``kept``."""
    ids, offsets = encoded
    lengths = np.where(kept, np.diff(offsets), 0)
    return ids[ranges(offsets[:-1], lengths)].astype(np.int64), np.r_[0, np.cumsum(lengths)]


def _group_digests(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_groups, bounds) -> list[str]:
    """SHA-256 of every text's groups written as ``a1,a2|b1;a3|b2,b3``.

    ``group_a`` and ``group_b`` number the group of each token over all texts,
    and text i has the groups ``bounds[i]`` to ``bounds[i + 1]``.
    """
    in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
    before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    place_a = np.arange(len(a)) + before_b[group_a]
    place_b = np.arange(len(b)) + (before_a + in_a)[group_b]
    ids = np.empty(len(a) + len(b), np.int64)
    ids[place_a], ids[place_b] = a, b
    written = np.empty((len(ids), 6), np.uint8)
    written[:, :5] = _DIGITS[ids]
    written[:, 5] = ord(",")
    written[before_b + before_a + in_a - 1, 5] = ord("|")
    written[before_b + before_a + in_a + in_b - 1, 5] = ord(";")
    widths = _WIDTHS[ids]
    text = written[np.arange(6) >= (5 - widths)[:, None]].tobytes()
    sizes = np.r_[0, np.cumsum(widths + 1)]
    edges = sizes[np.r_[before_a + before_b, len(ids)][bounds]]
    return [sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(edges, edges[1:])]


def align_block(aligner: Aligner, texts: list[bytes], copies: np.ndarray) -> dict[str, np.ndarray | list]:
    """Measures of each text, the block's distinct pairs, and which of them each text holds how often."""
    encoded = aligner.encode(texts)
    kept = aligner.spells(texts, encoded) & np.array([len(text) > 0 for text in texts])
    encoded = [_only(side, kept) for side in encoded]
    (a, from_a), (b, from_b) = encoded
    ends_a, ends_b = aligner.ends(encoded)
    sizes = np.r_[0, np.cumsum([len(text) + 1 if keep else 0 for text, keep in zip(texts, kept)])]

    common = np.r_[0, np.cumsum(ends_a & ends_b)]
    stretches = np.flatnonzero(ends_a | ends_b)
    at_a = (np.cumsum(ends_a) - ends_a)[stretches]
    at_b = (np.cumsum(ends_b) - ends_b)[stretches]
    text_of = np.searchsorted(sizes, stretches, side="right") - 1
    digests = _group_digests(
        a, b, common[np.flatnonzero(ends_a)], common[np.flatnonzero(ends_b)], int(common[-1]), common[sizes]
    )

    pairs, place = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
    held, times = np.unique(text_of * max(len(pairs), 1) + place, return_counts=True)
    holder, place = np.divmod(held, max(len(pairs), 1))
    return {
        "n_a": np.diff(from_a),
        "n_b": np.diff(from_b),
        "n_groups": np.diff(common[sizes]),
        "n_links": np.bincount(text_of, minlength=len(texts)),
        "groups_sha256": digests,
        "ends": np.searchsorted(holder, np.arange(len(texts)), side="right"),
        "places": place,
        "times": times,
        "pairs": pairs,
        "documents": np.bincount(place, weights=copies[holder], minlength=len(pairs)).astype(np.int64),
    }


def _aligned_blocks(texts: DataFrame, definition: Broadcast, model: Broadcast) -> DataFrame:
    """One row per block of distinct texts, which come as ``text``, ``copies`` and ``digest``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition.value, model.value)
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            found = align_block(
                aligner, [text.as_py().encode() for text in block.column("text")], block.column("copies").to_numpy()
            )
            digests = block.column("digest")
            measures = pa.StructArray.from_arrays(
                [digests, *[pa.array(found[name]) for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")]],
                ["digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"],
            )
            row = {"block": digests[:1], "texts": _one_list(measures)}
            row |= {name: _one_list(pa.array(found[name], pa.int32())) for name in ("ends", "places", "times")}
            row |= {name: _one_list(pa.array(found[name], pa.int64())) for name in ("pairs", "documents")}
            yield pa.RecordBatch.from_pydict(row)
        aligner.forget()

    return texts.mapInArrow(align, _BLOCK)


def _one_list(values: pa.Array) -> pa.Array:
    """An array whose only row lists all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """Per pair of ids, the number of documents that link them, and whether no other pair of its first id has more."""
    counted = (
        blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("found"))
        .groupBy(F.col("found.pairs").alias("pair"))
        .agg(F.sum("found.documents").alias("count"))
    )
    first_id = F.shiftright("pair", 32)
    highest = counted.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("highest"))
    return counted.join(highest, first_id == F.col("first_id")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``n_best`` and ``count_sum`` to the texts of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            texts, ends, places, times, known = (
                batch.column(name)[i].values for name in ("texts", "ends", "places", "times", "known")
            )
            count = np.zeros(len(known or ()), np.int64)
            best = np.zeros(len(count), np.int64)
            if len(count):
                at = known.field("place").to_numpy()
                count[at] = known.field("count").to_numpy()
                best[at] = known.field("best").to_numpy(zero_copy_only=False)
            places, times = places.to_numpy(), times.to_numpy().astype(np.int64)
            ends = np.r_[0, ends.to_numpy()]
            sums = [np.diff(np.r_[0, np.cumsum(times * of[places])][ends]) for of in (best, count)]
            columns = [*texts.flatten(), *map(pa.array, sums)]
            names = [texts.type.field(j).name for j in range(texts.type.num_fields)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_best", "count_sum"])


def align_tokenizers(documents: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How a byte-level tokenizer (A) and a SentencePiece model (B) cut each document.

    Returns one row per row of ``documents``, of which only ``doc_id`` and
    ``text`` are used: ``n_a`` and ``n_b`` tokens, ``n_groups`` between borders
    that both share, ``n_links`` pairs of overlapping tokens, ``n_best`` of these
    whose ids meet in as many documents as any pair of that A id,
    ``count_sum``, the documents behind all links, and ``groups_sha256`` of the
    groups' ids. Null and empty texts, and those that a tokenizer alters, have
    zeros and an empty digest. ``tokenizer`` and ``pieces`` are the files.
    """
    spark = documents.sparkSession
    with open(model_file(pieces), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = (
        documents.where(F.octet_length("text") > 0)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select("text", "copies", digest)
    )
    blocks = stage(_aligned_blocks(texts, share_tokenizer(spark, tokenizer), model), "aligned-blocks")
    known = (
        blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
        .join(_pair_counts(blocks), "pair")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "count", "best")).alias("known"))
    )
    measured = (
        blocks.select("block", "texts", "ends", "places", "times")
        .join(known, "block", "left")
        .select("texts", "ends", "places", "times", F.coalesce("known", F.array()).alias("known"))
        .mapInArrow(_sum_counts, _RESULT)
    )
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return (
        documents.select("doc_id", digest)
        .join(measured, "digest", "left")
        .select(
            "doc_id",
            *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
            F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
        )
    )
