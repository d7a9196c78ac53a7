"""Tokens, packing, token files, line counts and pieces against the tokenizers' own results."""

import os
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from daybook.llm.packing import best_fit_decreasing, pack_documents
from daybook.llm.sentence_pieces import decode_pieces, encode_pieces, model_file
from daybook.llm.token_counts import section_token_counts
from daybook.llm.token_files import pack_ids, read_token_files, token_file_checksums, unpack_ids, write_token_files
from daybook.llm.tokens import encode_blocks, tokenizer_file, word_tokenizer
from tests.llm.texts import SCHEMA, documents


@pytest.fixture(scope="module")
def rows():
    return documents(3) + [(500, "long " * 3000, "en", None), (501, "<|endoftext|> a  b\n\n c", "en", None), (502, "word  <|endoftext|>", "en", None), (503, "a<|endoftext|><|endoftext|>b <|endof", "en", None), (504, "text|> c", "en", None)]


@pytest.fixture(scope="module")
def encode():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_a_finished_task_remembers_no_words():
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    texts = pa.record_batch([pa.array(["one word and another", None])], names=["text"])
    assert len(list(encode_blocks(iter([texts]), definition, 0))) == 1
    assert not word_tokenizer(definition)._places


def test_packing_matches_one_by_one_best_fit():
    rng = np.random.default_rng(1)
    for _ in range(200):
        capacity = int(rng.choice([7, 16, 50]))
        items = rng.integers(1, capacity + 1, rng.integers(1, 120)).tolist()
        rooms: list[int] = []
        for item in sorted(items, reverse=True):
            fitting = [i for i, room in enumerate(rooms) if room >= item]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= item
            else:
                rooms.append(capacity - item)
        places = best_fit_decreasing(Counter(items), capacity)
        used = set()
        for place, (length, first, sequence, each, _) in enumerate(places):
            following = [p[1] for p in places if p[0] == length and p[1] > first]
            n = min(following, default=Counter(items)[length]) - first
            used |= {sequence + i // each for i in range(n)}
        assert len(used) == len(rooms)


def test_every_piece_has_a_place_of_its_own(spark, rows, encode):
    found = pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    ids = {doc: [*encode(text), 2] for doc, text, _, _ in rows}
    for r in found:
        assert r.ids_crc32 == _checksum(ids[r.doc_id][r.start : r.start + r.length])
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("ids", [[], [7], list(range(70_000)), [5, 5, 5, 300, 70_001] * 9])
def test_ids_survive_their_coding(ids):
    ids = np.array(ids, np.uint32)
    assert (unpack_ids(*pack_ids(ids), len(ids)) == ids).all()


def test_token_files_give_back_all_ids_in_order(spark, rows, encode):
    files = write_token_files(spark.createDataFrame(rows, SCHEMA), tempfile.mkdtemp(prefix="tokens-"))
    expected, start = [], 0
    for doc, text, _, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*encode(text), 0]
        expected.append((doc, start, ids))
        start += len(ids)
    order = lambda row: row[1]
    assert sorted(map(tuple, read_token_files(files).collect()), key=order) == expected
    checksums = [(doc, at, len(ids), _checksum(ids)) for doc, at, ids in expected]
    assert sorted(map(tuple, token_file_checksums(files).collect()), key=order) == checksums


def test_line_counts_add_up_to_the_document(spark, rows, encode):
    texts = {doc: text or "" for doc, text, _, _ in rows}
    for r in section_token_counts(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.n_tokens == sum(r.section_tokens) == len(encode(texts[r.doc_id]))
        assert len(r.section_tokens) == len(re.findall(r"[^\n]*\n|[^\n]+$", texts[r.doc_id]))


def test_pieces_equal_the_models_own(spark, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file())
    found = decode_pieces(encode_pieces(spark.createDataFrame(rows, SCHEMA))).collect()
    texts = {doc: text or "" for doc, text, _, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        assert r.piece_ids == model.encode(texts[r.doc_id])
        assert r.text == model.decode(r.piece_ids)


def test_tokenizer_folder_comes_from_the_environment():
    assert os.path.dirname(tokenizer_file()) == os.environ["TOKENIZER_DIR"]
