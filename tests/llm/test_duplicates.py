"""Repeated strings and windows, similar texts and vectors against brute force."""

import random
import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import ngram_join, repeats, suffix_dedup, window_dedup
from daybook.llm.embeddings import near_duplicates
from daybook.llm.groups import stars
from daybook.llm.ngram_join import _bitmap, _by_bitmap, similar_documents
from daybook.llm.suffix_dedup import remove_repeated_strings
from daybook.llm.text import column_bytes, span_bytes
from daybook.llm.window_dedup import remove_repeated_windows
from tests.llm.texts import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _uncovered(units: dict, size: int) -> dict:
    """Units of each document outside all windows that a smaller id holds."""
    first: dict = {}
    for doc in sorted(units):
        for i in range(len(units[doc]) - size + 1):
            first.setdefault(tuple(units[doc][i : i + size]), doc)
    kept = {}
    for doc, own in units.items():
        gone = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i : i + size])] < doc:
                gone.update(range(i, i + size))
        kept[doc] = [unit for i, unit in enumerate(own) if i not in gone]
    return kept


@pytest.mark.parametrize("seed", [1, 2])
def test_strings_and_windows_of_earlier_documents_go(spark, seed):
    rows = documents(seed)
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = {doc: text or "" for doc, text, _, _ in rows if doc is not None}
    expected = {doc: bytes(x) for doc, x in _uncovered({d: t.encode() for d, t in texts.items()}, 50).items()}
    found = {r.doc_id: bytes(r.kept) for r in remove_repeated_strings(docs).collect()}
    assert found.pop(None) == ("no id " * 30).encode()
    assert found == expected
    expected = {doc: " ".join(x) for doc, x in _uncovered({d: WORD.findall(t) for d, t in texts.items()}, 50).items()}
    found = {r.doc_id: r.kept for r in remove_repeated_windows(docs).collect() if r.doc_id is not None}
    assert found == expected


def _within(windows, limit):
    def checked(arrived):
        assert arrived.counts.sum() <= limit, "too many windows in one piece"
        return windows.seen_before(arrived)

    return replace(windows, seen_before=checked)


def test_a_line_that_most_documents_hold_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_AT_A_TIME", 600)
    monkeypatch.setattr(suffix_dedup, "STRINGS", _within(suffix_dedup.STRINGS, 1300))
    monkeypatch.setattr(window_dedup, "WORDS", _within(window_dedup.WORDS, 1300))
    rng = random.Random(4)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    # A made-up footer between texts of the documents' own; some documents share more than that.
    footer = " ".join(f"clause{i}" for i in range(30))
    texts = [f"{own(45)} {footer} {own(45)}" for _ in range(300)]
    texts += [text[40:] for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {doc: bytes(x) for doc, x in _uncovered({d: t.encode() for d, t in enumerate(texts)}, 50).items()}
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_strings(docs).collect()} == expected
    expected = {doc: " ".join(x) for doc, x in _uncovered({d: t.split() for d, t in enumerate(texts)}, 50).items()}
    assert {r.doc_id: r.kept for r in remove_repeated_windows(docs).collect()} == expected


def test_a_passage_of_many_blocks_is_compared_once(spark, monkeypatch):
    text = " ".join("".join(random.Random(i).choices("abcdefgh", k=5)) for i in range(200))
    monkeypatch.setattr(suffix_dedup, "STRINGS", _within(suffix_dedup.STRINGS, len(text) - 49))
    monkeypatch.setattr(window_dedup, "WORDS", _within(window_dedup.WORDS, 200 - 49))
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string").repartition(10, "doc_id")
    expected = {i: "" if i else text for i in range(40)}
    assert {r.doc_id: r.kept.decode() for r in remove_repeated_strings(docs).collect()} == expected
    assert {r.doc_id: r.kept for r in remove_repeated_windows(docs).collect()} == expected


def test_blocks_sent_together_give_each_bucket_one_piece():
    blocks = [pa.record_batch([pa.array([10 * i, 10 * i + 1, 10 * i + 2])], names=["key"]) for i in range(3)]
    sent = repeats._pieces([(np.array(buckets), rows) for buckets, rows in zip([[0, 0, 4], [4, 4, 4], [0, 2, 4]], blocks)])
    assert sent.column("bucket").to_pylist() == [0, 2, 4]
    found = [repeats.unpack_block(x.as_py()).column("key").to_pylist() for x in sent.column("data")]
    assert found == [[0, 1, 20], [21], [2, 10, 11, 12, 22]]


def _smallest_linked(nodes, linked) -> dict:
    label = {node: node for node in nodes}
    for a, b in linked:
        if label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {node: new if x == old else x for node, x in label.items()}
    return label


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (2, 60)])
def test_similar_documents_share_a_component(spark, words, percent):
    rows = documents(5, 90)
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for doc, text, _, _ in rows:
        found = WORD.findall((text or "").translate(lower))
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        if doc is not None:
            sets[doc] = grams or ({tuple(found)} if found else set())
    linked = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = _smallest_linked(sets, linked)
    result = similar_documents(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert {r.doc_id: r.component_id for r in result if r.doc_id is not None} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in result if r.doc_id is not None)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tokens_of_every_document_are_counted(spark, monkeypatch):
    texts = [text or "" for _, text, _, _ in documents(7, 80)]
    whole, bounds = ngram_join.shingle_sets(*column_bytes(pa.array(texts)), 3)
    monkeypatch.setattr(ngram_join, "_BYTES_AT_A_TIME", 1000)
    parted, parted_bounds = ngram_join.shingle_sets(*column_bytes(pa.array(texts)), 3)
    assert (whole == parted).all() and (bounds == parted_bounds).all()
    blocks = repeats.stage_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # What a sample would hold of a corpus far larger than this one: nothing.
    huge = blocks.withColumn("size", F.lit(1 << 50))
    expected = np.bincount((whole % np.uint64(ngram_join.COUNTERS)).astype(np.int64), minlength=ngram_join.COUNTERS)
    assert (ngram_join.token_counts(huge, 3) == expected).all()


def test_stars_join_the_nodes_that_edges_join():
    rng = np.random.default_rng(3)
    chain = np.arange(50), np.arange(1, 51)
    spread = rng.integers(100, 400, (2, 120))
    for a, b in [chain, chain[::-1], spread, (np.full(9, 99), np.arange(9)), (chain[0][:0], chain[0][:0])]:
        nodes = sorted({*a.tolist(), *b.tolist()})
        found = stars(a, b)
        label = dict(zip(found.column("a").to_pylist(), found.column("b").to_pylist()))
        assert {node: label.get(node, node) for node in nodes} == _smallest_linked(nodes, zip(a.tolist(), b.tolist()))


def test_small_groups_compare_alike_one_by_one_and_together():
    rng = np.random.default_rng(6)
    base = [rng.integers(0, 1 << 62, size, np.int64).astype(np.uint64) for size in (30, 250, 290, 2000)]
    sets = [np.unique(np.r_[x[: int(len(x) * share)], rng.integers(0, 1 << 62, 4).astype(np.uint64)])
            for x in base for share in rng.uniform(0.75, 1, 30)]
    groups = [rng.choice(len(sets), size, replace=False) for size in rng.integers(2, 32, 40)]
    docs = np.concatenate(groups)
    rows = pa.record_batch(
        [
            pa.array(np.repeat(np.arange(40), [len(x) for x in groups])),
            pa.array(docs),
            pa.array([len(sets[i]) for i in docs], pa.int64()),
            pa.array([_bitmap(sets[i]) for i in docs], pa.binary()),
            pa.array(np.zeros(len(docs), np.int32)),
        ],
        names=["meeting", "doc_id", "n_shingles", "bitmap", "tile"],
    )
    one_by_one, together = _by_bitmap(85)
    edges = lambda found: list(zip(found.column("a").to_pylist(), found.column("b").to_pylist()))
    single = [edge for i in range(40) for edge in edges(one_by_one(rows.filter(pa.array(rows.column("meeting").to_numpy() == i))))]
    nodes = range(len(sets))
    assert single and _smallest_linked(nodes, single) == _smallest_linked(nodes, edges(together(rows)))


def test_vectors_link_by_cosine_within_a_label(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(8, 12))
    vectors = [(base[i % 8] + rng.normal(size=12) * 0.12).tolist() for i in range(120)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 12, 1), (202, [float("nan")] * 12, 1), (203, [None] * 12, 1), (204, vectors[0], None)]
    links = []
    for a, va, la in rows:
        for b, vb, lb in rows:
            if a < b and la == lb and np.dot(va, vb) / np.linalg.norm(va) / np.linalg.norm(vb) >= 0.93:
                links.append((a, b))
    component = _smallest_linked(range(205), links)
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for r in near_duplicates(data).collect():
        assert r.n_links == sum(r.vec_id in pair for pair in links)
        assert r.component_id == component[r.vec_id]
        assert r.kept == (r.vec_id == r.component_id)
    assert links


def test_copying_spans_takes_little_memory_beside_their_bytes():
    data = np.random.default_rng(4).integers(0, 256, 500_000, np.uint8)
    starts = np.arange(0, len(data) - 70, 7)
    ends = starts + np.arange(len(starts)) % 70
    tracemalloc.start()
    copied = span_bytes(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert copied.tobytes() == b"".join(data[a:b].tobytes() for a, b in zip(starts, ends))
    assert peak < 5 * copied.nbytes
    assert not len(span_bytes(data, starts[:0], ends[:0]))
