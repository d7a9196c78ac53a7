"""WARC round trips with revisits and filters; quality counts against plain Python."""

import gzip
import hashlib
import math
import os
import random
import re
import tempfile
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from daybook.llm.quality import CHARACTERS, _count_batches, judge_quality, kneser_ney
from daybook.llm.warc import page_records, read_archive, write_archive
from tests.llm.texts import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_archives_give_back_pages_and_revisits(spark):
    # Made-up pages: copies above and below the size of a revisit, no text, no address.
    long = "<p>ä</p>" * 200
    pages = [(1, "http://a/", long), (7, "http://b/\r\nX: y", long), (3, None, long), (4, "http://c/", "short"), (5, "u", "short"), (6, "u", None)]
    folder = tempfile.mkdtemp(prefix="warc-")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    records = read_archive(spark, folder)
    found = {r.page_id: tuple(r)[1:] for r in page_records(records).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        revisit = page in (1, 3)
        kind = ("revisit", 7) if revisit else ("response", None)
        assert found[page] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    assert [r.record_id for r in records.filter("record_id = 'urn:page:4'").collect()] == ["urn:page:4"]
    assert records.filter("record_type = 'revisit'").count() == 2
    # The same records in one plain file, and in gzip members without sizes.
    plain = tempfile.mkdtemp(prefix="warc-plain-")
    for i, name in enumerate(sorted(x for x in os.listdir(folder) if x.endswith(".gz"))):
        content = gzip.open(os.path.join(folder, name)).read()
        with open(os.path.join(plain, f"{i}.warc"), "wb") as file:
            file.write(content)
    again = {r.page_id: tuple(r)[1:] for r in page_records(read_archive(spark, plain)).collect()}
    assert again == found


def test_quality_counts_and_rules(spark):
    rows = documents(8) + [(900, "a b c d e a b c d e f\na b\na b\n\n\n#$ x", "en", None)]
    texts = {doc: text or "" for doc, text, _, _ in rows}
    for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counting_takes_little_memory_beside_the_text():
    texts = pa.record_batch([pa.array(["the cat sat on a mat and ran " * 300] * 500), pa.array(["en"] * 500)], names=["text", "lang"])
    tracemalloc.start()
    counted = list(_count_batches(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(counted[0].column("n").to_pylist()) == 500 * 300 * 29
    assert peak < 10 * texts.nbytes


def test_text_unlike_its_language_is_rejected(spark):
    rng = random.Random(6)
    words = "the cat sat on a mat and then it ran to red barn near old river where nine birds sang all day long".split()
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", None) for i in range(200)]
    rows.append((999, " ".join("zq{}xj{}kv".format(chr(97 + i % 26), chr(97 + i * 7 % 26)) for i in range(60)), "en", None))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(999)
    assert sum(kept.values()) >= 0.97 * len(kept)


def test_an_ordinary_opening_does_not_save_a_text(spark):
    rng = random.Random(8)
    words = "the cat sat on a mat and then it ran to red barn near old river where nine birds sang all day long".split()
    rows = [(i, " ".join(rng.choices(words, k=80)), "en", None) for i in range(200)]
    # Made-up junk after an ordinary first quarter.
    junk = ["".join(rng.choices("zqxjkvw", k=9)) for _ in range(50)]
    rows.append((999, " ".join(rng.sample(words, k=20) + rng.sample(words, k=20) + rng.sample(words, k=20) + junk), "en", None))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(999)
    assert sum(kept.values()) >= 0.97 * len(kept)


def test_every_character_counts_as_itself(spark):
    rng = random.Random(9)
    words = "как мала новая алая лодка на волне и над нами белая пена".split()
    rows = [(i, " ".join(rng.choices(words, k=80)), "ru", None) for i in range(200)]
    # Made-up junk: letters of an ordinary text in capitals, and only those that UTF-8 writes alike but for one bit.
    capitals = str.maketrans({chr(c): chr(c - 32) for c in range(0x430, 0x440)})
    rows.append((999, " ".join(rng.choices(words, k=80)).translate(capitals), "ru", None))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(999)
    assert sum(kept.values()) >= 0.97 * len(kept)


def test_left_out_ngrams_get_what_shorter_ones_leave(spark):
    counts = [("aaaa", 3), ("aaab", 1), ("aaac", 0), ("bbba", 0)]
    found = {r.gram: math.exp(r.logp) for r in kneser_ney(spark.createDataFrame([("en", *x) for x in counts], "lang string, gram string, n long")).collect()}
    # One n-gram each occurs once and thrice, so discounts are 0.5 and 1.5; any shorter n-gram counts once at most.
    a, b, c = (0.5 / 2 + 0.5 / CHARACTERS, 0.5 / 2 + 0.5 / CHARACTERS, 0.5 / CHARACTERS)
    for _ in range(2):
        a, b, c = 0.25 + 0.5 * a, 0.25 + 0.5 * b, 0.5 * c
    spare = (1.5 + 0.5) / 4
    assert found["aaaa"] == pytest.approx(1.5 / 4 + spare * a)
    assert found["aaab"] == pytest.approx(0.5 / 4 + spare * b)
    assert found["aaac"] == pytest.approx(spare * c)
