"""Toxicity scores on made-up texts: held-out accuracy, odd rows and missing classes."""

import random

import pytest

from daybook.llm.toxicity import Comparison, ToxicityModel, fit_toxicity, score_toxicity, windows

# Made-up words stand for abuse.
ABUSE = ["grobnik", "schmoffel", "dunderquatz", "flarnhead", "wobblegit"]


def texts(seed, n, toxic):
    dice = random.Random(seed)
    parts = ["ta", "re", "mi", "lo", "su", "ne", "ka", "vo", "di", "pu"]
    made = []
    for _ in range(n):
        words = ["".join(dice.choices(parts, k=dice.randint(1, 4))) for _ in range(dice.randint(20, 300))]
        if toxic:
            for _ in range(3 + len(words) // 20):
                words.insert(dice.randrange(len(words)), dice.choice(ABUSE))
        made.append(" ".join(words))
    return made


def fit(spark, rows):
    """A model from rows of text and label, which get ids of their own."""
    placed = [(i, *row) for i, row in enumerate(rows)]
    both = spark.createDataFrame([*placed, (None, "no id", 1)], "doc_id long, text string, toxic int")
    return fit_toxicity(both.select("doc_id", "text"), both.select("doc_id", "toxic"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, 0) for text in texts(1, 400, False)] + [(text, 1) for text in texts(2, 120, True)]
    rows += [(None, 1), ("", 0), ("no label", None), rows[-1]]
    return fit(spark, rows)


def test_windows_hold_the_whole_text():
    for text in (b"", b"x", b"word " * 100, b"x" * 500, " é日本 ".encode() * 60):
        assert b"".join(piece[1:] for piece in windows(text)) == text


def test_unseen_documents_are_told_apart(spark, model):
    rows = [(i, text, "kept") for i, text in enumerate(texts(3, 100, False) + texts(4, 100, True))]
    rows += [(None, "grobnik " * 9, None), (900, None, None), (901, "", None), (900, None, None)]
    found = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    right = [r.predicted == (r.doc_id >= 100) for r in found if r.doc_id is not None and r.doc_id < 200]
    assert sum(right) >= 190
    assert {r.predicted for r in found if r.doc_id in (900, 901)} == {0}


def test_a_long_text_counts_to_its_end(model):
    compare = Comparison(model)
    long = " ".join(texts(5, 200, False)).encode()
    plain, late = compare.features(long), compare.features(long + b" " + b" ".join(map(str.encode, ABUSE * 40)))
    assert late[0] > plain[0]


def test_without_both_classes_nothing_is_toxic(spark):
    for rows in ([], [("some text", 0)] * 30, [("some text", 1)] * 30):
        model = fit(spark, rows)
        assert model == ToxicityModel(b"", b"")
    found = score_toxicity(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model)
    assert [tuple(r) for r in found.collect()] == [(1, 0.0, 0)]
    assert score_toxicity(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
