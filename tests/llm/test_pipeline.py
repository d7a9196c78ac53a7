"""Stages of the corpus pipeline on made-up documents."""

import corpus_pipeline
from tests.llm.texts import documents


def test_cutting_keeps_replacement_characters_and_drops_parted_ones(spark):
    shared = "a passage that two of these documents hold, word for word, " * 2
    rows = [(1, "caf\ufffd one two three", 0), (2, "first: " + shared + "é", 0), (3, "\ufffd " + shared + "è end", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()}
    # The two accented letters share their first byte, which goes with the passage.
    assert {doc_id: r.text for doc_id, r in found.items()} == {1: rows[0][1], 2: rows[1][1], 3: "\ufffd end"}
    assert all(r.n_chars == len(r.text) for r in found.values())


COLUMNS = "doc_id long, text string, lang string, n_chars long, kept string, n_removed int, kept_row int"


def test_stages_keep_rows_with_missing_or_repeated_ids_and_clashing_columns(spark):
    words = [text for _, text, _, _ in documents(5, 40) if text and len(text) > 300]
    texts = [f"{i} {text}" for i, text in enumerate(dict.fromkeys(words))]
    ids = [None, None, 7, 7, *range(10, 6 + len(texts))]
    rows = [(doc_id, text, "en", len(text), "own", i, i) for i, (doc_id, text) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame([*rows, rows[2]], COLUMNS)

    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} <= set(rows)

    distinct = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    found = [tuple(r) for r in distinct.collect()]
    assert len(found) == len(set(found)) and set(found) <= set(rows)
    assert {row for row in rows if row[0] is None or row[0] == 7} <= set(found)

    cut = corpus_pipeline.cut_repeated_strings(spark, docs, "")
    assert cut.columns == docs.columns
    left = {r.n_removed: tuple(r) for r in cut.collect()}
    assert [left[i] for i in (0, 1)] == rows[:2]
    assert all(row[4] == "own" for row in left.values())


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs, "").count() == 0
