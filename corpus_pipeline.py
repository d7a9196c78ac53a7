"""Prepares the documents table for training: filter, deduplicate, cut repeats, pack.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps with
the columns of ``documents``; the last one returns their places in sequences.
Further columns may have any names and follow their rows. Rows without ``doc_id``
are judged for quality like all others; they have no place among the documents,
so they are never taken for a copy of another and nothing is cut from them. Rows
that share a ``doc_id`` but not a text are kept apart. An empty table gives an
empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.ngram_join import similar_documents
from daybook.llm.packing import pack_documents
from daybook.llm.quality import judge_quality
from daybook.llm.suffix_dedup import remove_repeated_strings
from daybook.sources.workspace import stage


#: Two code points that no text may use, let alone together.
ASIDE = "\ufffe\uffff"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.

    The verdict depends on text and language alone, so it belongs to a hash of the
    row and not to ``doc_id``, which may be missing or repeated.
    """
    row = F.xxhash64("doc_id", "lang", "text")
    verdicts = judge_quality(docs.select(row.alias("doc_id"), "text", "lang"))
    kept = verdicts.filter("kept").select(F.col("doc_id").alias("kept_row")).distinct()
    named = docs.select(row.alias("kept_row"), F.struct("*").alias("document"))
    return named.join(kept, "kept_row", "left_semi").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents with similar five-word shingles, the one with the smallest id.

    Of repeated rows one stays.
    """
    others = similar_documents(docs, words=5, percent=80).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings that earlier ones hold; a document with nothing left goes.

    Where a cut parts a character, the rest of that character goes as well.
    """
    # Other columns travel under names that can't clash with those of the result.
    others = {name: f"carried_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text", "n_chars")}
    carried = docs.select("doc_id", "text", *[F.col(name).alias(alias) for name, alias in others.items()])
    left = remove_repeated_strings(carried, tuple(others.values())).filter(F.octet_length("kept") > 0)
    # Replacement characters of the text itself step aside while those of parted characters go.
    own = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit(ASIDE))
    text = F.replace(F.replace(F.make_valid_utf8(own), F.lit("\ufffd"), F.lit("")), F.lit(ASIDE), F.lit("\ufffd"))
    left = left.select("doc_id", text.alias("text"), *[F.col(alias).alias(name) for name, alias in others.items()])
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
