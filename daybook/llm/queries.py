"""The corpus operators with their production settings, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    embeddings,
    ngram_join,
    packing,
    quality,
    sentence_pieces,
    suffix_dedup,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    warc,
    window_dedup,
)
from daybook.sources.workspace import new_workspace


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every token piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, with the vector that stays of each group."""
    return embeddings.near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages as WARC records and reports each one as read back."""
    folder = new_workspace(spark, "archive")
    warc.write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return warc.page_records(warc.read_archive(spark, folder))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and as the text that these spell."""
    return sentence_pieces.decode_pieces(
        sentence_pieces.encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    )


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.section_token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def unrepeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    left = suffix_dedup.remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 50-word windows of earlier ones."""
    left = window_dedup.remove_repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files and reports each one as read back."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_files.token_file_checksums(
        token_files.write_token_files(documents, new_workspace(spark, "token-files"))
    )


def similar_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 %."""
    return ngram_join.similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return quality.judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))


#: Labelled documents whose id falls into this one of five groups are never learned from.
HELD_OUT_GROUP = 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == HELD_OUT_GROUP
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a SentencePiece model cut each document, and which ids meet."""
    return token_alignment.align_tokenizers(spark.read.parquet(f"{sf_dir}/documents.parquet"))
