"""Reading the source relations with their declared schemas.

The ERP and bank extracts land as Parquet, one folder or file per relation.
Repeated rows of a relation are identical copies of one entry, so
:func:`distinct_rows` keeps one per key. Deduplicating on a unique key hashes
evenly across tasks, whatever account the rows belong to, so a hot account
never lands in a single task.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.functions import trim_right
from daybook.schemas import ENTRY_KEYS, SOURCES


def source_path(source_dir: str, name: str) -> str:
    """Location of relation ``name`` under ``source_dir``: ``name.parquet``, a file or a folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads relation ``name`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(source_path(source_dir, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """One row per entry key of relation ``name``; repeats are identical copies."""
    return df.dropDuplicates(list(ENTRY_KEYS[name]))


def account_numbers(accounts: DataFrame) -> DataFrame:
    """Accounts with the bank number right-trimmed: (account_id, account_no, account_name)."""
    return accounts.select(
        "account_id",
        trim_right("account_no").alias("account_no"),
        "account_name",
    )


@dataclass(frozen=True)
class ReconSources:
    """The four relations one reconciliation run reads.

    ``landed`` says every relation already holds one row per entry key
    (landed copies); the operators then skip deduplication, which on raw
    extracts is a shuffle of the whole relation.
    """

    accounts: DataFrame
    ledger: DataFrame
    statement_lines: DataFrame
    manual_balances: DataFrame
    landed: bool = False

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> ReconSources:
        """Raw extracts under ``source_dir``, repeats and all."""
        return cls(
            accounts=read_source(spark, source_dir, "accounts"),
            ledger=read_source(spark, source_dir, "ledger"),
            statement_lines=read_source(spark, source_dir, "statement_lines"),
            manual_balances=read_source(spark, source_dir, "manual_balances"),
        )

    @classmethod
    def read_landed(cls, spark: SparkSession, landed_dir: str) -> ReconSources:
        """Tables landed under ``landed_dir/<relation>`` with one row per entry."""
        def landed(name: str) -> DataFrame:
            return spark.read.schema(SOURCES[name]).parquet(os.path.join(landed_dir, name))

        return cls(
            accounts=landed("accounts"),
            ledger=landed("ledger"),
            statement_lines=landed("statement_lines"),
            manual_balances=landed("manual_balances"),
            landed=True,
        )
