"""Merging overlapping ledger extracts into the landed ledger by entry key.

The landed ledger is partitioned by the day an entry was recorded
(``entered_day``). Repeated copies of an entry are identical, so an incoming
entry can only collide with landed rows of its own entry day. The key lookup
therefore reads only the landed partitions whose days occur in the extract;
the rest of the history is never scanned. New entries are appended once, and
merging the same extract again appends nothing.

Writes are rebalanced on the entry day first, so each day lands in few files
instead of one file per writing task; adaptive execution splits a day that
is too large for one task and packs small days together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.schemas import LEDGER
from daybook.sources.workspace import path_exists

ENTERED_DAY = "entered_day"
_LANDED = T.StructType(LEDGER.fields + [T.StructField(ENTERED_DAY, T.DateType(), True)])
_COLUMNS = [f.name for f in LEDGER.fields]


def _with_entered_day(entries: DataFrame) -> DataFrame:
    return entries.select(*_COLUMNS, F.to_date("entered_at").alias(ENTERED_DAY))


def write_landed_ledger(entries: DataFrame, path: str) -> None:
    """Writes distinct entries as the landed ledger, partitioned by entry day."""
    rows = _with_entered_day(entries.dropDuplicates(["entry_id"]))
    rows.hint("rebalance", ENTERED_DAY).write.mode("errorifexists").partitionBy(ENTERED_DAY).parquet(path)


def read_landed_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LANDED).parquet(path).select(*_COLUMNS)


def merge_ledger_extract(spark: SparkSession, path: str, extract: DataFrame) -> DataFrame:
    """Appends the extract's entries that the landed ledger lacks; returns the landed ledger."""
    incoming = _with_entered_day(extract.dropDuplicates(["entry_id"]))
    if path_exists(spark, path):
        extract_days = incoming.select(ENTERED_DAY).distinct()
        landed_keys = (
            spark.read.schema(_LANDED)
            .parquet(path)
            .select(ENTERED_DAY, "entry_id")
            .join(extract_days, ENTERED_DAY, "left_semi")
        )
        incoming = incoming.join(landed_keys, [ENTERED_DAY, "entry_id"], "left_anti")
    incoming.hint("rebalance", ENTERED_DAY).write.mode("append").partitionBy(ENTERED_DAY).parquet(path)
    return read_landed_ledger(spark, path)
