"""Landing the raw extracts as typed tables.

Each source is read once with its declared schema, repeated copies of an
entry are dropped on the entry key, and the result is written as a table.
Computing from the landed copy gives every later query one consistent
snapshot, even when the source is read at different moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.functions import trim_right
from daybook.schemas import SOURCES
from daybook.sources.sinks import read_table, write_table
from daybook.sources.tables import distinct_rows, read_source


def prepare_landing(raw: DataFrame, name: str) -> DataFrame:
    """The rows of source ``name`` as they are landed."""
    if name == "accounts":
        return raw.withColumn("account_no", trim_right("account_no"))
    if name == "monthly_balances":
        return raw
    return distinct_rows(raw, name)


def land(spark: SparkSession, source_dir: str, name: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Lands source ``name`` from ``source_dir`` at ``target`` and returns the table read back."""
    rows = prepare_landing(read_source(spark, source_dir, name), name)
    write_table(rows, target, fmt)
    return read_table(spark, target, SOURCES[name], fmt)
