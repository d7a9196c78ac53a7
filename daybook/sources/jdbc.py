"""Extracting the source relations from the ERP's relational database over JDBC.

Each relation is a SELECT that returns its declared columns. Large relations
are read in parallel, split on a numeric key column into ``num_partitions``
ranges. Every partition is a separate connection and would see a different
moment of a live database, so the key's high-water mark is read first and
every partition reads only keys up to it: for append-only relations all
partitions then see the same rows. The extract is landed once as tables and
the reconciliation runs on that copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import SOURCES
from daybook.sources.sinks import read_table, write_table
from daybook.sources.tables import ReconSources


@dataclass(frozen=True)
class JdbcRelation:
    """How to read one relation: a SELECT of its declared columns and how to split it."""

    select_sql: str
    partition_column: str | None = None
    num_partitions: int = 1
    fetch_size: int = 10_000


def _subquery(sql: str) -> str:
    return f"({sql}) extract_rows"


def bounds_query(relation: JdbcRelation) -> str:
    """The one-row query for the split key's range at the start of the extract."""
    column = relation.partition_column
    return _subquery(f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {_subquery(relation.select_sql)}")


def jdbc_options(url: str, relation: JdbcRelation, low=None, high=None) -> dict[str, str]:
    """Reader options for one relation; with a split key, bounded by its high-water mark."""
    options = {"url": url, "fetchsize": str(relation.fetch_size)}
    if relation.partition_column is None or low is None or high is None:
        options["dbtable"] = _subquery(relation.select_sql)
        return options
    bounded = f"SELECT * FROM {_subquery(relation.select_sql)} WHERE "
    bounded += f"{relation.partition_column} <= {high} OR {relation.partition_column} IS NULL"
    options.update(
        {
            "dbtable": _subquery(bounded),
            "partitionColumn": relation.partition_column,
            "lowerBound": str(low),
            "upperBound": str(high),
            "numPartitions": str(relation.num_partitions),
        }
    )
    return options


def read_relation(
    spark: SparkSession, url: str, properties: dict[str, str], name: str, relation: JdbcRelation
) -> DataFrame:
    """Reads relation ``name`` and casts it to its declared schema."""
    low = high = None
    if relation.partition_column is not None:
        extent = (
            spark.read.format("jdbc")
            .options(**properties)
            .option("url", url)
            .option("dbtable", bounds_query(relation))
            .load()
            .first()
        )
        low, high = extent["low"], extent["high"]
    raw = spark.read.format("jdbc").options(**properties).options(**jdbc_options(url, relation, low, high)).load()
    schema = SOURCES[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def land_jdbc_sources(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    relations: dict[str, JdbcRelation],
    target_dir: str,
    fmt: str = "parquet",
) -> ReconSources:
    """Extracts and lands the ERP's five relations; returns the landed copy of the four that a run reads."""
    landed = {}
    for name in ("accounts", "ledger", "statement_lines", "manual_balances", "monthly_balances"):
        path = f"{target_dir}/{name}"
        write_table(read_relation(spark, url, properties, name, relations[name]), path, fmt)
        landed[name] = read_table(spark, path, SOURCES[name], fmt)
    del landed["monthly_balances"]
    return ReconSources(**landed)
