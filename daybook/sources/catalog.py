"""Sources and published tables by their names in the session's catalog.

A published table is replaced by writing the new rows to a folder of their own
and then pointing the table there. Readers see the old rows or the new ones and
never a half-written table, and a run that fails before that point changes
nothing. Folders of earlier versions stay for the warehouse's retention to clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import SOURCES
from daybook.sources.tables import ReconSources, source_path


def table_name(database: str, name: str) -> str:
    """The full name of a table, quoted for SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in (database, name))


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Creates an empty database whose tables are kept under ``location``."""
    quoted = "`" + database.replace("`", "``") + "`"
    spark.sql(f"CREATE DATABASE {quoted} LOCATION '{location}'")


def register_extracts(spark: SparkSession, source_dir: str, database: str, names: tuple[str, ...]) -> None:
    """Makes the extracts under ``source_dir`` tables of ``database``; their files stay where they are."""
    for name in names:
        path = source_path(source_dir, name)
        spark.catalog.createTable(table_name(database, name), path, "parquet", SOURCES[name])


def read_named(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The columns that source ``name`` declares, from the table of that name."""
    return spark.table(table_name(database, name)).select(*SOURCES[name].names)


def named_sources(spark: SparkSession, database: str, landed: bool = False) -> ReconSources:
    """The relations of one reconciliation, read by table name."""
    names = ("accounts", "ledger", "statement_lines", "manual_balances")
    return ReconSources(**{name: read_named(spark, database, name) for name in names}, landed=landed)


def replace_named(rows: DataFrame, database: str, name: str, root: str, fmt: str = "parquet", **options: str) -> None:
    """Makes ``rows`` the content of a table, which is created if it is missing.

    The files go to a new folder under ``root``, in the format ``fmt`` and with
    the writer's ``options``. An existing table must have that format and the
    same columns.
    """
    spark = rows.sparkSession
    table = table_name(database, name)
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    rows.write.format(fmt).options(**options).mode("errorifexists").save(path)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path, fmt, rows.schema)
        return
    known = spark.table(table).dtypes
    if known != rows.dtypes:
        raise ValueError(f"{table} has the columns {known}, not {rows.dtypes}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def append_named(rows: DataFrame, database: str, name: str) -> None:
    """Adds ``rows`` to an existing table, by column name."""
    table = table_name(database, name)
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)
