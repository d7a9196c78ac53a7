"""Publishing: landed source tables, the indicator history and the run log.

Tables are Parquet folders by default; ``fmt`` selects another file format
that the cluster ships. Appends add files and never rewrite existing ones.
Replacing one day of the indicator history uses dynamic partition overwrite,
so only that day's partition is rewritten and other days are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.params import RUN_SUCCEEDED
from daybook.schemas import KPI, RUN_LOG
from daybook.sources.workspace import path_exists


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Writes a new table at ``path``; an existing table there is left alone and is an error."""
    df.write.format(fmt).mode(mode).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path).select(*[f.name for f in schema.fields])


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends ``df`` to the table at ``path``, creating it when missing."""
    df.write.format(fmt).mode("append").save(path)


def append_kpi(kpi: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Adds the run's indicator row to the history; a rerun adds another row."""
    append_rows(kpi.select(*[f.name for f in KPI.fields]), path, fmt)


#: Begins the names of a run's files; its id follows.
_RUN_FILE = "run-"


def _run_of(file_name: Column) -> Column:
    """The id of the run that published a file, or an empty text for files without one."""
    return F.regexp_extract(file_name, f"^{_RUN_FILE}([0-9a-f]+)-", 1)


def publish_kpi(kpi: DataFrame, staging: str, path: str, run_id: str, fmt: str = "parquet") -> list[str]:
    """Adds the run's indicator to the history as files that this run can withdraw again.

    Returns those files. Readers of :func:`read_committed_kpi` see them once the
    log has a success row of the same run.
    """
    return _move_in(kpi.select(*[f.name for f in KPI.fields]), staging, path, run_id, fmt)


def _move_in(rows: DataFrame, staging: str, path: str, run_id: str, fmt: str) -> list[str]:
    """Writes ``rows`` under ``staging`` and moves the finished files to ``path``, named for their run."""
    spark = rows.sparkSession
    write_table(rows, staging, fmt)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    source = jvm.org.apache.hadoop.fs.Path(staging)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target)
    moved = []
    for status in fs.listStatus(source):
        name = status.getPath().getName()
        if name.startswith("part-"):
            file = jvm.org.apache.hadoop.fs.Path(target, f"{_RUN_FILE}{run_id}-{name}")
            if not fs.rename(status.getPath(), file):
                withdraw(spark, moved)
                raise OSError(f"{file.toString()} could not be published")
            moved.append(file.toString())
    return moved


def withdraw(spark: SparkSession, files: list[str]) -> None:
    """Removes files that :func:`publish_kpi` returned in this run."""
    for file in files:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, False)


def create_kpi_history_by_day(history: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes an indicator history partitioned by reference day."""
    history.select(*[f.name for f in KPI.fields]).write.format(fmt).mode("errorifexists").partitionBy(
        "as_of"
    ).save(path)


def replace_kpi_day(kpi: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes the run's indicator so it replaces every row of its reference day.

    The history must be partitioned by ``as_of``; only the partitions present
    in ``kpi`` are rewritten, so a rerun leaves one row for its day.
    """
    (
        kpi.select(*[f.name for f in KPI.fields])
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .save(path)
    )


def read_kpi_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, KPI, fmt)


def _by_run(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """The table at ``path`` with the id of the run that published each row, as ``run_id``."""
    rows = spark.read.format(fmt).schema(schema).load(path)
    return rows.select(*[f.name for f in schema.fields], _run_of(F.col("_metadata.file_name")).alias("run_id"))


def read_committed_kpi(spark: SparkSession, path: str, run_log: str, fmt: str = "parquet") -> DataFrame:
    """The indicator history without rows of runs whose success isn't logged.

    Rows that no run published, such as imported ones, always show.
    """
    history = _by_run(spark, path, KPI, fmt)
    succeeded = _by_run(spark, run_log, RUN_LOG, fmt).where(F.col("status") == RUN_SUCCEEDED)
    committed = succeeded.select("run_id").where("run_id <> ''").distinct().withColumn("committed", F.lit(True))
    shown = history.join(committed, "run_id", "left").where("run_id = '' OR committed")
    return shown.select(*[f.name for f in KPI.fields])


def interrupted_runs(spark: SparkSession, path: str, run_log: str, fmt: str = "parquet") -> DataFrame:
    """Runs that published an indicator and never logged an outcome: ``run_id, run_at``."""
    published = _by_run(spark, path, KPI, fmt).select("run_id", "run_at").where("run_id <> ''")
    if path_exists(spark, run_log):
        published = published.join(_by_run(spark, run_log, RUN_LOG, fmt).select("run_id"), "run_id", "left_anti")
    return published.distinct()


def append_run_log(
    row: DataFrame, path: str, fmt: str = "parquet", staging: str | None = None, run_id: str = ""
) -> None:
    """Adds a row to the run log; with ``run_id``, as the outcome of that run, by way of ``staging``."""
    row = row.select(*[f.name for f in RUN_LOG.fields])
    if staging:
        _move_in(row, staging, path, run_id, fmt)
    else:
        append_rows(row, path, fmt)


def read_run_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, RUN_LOG, fmt)
