"""File streams of extracts, entry logs and per-batch partial tables.

Extract files of one relation arrive in a folder; :class:`StreamSource`
reads them as a stream with the relation's declared schema.

An :class:`EntryLog` is the landed, deduplicated copy of one relation, written
by ``foreachBatch``: batch ``n`` writes its new entries under
``recorded_day=<day>/batch_id=<n>``. An entry is new when no earlier batch
logged its key; since repeated copies of an entry are identical, they share
the day they were recorded, so that lookup opens only the folders of the days
present in the batch, however many other days the log holds. The log is the memory of every key ever seen,
so no streaming state grows with the feed. A batch that is replayed after a
failure computes the same new rows (only earlier batches are excluded) and
overwrites its own folders, so a replay never doubles a row.

Partial tables hold one aggregate per key and batch under ``batch_id=<n>``,
written the same idempotent way; readers fold them (sum of sums, maximum of
maxima). :func:`compact_partials` folds every committed batch into a
snapshot under ``_snapshots/through=<n>`` (a folder Spark's readers skip),
after which readers combine the newest snapshot with later batches only.
Batch folders are left in place for a retention policy to remove.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.schemas import ENTRY_KEYS, SOURCES
from daybook.sources.workspace import path_exists

BATCH = "batch_id"
RECORDED_DAY = "recorded_day"

# Spark's folder name for a missing partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

# A file counts as new until it was read, however old it is: re-delivered and
# copied extracts keep their old dates.
MAX_FILE_AGE = "36500d"

# The column of each streamed relation that says when a row was recorded;
# identical copies of an entry share it.
RECORDED_AT = {
    "ledger": "entered_at",
    "statement_lines": "fetched_at",
    "manual_balances": "entered_at",
}


@dataclass(frozen=True)
class StreamSource:
    """A folder where extract files of one relation arrive.

    An extract is a file, or a folder of part files; both may arrive at any
    time. ``glob`` restricts the extracts read (for example ``ledger.parquet`` in
    a folder shared by several relations).
    ``max_files_per_trigger`` bounds a micro-batch.
    """

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    @classmethod
    def table_in(cls, folder: str, name: str) -> StreamSource:
        """The extract ``<folder>/<name>.parquet`` read as a stream."""
        return cls(folder, f"{name}.parquet")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        reader = spark.readStream.schema(SOURCES[name]).option("maxFileAge", MAX_FILE_AGE)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # Every micro-batch looks again for what a pattern matches, files and folders alike.
        # The braces make a pattern of a plain name.
        return reader.parquet(f"{self.path}/{{{self.glob}}}" if self.glob else f"{self.path}/[^_.]*")


def _with_partitions(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(n, t, True) for n, t in extra])


@dataclass(frozen=True)
class EntryLog:
    """The landed distinct entries of relation ``name`` under ``path``."""

    path: str
    name: str

    @property
    def key(self) -> str:
        return ENTRY_KEYS[self.name][0]

    @property
    def _schema(self) -> T.StructType:
        return _with_partitions(SOURCES[self.name], (BATCH, T.LongType()), (RECORDED_DAY, T.DateType()))

    def _logged(self, spark: SparkSession, days: Sequence[date | None] | None = None) -> DataFrame:
        """The whole log, or its folders of the given days."""
        folders = [self.path] if days is None else [f"{self.path}/{RECORDED_DAY}={day or NO_DAY}" for day in days]
        folders = [folder for folder in folders if path_exists(spark, folder)]
        if not folders:
            return spark.createDataFrame([], self._schema)
        return spark.read.schema(self._schema).option("basePath", self.path).parquet(*folders)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's entries that no earlier batch logged, one row per key."""
        spark = batch.sparkSession
        rows = batch.dropDuplicates([self.key]).withColumn(
            RECORDED_DAY, F.to_date(RECORDED_AT[self.name])
        )
        # One row per day of the batch.
        days = [row[0] for row in rows.select(RECORDED_DAY).distinct().collect()]
        seen = self._logged(spark, days).where(F.col(BATCH) < F.lit(batch_id)).select(self.key)
        return rows.join(seen, self.key, "left_anti")

    def write(self, new_rows: DataFrame, batch_id: int) -> None:
        (
            new_rows.hint("rebalance", RECORDED_DAY)
            .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RECORDED_DAY, BATCH)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Every logged entry, with the relation's declared columns."""
        return self._logged(spark).select(*[f.name for f in SOURCES[self.name].fields])


SNAPSHOTS = "_snapshots"


def write_partials(partials: DataFrame, target: str, batch_id: int) -> None:
    partials.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")


def _child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The ``n`` of every child ``<prefix><n>`` of ``folder``, if it exists."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            numbers.append(int(name[len(prefix):]))
    return numbers


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The highest batch id the streaming query at ``checkpoint`` has committed."""
    committed = _child_numbers(spark, f"{checkpoint}/commits", "")
    return max(committed) if committed else None


def _latest_snapshot(spark: SparkSession, target: str) -> int | None:
    done = [
        n
        for n in _child_numbers(spark, f"{target}/{SNAPSHOTS}", "through=")
        if path_exists(spark, f"{target}/{SNAPSHOTS}/through={n}/_SUCCESS")
    ]
    return max(done) if done else None


def read_partials(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Every partial row of ``target``: the newest snapshot plus the batches after it."""
    columns = [f.name for f in schema.fields]
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    with_batch = _with_partitions(schema, (BATCH, T.LongType()))
    batches = spark.read.schema(with_batch).parquet(target)
    through = _latest_snapshot(spark, target)
    if through is None:
        return batches.select(*columns)
    snapshot = spark.read.schema(schema).parquet(f"{target}/{SNAPSHOTS}/through={through}")
    return snapshot.select(*columns).unionByName(batches.where(F.col(BATCH) > through).select(*columns))


def compact_partials(
    spark: SparkSession,
    target: str,
    schema: T.StructType,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
    through: int,
) -> None:
    """Folds the snapshot and every batch up to ``through`` into a new snapshot.

    ``through`` must be a batch the writing query has committed (see
    :func:`last_committed_batch`), so no later replay can change it.
    """
    if not path_exists(spark, target) or through == _latest_snapshot(spark, target):
        return
    with_batch = _with_partitions(schema, (BATCH, T.LongType()))
    previous = _latest_snapshot(spark, target)
    batches = spark.read.schema(with_batch).parquet(target).where(F.col(BATCH) <= through)
    columns = [f.name for f in schema.fields]
    rows = batches.select(*columns)
    if previous is not None:
        snapshot = spark.read.schema(schema).parquet(f"{target}/{SNAPSHOTS}/through={previous}")
        rows = snapshot.select(*columns).unionByName(batches.where(F.col(BATCH) > previous).select(*columns))
    fold(rows, keys, sums, maxima).write.mode("overwrite").parquet(f"{target}/{SNAPSHOTS}/through={through}")


def fold(partials: DataFrame, keys: Sequence[str], sums: Sequence[str], maxima: Sequence[str]) -> DataFrame:
    """Folds per-batch partials into one row per key."""
    return partials.groupBy(*keys).agg(
        *[F.sum(c).cast(partials.schema[c].dataType).alias(c) for c in sums],
        *[F.max(c).alias(c) for c in maxima],
    )
