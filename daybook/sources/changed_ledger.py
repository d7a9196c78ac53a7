"""A landed ledger that follows the ERP's later corrections and cancellations.

Three tables under one folder:

* ``entries``: every entry as first recorded, appended once;
* ``changes``: every change, appended once, whether or not its entry has landed;
* ``current``: what readers use, the entries with their last change applied.

``entries`` and ``current`` are partitioned by the period in which an entry was
recorded, which no change alters. A merge rebuilds from the other two tables
just the periods that its rows touch. A period's content therefore depends
only on what was merged and not on order or batches, and a merge that was cut
off is made good by running it again. While a period is being replaced, readers
may miss it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.changes import with_last_changes
from daybook.schemas import LEDGER, LEDGER_CHANGES

PERIOD = "entered_period"
_PERIOD = T.StructField(PERIOD, T.DateType(), True)
_ENTRIES = T.StructType([*LEDGER.fields, _PERIOD])
_CURRENT = T.StructType(
    [
        *LEDGER.fields,
        T.StructField("changed_at", T.TimestampNTZType(), True),
        T.StructField("cancelled", T.BooleanType(), True),
        _PERIOD,
    ]
)


def one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``, which few rows share.

    Rows are dealt by key first. Otherwise every task would sort all it reads, and
    spill it, to find copies that mostly aren't there.
    """
    return rows.repartition(key).dropDuplicates([key])


@dataclass(frozen=True)
class ChangedLedger:
    """The tables of one landed ledger, created empty where they are missing.

    ``period`` is the length of a partition, ``week``, ``month`` or ``year``. It
    has to stay the same for a folder. Shorter ones rebuild less and make more
    files.
    """

    spark: SparkSession
    root: str
    period: str = "month"

    def __post_init__(self) -> None:
        tables = (("entries", _ENTRIES, [PERIOD]), ("changes", LEDGER_CHANGES, []), ("current", _CURRENT, [PERIOD]))
        for name, schema, parts in tables:
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _table(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _entered_period(self) -> Column:
        return F.trunc("entered_at", self.period).alias(PERIOD)

    def read(self) -> DataFrame:
        """One row per entry that is not cancelled, with the time of its last change if it has one."""
        return self._table("current", _CURRENT).where(~F.col("cancelled")).drop("cancelled", PERIOD)

    def merge(self, ledger: DataFrame | None = None, changes: DataFrame | None = None) -> DataFrame:
        """Adds new entries and changes, brings the periods that they touch up to date, and reads the result."""
        touched = self.spark.createDataFrame([], T.StructType([_PERIOD]))
        if ledger is not None:
            rows = ledger.select(*LEDGER.names, self._entered_period())
            self._add(rows, "entries", "entry_id", PERIOD, [PERIOD])
            touched = touched.unionByName(rows.select(PERIOD))
        if changes is not None:
            self._add(changes.select(*LEDGER_CHANGES.names), "changes", "change_id", "changed_at", [])
            entries = self._table("entries", _ENTRIES).select("entry_id", PERIOD)
            touched = touched.unionByName(entries.join(changes, "entry_id", "left_semi").select(PERIOD))
        if ledger is not None or changes is not None:
            self._rebuild(touched.distinct())
        return self.read()

    def _add(self, rows: DataFrame, name: str, key: str, recorded: str, parts: list[str]) -> None:
        """Appends the rows whose key the table lacks.

        Copies of a row share ``recorded``, so what the table holds from before
        the oldest new row is never read.
        """
        table = self._table(name, rows.schema)
        known = table.where(F.col(recorded) >= rows.select(F.min(recorded)).scalar()).select(key)
        new = one_of_each(rows, key).join(known, key, "left_anti")
        new.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(self._path(name))

    def _rebuild(self, periods: DataFrame) -> None:
        entries = self._table("entries", _ENTRIES).join(periods, PERIOD, "left_semi")
        current = with_last_changes(entries, self._table("changes", LEDGER_CHANGES)).select(*_CURRENT.names)
        (
            current.hint("rebalance", PERIOD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PERIOD)
            .parquet(self._path("current"))
        )
