"""Streaming ingestion and continuously maintained reconciliation parts.

Each feed is one streaming query over its extract files whose micro-batches
are handled by ``foreachBatch`` with writes keyed by the batch id, so a batch
replayed after a failure rewrites exactly what it wrote before. No streaming
state is kept: the entry logs (see :mod:`daybook.streaming.tables`) remember
every key ever seen, and late rows are never dropped.

* The ledger feed logs distinct entries and keeps, per batch, partial sums
  per (account id, day) and per account id.
* The statement feed logs the available-balance and pending-fee lines and
  keeps, per batch, the latest line time per account id.
* The hand-kept feed logs the balances from the cutoff on.

Readers fold the partials and derive bank rows from the logs, joining
account numbers then, so a fee that arrives after its day's balance still
adjusts it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybook.functions import as_money_sum, day_of, label_equals, ntz, signed_amount
from daybook.operators import bank as bank_ops
from daybook.params import ReconParams
from daybook.schemas import MONEY_SUM
from daybook.sources.tables import account_numbers
from daybook.streaming.tables import (
    EntryLog,
    StreamSource,
    compact_partials,
    fold,
    last_committed_batch,
    read_partials,
    write_partials,
)

DAILY_PARTIALS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("net_amount", MONEY_SUM),
    ]
)
CLOSING_PARTIALS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("balance", MONEY_SUM),
    ]
)
STATEMENT_PARTIALS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("last_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Trigger:
    """How a query runs: until the input present at start is done, or continuously."""

    available_now: bool = True
    processing_time: str = "1 minute"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time)


@dataclass(frozen=True)
class StreamLayout:
    """Where the logs, partial tables and checkpoints live, under one shared folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def ledger_log(self) -> EntryLog:
        return EntryLog(self.table("ledger"), "ledger")

    @property
    def statement_log(self) -> EntryLog:
        return EntryLog(self.table("balance_lines"), "statement_lines")

    @property
    def manual_log(self) -> EntryLog:
        return EntryLog(self.table("manual_balances"), "manual_balances")


def _start(batches: DataFrame, handle, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    writer = batches.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_ledger_feed(
    spark: SparkSession,
    source: StreamSource,
    layout: StreamLayout,
    credit_code: int = 1,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Logs distinct ledger entries and keeps partial daily and closing sums."""
    log = layout.ledger_log

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = log.new_rows(batch, batch_id).persist()
        try:
            log.write(new, batch_id)
            signed = new.select(
                "account_id",
                day_of("posted_at").alias("day"),
                signed_amount("direction", "amount", credit_code).alias("signed_amount"),
            )
            daily = signed.groupBy("account_id", "day").agg(
                as_money_sum(F.sum("signed_amount")).alias("net_amount")
            )
            write_partials(daily, layout.table("daily_partials"), batch_id)
            closing = signed.groupBy("account_id").agg(
                F.max("day").alias("last_day"), as_money_sum(F.sum("signed_amount")).alias("balance")
            )
            write_partials(closing, layout.table("closing_partials"), batch_id)
        finally:
            new.unpersist()

    return _start(source.read(spark, "ledger"), handle, layout.checkpoint("ledger"), trigger)


def start_statement_feed(
    spark: SparkSession,
    source: StreamSource,
    layout: StreamLayout,
    params: ReconParams,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Logs balance and fee lines and keeps the latest line time per account id.

    A maximum is unchanged by repeats, so the latest time is taken over the
    raw batch.
    """
    log = layout.statement_log
    relevant = label_equals("description", params.available_label) | (
        label_equals("description", params.fee_label) & (F.col("posted_at") >= ntz(params.cutoff))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(log.new_rows(batch.where(relevant), batch_id), batch_id)
        latest = batch.groupBy("account_id").agg(F.max("posted_at").alias("last_at"))
        write_partials(latest, layout.table("statement_partials"), batch_id)

    return _start(source.read(spark, "statement_lines"), handle, layout.checkpoint("statement_lines"), trigger)


def start_manual_feed(
    spark: SparkSession,
    source: StreamSource,
    layout: StreamLayout,
    params: ReconParams,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Logs the hand-kept balances posted from the cutoff on."""
    log = layout.manual_log

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(log.new_rows(batch.where(F.col("posted_at") >= ntz(params.cutoff)), batch_id), batch_id)

    return _start(source.read(spark, "manual_balances"), handle, layout.checkpoint("manual_balances"), trigger)


def read_landed_ledger(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return layout.ledger_log.read(spark)


def read_daily_movements(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    partials = read_partials(spark, layout.table("daily_partials"), DAILY_PARTIALS)
    return fold(partials, ["account_id", "day"], ["net_amount"], [])


def read_closing_balances(spark: SparkSession, layout: StreamLayout, accounts: DataFrame) -> DataFrame:
    """Closing balances of known ids with at least one dated entry so far."""
    partials = read_partials(spark, layout.table("closing_partials"), CLOSING_PARTIALS)
    return (
        fold(partials, ["account_id"], ["balance"], ["last_day"])
        .where(F.col("last_day").isNotNull())
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .select("account_id", "last_day", "balance")
    )


def read_last_statement_days(spark: SparkSession, layout: StreamLayout, accounts: DataFrame) -> DataFrame:
    partials = read_partials(spark, layout.table("statement_partials"), STATEMENT_PARTIALS)
    numbers = account_numbers(accounts).select("account_id", "account_no")
    return (
        fold(partials, ["account_id"], [], ["last_at"])
        .join(numbers, "account_id")
        .groupBy("account_no")
        .agg(day_of(F.max("last_at")).alias("last_statement_day"))
    )


def read_bank_balances(
    spark: SparkSession, layout: StreamLayout, accounts: DataFrame, params: ReconParams
) -> DataFrame:
    """All bank rows so far, built from the logged lines and hand-kept balances.

    The logs hold one row per key already, so no deduplication runs here.
    """
    p = params
    return bank_ops.bank_balances(
        layout.statement_log.read(spark),
        layout.manual_log.read(spark),
        accounts,
        p.available_label,
        p.fee_label,
        p.fee_account_ids,
        p.cutoff,
        unique=True,
    )


def compact(spark: SparkSession, layout: StreamLayout) -> None:
    """Folds the committed batches of every partial table into snapshots.

    Safe while the feeds run: only batches their checkpoints have committed
    are folded, and readers keep combining the snapshot with later batches.
    """
    tables = [
        ("ledger", "daily_partials", DAILY_PARTIALS, ["account_id", "day"], ["net_amount"], []),
        ("ledger", "closing_partials", CLOSING_PARTIALS, ["account_id"], ["balance"], ["last_day"]),
        ("statement_lines", "statement_partials", STATEMENT_PARTIALS, ["account_id"], [], ["last_at"]),
    ]
    for feed, name, schema, keys, sums, maxima in tables:
        through = last_committed_batch(spark, layout.checkpoint(feed))
        if through is not None:
            compact_partials(spark, layout.table(name), schema, keys, sums, maxima, through)
