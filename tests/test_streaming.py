"""Streaming queries across file arrivals, stops and restarts equal the batch results."""

import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.params import PERIOD_END
from daybook.plans.reconcile import Reconciliation
from daybook.sources.tables import ReconSources
from daybook.streaming import queries
from daybook.streaming.overdue import StreamingReconciliation
from daybook.streaming.queries import StreamLayout
from daybook.streaming.tables import (
    EntryLog,
    StreamSource,
    compact_partials,
    fold,
    read_partials,
    write_partials,
)
from tests.builders import feb, sources
from tests.compare import assert_same_rows, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _deliver(df, folder, name):
    """Writes ``df`` as one Parquet file and moves it into ``folder`` whole."""
    staging = os.path.join(tempfile.mkdtemp(prefix="staging-"), "out")
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _chunks(df, order_column, parts):
    """Splits a table into ``parts`` pieces by time of arrival, plus re-delivered repeats."""
    ranked = df.withColumn("piece", F.ntile(parts).over(Window.orderBy(order_column)))
    pieces = [ranked.where(F.col("piece") == i + 1).drop("piece") for i in range(parts)]
    repeats = df.sample(fraction=0.2, seed=7)
    return pieces, repeats


@pytest.fixture(scope="module")
def arrivals(spark):
    """The sf0.001 extracts split into files that arrive in two rounds."""
    base = ReconSources.read(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="arrivals-")
    rounds = {}
    for name, df, order in [
        ("ledger", base.ledger, "entered_at"),
        ("statement_lines", base.statement_lines, "fetched_at"),
        ("manual_balances", base.manual_balances, "entered_at"),
    ]:
        pieces, repeats = _chunks(df, order, 4)
        rounds[name] = ([("p0", pieces[0]), ("p1", pieces[1])], [("p2", pieces[2]), ("p3", pieces[3]), ("again", repeats)])
    return base, root, rounds


def _deliver_round(root, rounds, which):
    for name, both in rounds.items():
        for label, df in both[which]:
            _deliver(df, os.path.join(root, name), label)


@pytest.mark.parametrize("glob", [None, "ledger*.parquet"])
def test_files_and_folders_that_arrive_later_are_read(spark, glob):
    ledger = ReconSources.read(spark, data_dir("sf0.001")).ledger.limit(30).cache()
    root = tempfile.mkdtemp(prefix="mixed-")
    feed = StreamSource(root, glob).read(spark, "ledger")
    target = tempfile.mkdtemp(prefix="landed-")

    def land():
        writer = feed.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{target}/checkpoint")
        writer.start(f"{target}/rows").awaitTermination()
        return spark.read.schema(ledger.schema).parquet(f"{target}/rows").count()

    land()
    _deliver(ledger, root, "ledger-1")
    assert land() == 30
    ledger.repartition(2).write.parquet(f"{root}/ledger-2.parquet")
    assert land() == 60


def _source(root, name):
    return StreamSource(os.path.join(root, name), max_files_per_trigger=1)


def test_streams_resume_and_count_each_row_once(spark, arrivals):
    base, _, rounds = arrivals
    root = tempfile.mkdtemp(prefix="streams-")
    layout = StreamLayout(os.path.join(root, "state"))
    streams = StreamingReconciliation(
        spark,
        _source(root, "ledger"),
        _source(root, "statement_lines"),
        _source(root, "manual_balances"),
        base.accounts,
        layout,
        PERIOD_END,
    )

    def run_all():
        for query in streams.start():
            query.awaitTermination()

    _deliver_round(root, rounds, 0)
    run_all()
    queries.compact(spark, layout)
    _deliver_round(root, rounds, 1)
    run_all()
    run_all()

    batch = Reconciliation(base, PERIOD_END)
    landed = queries.read_landed_ledger(spark, layout)
    assert_same_rows(_rows(landed), _rows(base.ledger.dropDuplicates(["entry_id"])), "landed ledger")
    assert_same_rows(_rows(queries.read_daily_movements(spark, layout)), _rows(batch.daily_movements), "movements")
    recon = streams.reconciliation()
    assert_same_rows(_rows(recon.closing_balances), _rows(batch.closing_balances), "closing balances")
    assert_same_rows(_rows(recon.bank_balances), _rows(batch.bank_balances), "bank balances")
    assert_same_rows(_rows(recon.last_statement_days), _rows(batch.last_statement_days), "statement days")
    assert_same_rows(_rows(streams.current_kpi()), _rows(batch.overdue_kpi), "indicator")
    queries.compact(spark, layout)
    queries.compact(spark, layout)
    assert_same_rows(_rows(queries.read_daily_movements(spark, layout)), _rows(batch.daily_movements), "compacted")
    assert_same_rows(_rows(streams.current_kpi()), _rows(batch.overdue_kpi), "indicator after compaction")


def test_a_replayed_batch_rewrites_the_same_rows(spark):
    made = sources(spark, [(1, "A", "a")], [(1, feb(1), "cr", 5), (1, feb(2), "db", 3), (1, feb(2), "db", 3)])
    log = EntryLog(os.path.join(tempfile.mkdtemp(prefix="log-"), "ledger"), "ledger")
    first = _rows(log.new_rows(made.ledger, 0))
    log.write(log.new_rows(made.ledger, 0), 0)
    replayed = _rows(log.new_rows(made.ledger, 0))
    log.write(log.new_rows(made.ledger, 0), 0)
    assert_same_rows(replayed, first, "replayed batch")
    assert log.new_rows(made.ledger.unionByName(made.ledger), 1).count() == 0
    assert_same_rows(_rows(log.read(spark)), _rows(made.ledger.dropDuplicates(["entry_id"])), "log")


def test_old_files_and_folder_extracts_are_read(spark):
    root = tempfile.mkdtemp(prefix="extracts-")
    layout = StreamLayout(os.path.join(root, "state"))
    source = StreamSource.table_in(root, "ledger")
    extract = os.path.join(root, "ledger.parquet")
    one = sources(spark, [(1, "A", "a")], [(1, feb(1), "cr", 5)]).ledger
    one.coalesce(1).write.parquet(extract)
    queries.start_ledger_feed(spark, source, layout).awaitTermination()
    two = one.withColumn("entry_id", F.col("entry_id") + 100)
    before = set(os.listdir(extract))
    two.coalesce(1).write.mode("append").parquet(extract)
    for name in set(os.listdir(extract)) - before:
        os.utime(os.path.join(extract, name), (1_600_000_000, 1_600_000_000))
    queries.start_ledger_feed(spark, source, layout).awaitTermination()
    assert queries.read_landed_ledger(spark, layout).count() == 2


def test_a_batch_opens_only_the_log_folders_of_its_days(spark):
    log = EntryLog(os.path.join(tempfile.mkdtemp(prefix="log-"), "ledger"), "ledger")
    made = sources(spark, [(1, "A", "a")], [(1, feb(d), "cr", 5) for d in range(1, 9)]).ledger
    made = made.withColumn("entered_at", F.col("posted_at"))
    log.write(log.new_rows(made, 0), 0)
    batch = made.where(F.to_date("posted_at") == F.lit(feb(3)))
    assert len(log._logged(spark).inputFiles()) == 8
    assert len(log._logged(spark, [feb(3)]).inputFiles()) == 1
    assert log.new_rows(batch, 1).count() == 0


def test_a_late_fee_still_adjusts_its_balance(spark):
    params = PERIOD_END.with_as_of(feb(10))
    early = sources(spark, [(178, "G", "Fees")], bank=[(178, feb(10), "avail", 0)])
    late = sources(spark, [(178, "G", "Fees")], raw_lines=[(178, feb(10), "Tarifas Pendentes", -30)])
    root = os.path.join(tempfile.mkdtemp(prefix="late-fee-"), uuid.uuid4().hex)
    layout = StreamLayout(os.path.join(root, "state"))
    lines = StreamSource(os.path.join(root, "lines"))
    for i, batch in enumerate([early, late]):
        _deliver(batch.statement_lines, os.path.join(root, "lines"), f"l{i}")
        queries.start_statement_feed(spark, lines, layout, params).awaitTermination()
    rows = queries.read_bank_balances(spark, layout, early.accounts, params).collect()
    assert [(r.day, r.account_no, float(r.balance)) for r in rows] == [(feb(10), "G", -30.0)]


def test_compaction_folds_committed_batches_only(spark):
    schema = T.StructType(
        [T.StructField("account_id", T.LongType()), T.StructField("total", T.DecimalType(38, 2))]
    )
    target = os.path.join(tempfile.mkdtemp(prefix="partials-"), "sums")
    batches = {0: [(1, "1.00"), (2, "5.00")], 1: [(1, "2.50")], 2: [(2, None), (3, "4.00")]}
    for batch_id, rows in batches.items():
        frame = spark.createDataFrame([(k, None if v is None else Decimal(v)) for k, v in rows], schema)
        write_partials(frame, target, batch_id)

    def totals():
        folded = fold(read_partials(spark, target, schema), ["account_id"], ["total"], [])
        return {r.account_id: r.total for r in folded.collect()}

    expected = {1: Decimal("3.50"), 2: Decimal("5.00"), 3: Decimal("4.00")}
    assert totals() == expected
    compact_partials(spark, target, schema, ["account_id"], ["total"], [], through=1)
    assert totals() == expected
    compact_partials(spark, target, schema, ["account_id"], ["total"], [], through=1)
    compact_partials(spark, target, schema, ["account_id"], ["total"], [], through=2)
    assert totals() == expected
    unfinished = os.path.join(target, "_snapshots", "through=9")
    os.makedirs(unfinished)
    assert totals() == expected
