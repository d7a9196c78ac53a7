"""Declared-schema reads, landing round trips, history sinks and JDBC options."""

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from daybook.operators import diagnostics, ledger, monthly
from daybook.operators.history import run_log_row
from daybook.params import DAILY_JOB, RUN_FAILED, PERIOD_END
from daybook.plans.reconcile import Reconciliation
from daybook.schemas import KPI, SOURCES
from daybook.sources import landing, sinks
from daybook.sources.jdbc import JdbcRelation, bounds_query, jdbc_options
from daybook.sources.tables import ReconSources, read_source
from tests.compare import assert_same_rows, data_dir


def test_sources_read_with_their_declared_schemas(spark):
    for name, schema in SOURCES.items():
        df = read_source(spark, data_dir("sf0.001"), name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_landing_keeps_one_row_per_entry_and_round_trips(spark):
    target = tempfile.mkdtemp(prefix="landed-") + "/ledger"
    landed = landing.land(spark, data_dir("odd"), "ledger", target)
    raw = read_source(spark, data_dir("odd"), "ledger")
    assert landed.count() == raw.select("entry_id").distinct().count()
    assert_same_rows([tuple(r) for r in landed.collect()], [tuple(r) for r in raw.distinct().collect()], "ledger")


def test_appending_twice_keeps_both_rows_and_replacing_keeps_one(spark):
    root = tempfile.mkdtemp(prefix="kpi-")
    kpi = Reconciliation(ReconSources.read(spark, data_dir("sf0.001")), PERIOD_END).overdue_kpi
    appended, by_day = f"{root}/appended", f"{root}/by_day"
    sinks.append_kpi(kpi, appended)
    sinks.append_kpi(kpi, appended)
    assert sinks.read_kpi_history(spark, appended).count() == 2
    history = read_source(spark, data_dir("sf0.001"), "kpi_history")
    sinks.create_kpi_history_by_day(history, by_day)
    sinks.replace_kpi_day(kpi, by_day)
    sinks.replace_kpi_day(kpi, by_day)
    result = sinks.read_kpi_history(spark, by_day)
    assert result.where(F.col("as_of") == PERIOD_END.as_of).count() == 1
    others = history.where(F.col("as_of") != PERIOD_END.as_of)
    assert_same_rows(
        [tuple(r) for r in result.where(F.col("as_of") != PERIOD_END.as_of).collect()],
        [tuple(r) for r in others.collect()],
        "other days",
    )
    assert result.schema == KPI


def test_run_log_rows_carry_the_key_status_and_error(spark):
    run_at = datetime(2026, 1, 31, 23, 0, 5)
    # The traceback text is made up for the test.
    row = run_log_row(spark, DAILY_JOB, run_at, "Traceback: boom\nline 2").collect()[0]
    assert row.run_key == "2026-01-31 23:00:05 - daily_recon_indicator"
    assert (row.run_date, row.status, row.log_url) == (date(2026, 1, 31), RUN_FAILED, None)
    assert row.error_message == "Traceback: boom\nline 2"


def test_jdbc_reads_are_split_and_bounded_by_the_high_water_mark():
    relation = JdbcRelation("SELECT entry_id, account_id FROM entries", "entry_id", num_partitions=16)
    options = jdbc_options("jdbc:example://erp", relation, 10, 990)
    assert options["partitionColumn"] == "entry_id"
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("10", "990", "16")
    assert "WHERE entry_id <= 990" in options["dbtable"]
    assert "MAX(entry_id)" in bounds_query(relation)
    unsplit = jdbc_options("jdbc:example://erp", JdbcRelation("SELECT * FROM accounts"))
    assert "partitionColumn" not in unsplit and unsplit["dbtable"].startswith("(SELECT * FROM accounts)")


def test_reconciling_landed_tables_skips_the_deduplication_shuffles(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for name in ("accounts", "ledger", "statement_lines", "manual_balances"):
        landing.land(spark, data_dir("odd"), name, f"{root}/{name}")
    landed = Reconciliation(ReconSources.read_landed(spark, root), PERIOD_END)
    raw = Reconciliation(ReconSources.read(spark, data_dir("odd")), PERIOD_END)
    assert_same_rows([tuple(r) for r in landed.overdue_kpi.collect()], [tuple(r) for r in raw.overdue_kpi.collect()], "kpi")
    closing_plan = landed.closing_balances._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(entry_id" not in closing_plan
    assert "hashpartitioning(entry_id" in raw.closing_balances._jdf.queryExecution().executedPlan().toString()
    bank_plan = landed.bank_balances._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line_id" not in bank_plan and "hashpartitioning(balance_id" not in bank_plan


def test_ledger_operators_agree_on_a_landed_ledger(spark):
    target = tempfile.mkdtemp(prefix="landed-") + "/ledger"
    landed = landing.land(spark, data_dir("odd"), "ledger", target)
    raw = read_source(spark, data_dir("odd"), "ledger")
    accounts = read_source(spark, data_dir("odd"), "accounts")
    monthly_rows = read_source(spark, data_dir("odd"), "monthly_balances")
    pairs = [
        (lambda df, u: ledger.signed_amounts(df, 1, u)),
        (lambda df, u: monthly.lookup_account_no(df, accounts, u)),
        (lambda df, u: monthly.monthly_balance_check(monthly_rows, df, accounts, PERIOD_END.activity_since, 1, u)),
        (lambda df, u: diagnostics.ledger_anomalies(df, accounts, PERIOD_END.as_of, u)),
        (lambda df, u: diagnostics.late_ledger_entries(df, 1, 1, u)),
    ]
    for build in pairs:
        assert_same_rows(
            [tuple(r) for r in build(landed, True).collect()],
            [tuple(r) for r in build(raw, False).collect()],
            "landed ledger",
        )
