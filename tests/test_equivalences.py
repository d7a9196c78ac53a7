"""Fast forms against their plain forms, laws of the indicator, and plan shapes."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest

from daybook.operators import ledger as ledger_ops
from daybook.operators import matching
from daybook.params import PERIOD_END
from daybook.plans import runs
from daybook.plans.reconcile import Reconciliation
from daybook.sources.tables import ReconSources
from tests.compare import assert_same_rows, data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_closing_balance_is_the_last_running_balance(spark, scale):
    recon = Reconciliation(ReconSources.read(spark, data_dir(scale)), PERIOD_END)
    from_window = ledger_ops.closing_balances_from_running(recon.running_balances, recon.sources.accounts)
    assert_same_rows(_rows(recon.closing_balances), _rows(from_window), "closing balances")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matching_without_the_grid_equals_the_full_join(spark, scale):
    p = PERIOD_END
    recon = Reconciliation(ReconSources.read(spark, data_dir(scale)), p, stage=False)
    full = matching.reconciled_days(
        recon.erp_daily_latest,
        recon.bank_balances,
        p.cutoff,
        p.as_of,
        p.tolerance_low,
        p.tolerance_high,
        p.status_threshold,
    )
    assert_same_rows(_rows(recon.reconciled_days), _rows(full), "reconciled days")


@pytest.mark.parametrize("mode", ["latest", "as_of"])
def test_indicator_laws(spark, mode):
    sources = ReconSources.read(spark, data_dir("sf0.01"))
    overdue = []
    for high in ["0.00", "2.00", "50.00", "100000.00"]:
        params = replace(PERIOD_END, tolerance_high=Decimal(high), balance_mode=mode)
        row = Reconciliation(sources, params).overdue_kpi.collect()[0]
        assert 0 <= row.overdue_accounts <= row.total_accounts
        assert row.overdue_ratio == pytest.approx(row.overdue_accounts / row.total_accounts)
        overdue.append(row.overdue_accounts)
    assert overdue == sorted(overdue, reverse=True)


def test_row_order_and_repeats_change_nothing(spark):
    base = ReconSources.read(spark, data_dir("sf0.001"))
    shuffled = ReconSources(
        accounts=base.accounts.orderBy("account_name"),
        ledger=base.ledger.unionByName(base.ledger.limit(500)).repartition(7),
        statement_lines=base.statement_lines.unionByName(base.statement_lines).repartition(5),
        manual_balances=base.manual_balances.unionByName(base.manual_balances),
    )
    once = Reconciliation(base, PERIOD_END).account_lag_report
    again = Reconciliation(shuffled, PERIOD_END).account_lag_report
    assert_same_rows(_rows(again), _rows(once), "report")


READ_ONLY_QUERIES = [
    "running_balances",
    "closing_balances",
    "balance_calendar",
    "erp_daily_as_of",
    "bank_balances",
    "reconciled_days",
    "reconciled_days_as_of",
    "account_lag_report",
    "overdue_kpi",
    "overdue_kpi_as_of",
    "monthly_balance_check",
    "missing_balance_days",
    "latest_run_status",
    "kpi_backfill",
    "fee_dependent_days",
    "reconciliation_streaks",
    "ledger_anomalies",
]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, name):
    df = getattr(runs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    assert not re.search(r"Window \[.*\], \[\], \[", plan), f"{name} plans an unpartitioned window"


def test_window_filters_reach_the_statement_scan(spark):
    df = runs.pending_fees(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(posted_at), GreaterThanOrEqual(posted_at" in plan


@pytest.mark.parametrize("mode", ["latest", "as_of"])
def test_report_and_indicator_have_the_published_schemas(spark, mode):
    from daybook.schemas import KPI, REPORT

    recon = Reconciliation(ReconSources.read(spark, data_dir("sf0.001")), PERIOD_END.with_mode(mode))

    def simple(schema):
        return [(f.name, f.dataType) for f in schema.fields]

    assert simple(recon.account_lag_report.schema) == simple(REPORT)
    assert simple(recon.overdue_kpi.schema) == simple(KPI)
