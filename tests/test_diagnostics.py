"""Diagnostic reports on small made-up inputs."""

from datetime import date, datetime
from decimal import Decimal

from daybook import schemas
from daybook.operators import diagnostics
from tests.builders import feb


def test_streaks_split_open_days_into_runs(spark):
    reconciled = {3, 7}
    status = spark.createDataFrame(
        [("A", feb(d), d in reconciled) for d in range(1, 11)] + [("B", feb(d), True) for d in range(1, 11)],
        "account_no string, day date, reconciled boolean",
    )
    rows = {r.account_no: tuple(r)[1:] for r in diagnostics.reconciliation_streaks(status, feb(1), feb(10)).collect()}
    assert rows == {"A": (8, 3, 3), "B": (0, 0, 0)}


def test_stalled_feeds_count_weekdays_after_the_last_statement(spark):
    report = spark.createDataFrame(
        [("A", "a", None, None, "x", True), ("B", "b", None, None, "x", False)], schemas.REPORT
    )
    last = spark.createDataFrame(
        [("A", date(2026, 1, 30)), ("B", date(2026, 1, 26))], "account_no string, last_statement_day date"
    )
    rows = {r.account_no: (r.days_behind, r.weekdays_behind, r.is_overdue) for r in
            diagnostics.stalled_feeds(report, last, date(2026, 2, 2)).collect()}
    # 30 Jan 2026 is a Friday: only Monday 2 Feb follows among weekdays, so feed A still runs.
    assert rows == {"B": (7, 5, False)}


def test_ids_that_share_a_number_are_no_correction(spark):
    accounts = spark.createDataFrame([(1, "10-1", "a"), (2, "10-1", "b")], schemas.ACCOUNTS)
    columns = "balance_id long, account_id long, posted_at timestamp_ntz, balance decimal(18,2), entered_at timestamp_ntz"
    row = lambda i, account, balance, hour: (i, account, datetime(2026, 2, 3), Decimal(balance), datetime(2026, 2, 4, hour))
    shared = spark.createDataFrame([row(1, 1, 5, 1), row(2, 2, 7, 1)], columns)
    assert diagnostics.manual_balance_corrections(shared, accounts, feb(1)).count() == 0
    corrected = spark.createDataFrame([row(1, 1, 5, 1), row(2, 1, 7, 2), row(3, 2, 9, 1)], columns)
    found = diagnostics.manual_balance_corrections(corrected, accounts, feb(1)).collect()
    assert [(r.account_id, r.balance_rows, int(r.latest_balance)) for r in found] == [(1, 2, 7)]


def test_anomalies_are_flagged_before_copies_are_merged(spark):
    accounts = spark.createDataFrame([(1, "10-1", "a")], schemas.ACCOUNTS)
    at = datetime(2026, 2, 3)
    columns = "entry_id long, account_id long, posted_at timestamp_ntz, direction int, amount decimal(18,2)"
    entries = [(1, 1, at, 1, Decimal(5)), (2, 9, at, 1, Decimal(5)), (2, 9, at, 1, Decimal(5)), (3, 1, None, None, None)]
    found = diagnostics.ledger_anomalies(spark.createDataFrame(entries, columns), accounts, feb(10))
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, 9, True, False, False, False, False),
        (3, 1, False, True, False, True, True),
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_every_lag_class_has_a_row_even_for_an_empty_report(spark):
    empty = spark.createDataFrame([], schemas.REPORT)
    rows = diagnostics.lag_distribution(empty).collect()
    assert sorted(r.bucket for r in rows) == sorted(diagnostics.LAG_BUCKETS)
    assert all(r.report_rows == 0 and r.accounts == 0 for r in rows)
