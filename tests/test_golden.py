"""Hand-worked reconciliation cases: expected reports and indicators.

Every row here is made up. Dates are days of February 2026 and the run is as
of 10 February, with the production cutoff of 1 December 2025.
"""

from datetime import date, datetime

import pytest

from daybook.params import ReconParams
from daybook.plans.reconcile import Reconciliation
from tests.builders import feb, sources
from tests.compare import assert_same_rows

PARAMS = ReconParams(as_of=feb(10), run_at=datetime(2026, 2, 10, 23, 0))
NEVER = "mais que 2 meses."

ACCOUNTS = [
    (1, "A", "Exact"),
    (2, "B", "Upper bound"),
    (3, "C", "Just over"),
    (4, "D", "Just under"),
    (5, "E", "One day"),
    (6, "F", "Two days"),
    (178, "G", "Fee account"),
    (8, "H", "Fee ignored"),
    (9, "I", "Empty"),
    (10, "J", "Clamped"),
    (11, "K", "Conta apl"),
    (12, "L", "Shared"),
    (13, "L", "Shared APL"),
    (14, "M", "Manual only"),
    (15, "N", "Manual match"),
    (16, "O", "Moved since"),
    (17, "P", None),
    (18, "Q", "No ledger"),
]
LEDGER = [
    (1, feb(1), "cr", 100),
    (2, feb(1), "cr", 2.03),
    (3, feb(1), "cr", 100),
    (4, feb(1), "cr", 100),
    (5, feb(1), "cr", 100),
    (6, feb(1), "cr", 100),
    (178, feb(1), "db", 30),
    (8, feb(1), "db", 30),
    (9, feb(1), "cr", 100),
    (9, feb(1), "null", 100),
    (10, feb(1), "cr", 100),
    (10, feb(1), "db", 100),
    (11, feb(1), "cr", 100),
    (12, feb(1), "cr", 70),
    (13, feb(1), "cr", 30),
    (14, feb(1), "cr", 100),
    (15, feb(1), "cr", 100),
    (16, feb(1), "cr", 100),
    (16, feb(10), "cr", 50),
    (17, feb(1), "cr", 100),
]
BANK = [
    (1, feb(10), "avail", 100),
    (2, feb(10), "avail", 4.03),
    (3, feb(10), "avail", 102.01),
    (4, feb(10), "avail", 99.99),
    (5, feb(9), "avail", 100),
    (5, feb(10), "avail", 150),
    (6, feb(8), "avail", 100),
    (6, feb(10), "avail", 150),
    (178, feb(10), "avail", 0),
    (178, feb(10), "fee", -30),
    (8, feb(10), "avail", 0),
    (8, feb(10), "fee", -30),
    (9, feb(5), "avail", 500),
    (10, feb(9), "avail", 500),
    (11, feb(10), "avail", 999),
    (12, feb(10), "avail", 100),
    (14, feb(10), "manual", 100),
    (15, feb(7), "manual", 100),
    (15, feb(10), "other", 5),
    (16, feb(9), "avail", 100),
    (17, feb(10), "avail", 999),
    (18, feb(10), "avail", 1.50),
]

EXPECTED_LATEST = [
    ("A", "Exact", feb(10), 0, "0", False),
    ("B", "Upper bound", feb(10), 0, "0", False),
    ("C", "Just over", None, None, NEVER, True),
    ("D", "Just under", None, None, NEVER, True),
    ("E", "One day", feb(9), 1, "1", False),
    ("F", "Two days", feb(8), 2, "2", True),
    ("G", "Fee account", feb(10), 0, "0", False),
    ("H", "Fee ignored", None, None, NEVER, True),
    ("I", "Empty", feb(10), -5, "-5", False),
    ("J", "Clamped", feb(10), -1, "0", False),
    ("L", "Shared", feb(10), 0, "0", False),
    ("N", "Manual match", feb(7), 3, "3", True),
    ("O", "Moved since", None, None, NEVER, True),
    ("Q", "No ledger", feb(10), 0, "0", False),
]


def _kpi(recon):
    row = recon.overdue_kpi.collect()[0]
    return row.overdue_accounts, row.total_accounts, row.overdue_ratio


@pytest.fixture(scope="module")
def golden(spark):
    return sources(spark, ACCOUNTS, LEDGER, BANK)


@pytest.mark.parametrize("stage", [True, False])
def test_report_in_latest_mode(spark, golden, stage):
    recon = Reconciliation(golden, PARAMS, stage=stage)
    assert_same_rows([tuple(r) for r in recon.account_lag_report.collect()], EXPECTED_LATEST, "report")
    assert _kpi(recon) == (6, 14, 6 / 14)


def test_report_in_as_of_mode(spark, golden):
    recon = Reconciliation(golden, PARAMS.with_mode("as_of"))
    expected = [
        ("O", "Moved since", feb(9), 0, "0", False) if r[0] == "O" else r for r in EXPECTED_LATEST
    ]
    assert_same_rows([tuple(r) for r in recon.account_lag_report.collect()], expected, "report")
    assert _kpi(recon) == (5, 14, 5 / 14)


def test_one_account_moves_the_calendar_of_another(spark):
    accounts = [(1, "X", "Subject"), (2, "Y", "Dormant")]
    ledger_x = [(1, feb(8), "cr", 100)]
    bank = [(1, feb(3), "avail", 100), (1, feb(10), "avail", 999)]
    alone = Reconciliation(sources(spark, accounts, ledger_x, bank), PARAMS)
    assert [tuple(r) for r in alone.account_lag_report.collect()] == [
        ("X", "Subject", None, None, NEVER, True)
    ]
    with_y = Reconciliation(sources(spark, accounts, ledger_x + [(2, feb(1), "cr", 7)], bank), PARAMS)
    assert [tuple(r) for r in with_y.account_lag_report.collect()] == [
        ("X", "Subject", feb(3), 7, "7", True)
    ]


def test_empty_tables_give_an_empty_report_and_a_zero_indicator(spark):
    recon = Reconciliation(sources(spark, []), PARAMS)
    assert recon.account_lag_report.count() == 0
    assert [tuple(r) for r in recon.overdue_kpi.collect()] == [
        (feb(10), 0, 0, 0.0, datetime(2026, 2, 10, 23, 0))
    ]


def test_without_ledger_only_small_bank_balances_match(spark):
    accounts = [(1, "A", "a"), (2, "B", "b"), (3, "C", "c")]
    bank = [(1, feb(5), "avail", 1.5), (2, feb(5), "avail", 2.01), (3, feb(5), "avail", -0.01)]
    recon = Reconciliation(sources(spark, accounts, [], bank), PARAMS)
    assert recon.erp_daily_latest.count() == 0
    assert sorted(r.account_no for r in recon.reconciled_days.collect()) == ["A"]


def test_last_movements_after_as_of_give_no_calendar_day(spark):
    accounts = [(1, "A", "a")]
    recon = Reconciliation(sources(spark, accounts, [(1, feb(20), "cr", 5)], []), PARAMS)
    assert recon.erp_daily_latest.count() == 0
    assert recon.reconciled_days.count() == 0


def test_undated_entries_count_in_the_closing_balance(spark):
    ledger = [(1, feb(1), "cr", 100), (1, None, "cr", 5)]
    recon = Reconciliation(sources(spark, [(1, "A", "a")], ledger), PARAMS)
    rows = recon.closing_balances.collect()
    assert [(r.account_id, r.last_day, float(r.balance)) for r in rows] == [(1, feb(1), 105.0)]


def test_fees_are_paired_one_by_one_and_never_summed(spark):
    bank = [(178, feb(10), "avail", 0), (178, feb(10), "fee", -10), (178, feb(10), "fee", -20)]
    recon = Reconciliation(sources(spark, [(178, "G", "Fees")], [(178, feb(1), "db", 30)], bank), PARAMS)
    balances = sorted(float(r.balance) for r in recon.bank_balances.collect())
    assert balances == [-20.0, -10.0]
    assert recon.reconciled_days.where("day = DATE'2026-02-10'").count() == 0


def test_shared_numbers_sum_the_erp_but_compare_bank_rows_alone(spark):
    accounts = [(1, "S", "first"), (2, "S", "second")]
    ledger = [(1, feb(1), "cr", 70), (2, feb(1), "cr", 30)]
    bank = [(1, feb(10), "avail", 70), (2, feb(10), "avail", 30)]
    recon = Reconciliation(sources(spark, accounts, ledger, bank), PARAMS)
    assert recon.reconciled_days.where("day = DATE'2026-02-10'").count() == 0
    report = recon.account_lag_report.collect()
    assert sorted(r.account_name for r in report) == ["first", "second"]
    assert _kpi(recon)[1] == 1


def test_a_match_before_the_cutoff_does_not_count(spark):
    params = ReconParams(as_of=date(2025, 12, 5), run_at=datetime(2025, 12, 5, 23))
    accounts = [(1, "A", "a")]
    ledger = [(1, date(2025, 11, 30), "cr", 100)]
    bank = [(1, date(2025, 11, 30), "avail", 100), (1, date(2025, 12, 5), "avail", 900)]
    report = Reconciliation(sources(spark, accounts, ledger, bank), params).account_lag_report.collect()
    assert [(r.last_reconciled_day, r.lag_label) for r in report] == [(None, "mais que 0 meses.")]


def test_month_boundaries_count_calendar_months(spark):
    params = ReconParams(
        as_of=date(2026, 1, 1), run_at=datetime(2026, 1, 1, 23), cutoff=date(2025, 12, 31)
    )
    accounts = [(1, "A", "a")]
    bank = [(1, date(2026, 1, 1), "avail", 900)]
    recon = Reconciliation(sources(spark, accounts, [(1, date(2025, 12, 31), "cr", 1)], bank), params)
    assert [r.lag_label for r in recon.account_lag_report.collect()] == ["mais que 1 meses."]


def test_label_variants_follow_case_and_trailing_spaces(spark):
    accounts = [(1, "A", "a")]
    raw = [
        (1, feb(2), "SALDO DISPONÍVEL  ", 1),
        (1, feb(3), "saldo disponível", 2),
        (1, feb(4), " Saldo disponível", 3),
        (1, feb(5), "Saldo disponivel", 4),
        (1, feb(6), None, 5),
    ]
    recon = Reconciliation(sources(spark, accounts, raw_lines=raw), PARAMS)
    assert sorted(float(r.balance) for r in recon.available_balances.collect()) == [1.0, 2.0]


def test_repeated_bank_rows_change_nothing_in_the_report(spark, golden):
    doubled = sources(spark, ACCOUNTS, LEDGER, BANK + BANK[:5])
    once = Reconciliation(golden, PARAMS).account_lag_report.collect()
    twice = Reconciliation(doubled, PARAMS).account_lag_report.collect()
    assert_same_rows([tuple(r) for r in twice], [tuple(r) for r in once], "report")


def test_only_the_fee_account_depends_on_the_fee_rule(spark, golden):
    rows = Reconciliation(golden, PARAMS).fee_dependent_days.collect()
    assert [(r.account_no, r.day, float(r.erp_balance)) for r in rows] == [("G", feb(10), -30.0)]
