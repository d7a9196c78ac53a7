"""Corrections and cancellations of ledger entries, on made-up rows and the test tables."""

import random
from dataclasses import replace
from datetime import datetime

import pytest

from daybook import schemas
from daybook.operators.changes import closing_balances_before_and_after, ledger_history
from daybook.params import PERIOD_END
from daybook.plans.corrections import correction_impact
from daybook.plans.reconcile import Reconciliation
from daybook.sources.changed_ledger import ChangedLedger, one_of_each
from daybook.sources.tables import ReconSources, read_source
from daybook.sources.workspace import new_workspace
from tests.builders import at, feb, money
from tests.compare import assert_same_rows, data_dir, spark_rows


def entry(key, day, amount, account=1):
    return (key, account, at(day, 9), 1, money(amount), f"memo {key}", at(day, 10))


def change(key, entry_id, when, amount=None, cancelled=False, account=1, day=feb(1)):
    return (key, entry_id, cancelled, account, at(day, 9), 1, money(amount), datetime(2026, 2, when))


ENTRIES = [entry(1, feb(1), 10), entry(2, feb(1), 20), entry(3, feb(2), 30), entry(4, feb(2), 40), entry(5, feb(3), 50)]
CHANGES = [
    change(11, 1, 5, 11),
    change(12, 1, 6, 12),
    change(21, 2, 5, cancelled=True),
    change(31, 3, 5, cancelled=True),
    change(32, 3, 6, None, account=7, day=feb(4)),
    change(41, 4, 7, 41),
    change(42, 4, 7, 42),
    change(91, 9, 5, 90),
]
EXPECTED = [
    (1, 1, at(feb(1), 9), 1, money(12), "memo 1", at(feb(1), 10), datetime(2026, 2, 6)),
    (3, 7, at(feb(4), 9), 1, None, "memo 3", at(feb(2), 10), datetime(2026, 2, 6)),
    (4, 1, at(feb(1), 9), 1, money(42), "memo 4", at(feb(2), 10), datetime(2026, 2, 7)),
    (5, 1, at(feb(3), 9), 1, money(50), "memo 5", at(feb(3), 10), None),
]


def test_each_version_lasts_until_the_next_one(spark):
    # Change 51 is dated before its entry, so the entry never stood as first recorded.
    early = (51, 5, False, 1, at(feb(3), 9), -1, money(51), datetime(2026, 2, 1))
    back = change(22, 2, 8, 22)
    ledger = spark.createDataFrame([*ENTRIES, ENTRIES[0]], schemas.LEDGER)
    changes = spark.createDataFrame([*CHANGES, early, back, back], schemas.LEDGER_CHANGES)
    found = ledger_history(ledger, changes).select("entry_id", "valid_from", "valid_to", "change_id", "amount")
    on = lambda day, hour=0: datetime(2026, 2, day, hour)
    expected = [
        (1, on(1, 10), on(5), None, money(10)),
        (1, on(5), on(6), 11, money(11)),
        (1, on(6), None, 12, money(12)),
        (2, on(1, 10), on(5), None, money(20)),
        (2, on(8), None, 22, money(22)),
        (3, on(2, 10), on(5), None, money(30)),
        (3, on(6), None, 32, None),
        (4, on(2, 10), on(7), None, money(40)),
        (4, on(7), None, 42, money(42)),
        (5, on(3, 10), None, 51, money(51)),
    ]
    assert_same_rows(spark_rows(found)[1], expected, "versions")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_versions_are_the_merged_ledger(spark, scale):
    ledger, changes = (read_source(spark, data_dir(scale), name) for name in ("ledger", "ledger_changes"))
    columns = ("entry_id", "account_id", "posted_at", "direction", "amount")
    current = ledger_history(ledger, changes).where("valid_to IS NULL").select(*columns)
    merged = fresh(spark).merge(ledger, changes).select(*columns)
    assert_same_rows(spark_rows(current)[1], spark_rows(merged)[1], scale)


def fresh(spark):
    return ChangedLedger(spark, new_workspace(spark, "changed-ledger"))


def test_the_last_change_of_each_entry_counts(spark):
    landed = fresh(spark)
    ledger = spark.createDataFrame(ENTRIES, schemas.LEDGER)
    changes = spark.createDataFrame(CHANGES, schemas.LEDGER_CHANGES)
    assert_same_rows(spark_rows(landed.merge(ledger, changes))[1], EXPECTED, "merged")
    assert_same_rows(spark_rows(landed.merge(ledger, changes))[1], EXPECTED, "merged again")
    late = spark.createDataFrame([entry(9, feb(1), 9)], schemas.LEDGER)
    waited = (9, 1, at(feb(1), 9), 1, money(90), "memo 9", at(feb(1), 10), datetime(2026, 2, 5))
    assert_same_rows(spark_rows(landed.merge(late))[1], [*EXPECTED, waited], "a change that waited")
    assert landed._table("changes", schemas.LEDGER_CHANGES).count() == len(CHANGES)


@pytest.mark.parametrize("seed", [1, 2])
def test_order_batches_and_repeats_do_not_matter(spark, seed):
    dice = random.Random(seed)
    arrivals = [("ledger", row) for row in ENTRIES + ENTRIES[:2]] + [("changes", row) for row in CHANGES + CHANGES[3:6]]
    dice.shuffle(arrivals)
    landed = fresh(spark)
    while arrivals:
        taken, arrivals = arrivals[:6], arrivals[6:]
        batch = {
            kind: spark.createDataFrame(rows, schemas.SOURCES["ledger" if kind == "ledger" else "ledger_changes"])
            for kind in ("ledger", "changes")
            if (rows := [row for name, row in taken if name == kind])
        }
        landed.merge(**batch)
    assert_same_rows(spark_rows(landed.read())[1], EXPECTED, f"seed {seed}")


def test_copies_are_looked_for_only_after_rows_were_dealt_by_key(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (1, "a"), (None, "c"), (None, "c")], "entry_id long, memo string")
    found = one_of_each(rows, "entry_id")
    above, *below = found._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert "Aggregate" in above and len(below) == 1
    assert "Aggregate" not in below[0] and "Sort" not in below[0]
    assert sorted(tuple(r)[::-1] for r in found.collect()) == [("a", 1), ("b", 2), ("c", None)]


def test_an_unused_ledger_is_empty(spark):
    assert fresh(spark).merge().count() == 0


def test_a_changed_entry_counts_for_its_old_and_its_new_account(spark):
    ledger = spark.createDataFrame([*ENTRIES, ENTRIES[0]], schemas.LEDGER)
    changes = spark.createDataFrame(CHANGES, schemas.LEDGER_CHANGES)
    rows = closing_balances_before_and_after(ledger, changes).select(
        "account_id", "last_day_before", "balance_before", "last_day_after", "balance_after"
    )
    expected = [(1, feb(3), money(150), feb(3), money(104)), (7, None, None, feb(4), None)]
    assert_same_rows(spark_rows(rows)[1], expected, "balances")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_impact_equals_two_full_runs(spark, scale):
    source = data_dir(scale)
    sources = ReconSources.read(spark, source)
    changes = read_source(spark, source, "ledger_changes")
    merged = fresh(spark).merge(sources.ledger, changes).drop("changed_at")
    found = {}
    for name, used in (("before", sources), ("after", replace(sources, ledger=merged))):
        run = Reconciliation(used, PERIOD_END)
        balances = {r.account_no: r.erp_balance for r in run.account_balances.collect()}
        for r in run.account_lag_report.collect():
            found.setdefault(r.account_no, {})[name] = (
                balances.get(r.account_no),
                r.last_reconciled_day,
                r.is_overdue,
            )
    expected = [
        (no, *[value for pair in zip(both["before"], both["after"]) for value in pair])
        for no, both in found.items()
        if both["before"][1:] != both["after"][1:]
    ]
    assert expected, "the tables should hold changes that matter"
    assert_same_rows(spark_rows(correction_impact(sources, changes, PERIOD_END))[1], expected, scale)


def test_without_changes_there_is_no_impact(spark):
    source = data_dir("sf0.001")
    none = spark.createDataFrame([], schemas.LEDGER_CHANGES)
    assert correction_impact(ReconSources.read(spark, source), none, PERIOD_END).count() == 0
