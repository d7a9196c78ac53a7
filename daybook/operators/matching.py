"""Matching ERP and bank balances by account number and day.

:func:`balance_difference` is the literal alignment: a full outer join in
which a missing side counts as 0. :func:`reconciled_days` keeps the rows of
the reporting window whose difference is within the one-sided tolerance.

With the final balance repeated on every calendar day, the grid of accounts
by days dwarfs the bank feed, yet a grid row without a bank row can only
match when ``-erp_balance`` is itself within the tolerance.
:func:`reconciled_days_latest` uses that: bank rows look up their number's
single final balance, and only near-zero numbers expand into calendar days.
It returns the same rows as the full join over the grid.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import as_money_sum, within
from daybook.operators.ledger import calendar_start, days_between
from daybook.params import STATUS_PENDING, STATUS_RECONCILED

def _difference(bank_balance, erp_balance):
    return as_money_sum(
        F.coalesce(bank_balance, F.lit(0)) - F.coalesce(erp_balance, F.lit(0))
    )


def reconciliation_status(diff, threshold: Decimal):
    """'Reconciled' label when the difference is at most ``threshold``, else 'pending'."""
    return F.when(diff <= F.lit(threshold), F.lit(STATUS_RECONCILED)).otherwise(F.lit(STATUS_PENDING))


def reporting_window(rows: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Rows whose ``day`` lies in ``[cutoff, as_of]``."""
    return rows.where(F.col("day").between(F.lit(cutoff), F.lit(as_of)))


def within_tolerance(rows: DataFrame, tolerance_low: Decimal, tolerance_high: Decimal) -> DataFrame:
    """Rows whose ``diff`` lies in ``[tolerance_low, tolerance_high]``, both inclusive."""
    return rows.where(within("diff", tolerance_low, tolerance_high))


def align_balances(erp_daily: DataFrame, bank: DataFrame) -> DataFrame:
    """Full outer join of ERP and bank balances on number and day.

    Rows pair on equal non-NULL number and equal day; rows without a partner,
    and rows with a NULL number, stand alone with the other side NULL. The
    join keys are merged, so ``account_no`` and ``day`` come from either side.
    """
    erp = erp_daily.select("account_no", "day", "erp_balance")
    banks = bank.select("account_no", "day", F.col("balance").alias("bank_balance"))
    return erp.join(banks, ["account_no", "day"], "full")


def balance_difference(erp_daily: DataFrame, bank: DataFrame, status_threshold: Decimal) -> DataFrame:
    """Aligned ERP and bank balances with their difference and status; a missing side counts as 0."""
    aligned = align_balances(erp_daily, bank)
    diff = _difference(F.col("bank_balance"), F.col("erp_balance"))
    return aligned.select(
        "account_no",
        "day",
        "erp_balance",
        "bank_balance",
        diff.alias("diff"),
        reconciliation_status(diff, status_threshold).alias("status"),
    )


def reconciled_days(
    erp_daily: DataFrame,
    bank: DataFrame,
    cutoff: date,
    as_of: date,
    tolerance_low: Decimal,
    tolerance_high: Decimal,
    status_threshold: Decimal,
) -> DataFrame:
    """Account-days of ``[cutoff, as_of]`` whose difference is within the tolerance.

    The window filter is applied to both inputs before the join: ``day`` is a
    join key, so this drops exactly the rows the filter on the result would.
    """
    aligned = balance_difference(
        reporting_window(erp_daily, cutoff, as_of), reporting_window(bank, cutoff, as_of), status_threshold
    )
    return within_tolerance(aligned, tolerance_low, tolerance_high)


def reconciled_days_latest(
    balances: DataFrame,
    bank: DataFrame,
    cutoff: date,
    as_of: date,
    tolerance_low: Decimal,
    tolerance_high: Decimal,
    status_threshold: Decimal,
) -> DataFrame:
    """:func:`reconciled_days` against the final balances, without the calendar grid.

    ``balances`` is one row per account number (account_no, last_day,
    erp_balance). The calendar runs from the later of its earliest
    ``last_day`` and ``cutoff`` through ``as_of``.
    """
    first_day = F.greatest(calendar_start(balances), F.lit(cutoff))
    erp = balances.where(F.col("account_no").isNotNull()).select(
        "account_no", "erp_balance", F.lit(True).alias("has_erp")
    )
    bank_rows = reporting_window(bank, cutoff, as_of).select(
        "account_no", "day", F.col("balance").alias("bank_balance")
    )

    # Every bank row: paired when its number has a calendar row that day, else alone.
    looked_up = bank_rows.join(erp, "account_no", "left")
    paired_erp = F.when(
        F.col("has_erp") & (F.col("day") >= first_day), F.col("erp_balance")
    )
    bank_side = looked_up.select(
        "account_no", "day", paired_erp.alias("erp_balance"), "bank_balance"
    )

    # Calendar rows without any bank row: only near-zero balances can match.
    near_zero = erp.where(
        within(_difference(F.lit(None), F.col("erp_balance")), tolerance_low, tolerance_high)
    )
    calendar_rows = near_zero.select(
        "account_no",
        F.explode(days_between(first_day, F.lit(as_of))).alias("day"),
        "erp_balance",
    )
    # Only the near-zero numbers' bank days matter here; filtering to them
    # first keeps the anti-join's other side small instead of every bank key.
    bank_keys = (
        bank_rows.where(F.col("account_no").isNotNull())
        .select("account_no", "day")
        .join(near_zero.select("account_no"), "account_no", "left_semi")
    )
    erp_side = calendar_rows.join(bank_keys, ["account_no", "day"], "left_anti").select(
        "account_no", "day", "erp_balance", F.lit(None).cast("decimal(18,2)").alias("bank_balance")
    )

    rows = bank_side.unionByName(erp_side)
    diff = _difference(F.col("bank_balance"), F.col("erp_balance"))
    compared = rows.select(
        "account_no",
        "day",
        "erp_balance",
        "bank_balance",
        diff.alias("diff"),
        reconciliation_status(diff, status_threshold).alias("status"),
    )
    return within_tolerance(compared, tolerance_low, tolerance_high)
