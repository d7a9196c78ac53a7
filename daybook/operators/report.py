"""Per-account lag report and the overdue indicator.

The report is driven by the numbers that have statement lines. Every
aggregate runs before its join, so the joins see one row per account id or
number, and the indicator is a count per number followed by a one-row total.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import (
    day_of,
    lag_label,
    name_excluded,
    never_reconciled_label,
    ntz,
    trim_right,
)
from daybook.sources.tables import account_numbers


def last_statement_days(statement_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Latest statement day per number, over lines of every kind and date.

    Repeated lines cannot change a maximum, so no deduplication is needed;
    lines are reduced to one row per account id before the join.
    """
    per_id = statement_lines.groupBy("account_id").agg(F.max("posted_at").alias("last_at"))
    numbers = account_numbers(accounts).select("account_id", "account_no")
    return (
        per_id.join(numbers, "account_id")
        .groupBy("account_no")
        .agg(day_of(F.max("last_at")).alias("last_statement_day"))
    )


def last_reconciled_days(reconciled: DataFrame) -> DataFrame:
    """Latest reconciled day per number."""
    return reconciled.groupBy("account_no").agg(F.max("day").alias("last_reconciled_day"))


def attach_last_reconciled(last_statement: DataFrame, last_reconciled: DataFrame) -> DataFrame:
    """Each number with statement lines and its latest reconciled day, NULL if none."""
    return (
        last_statement.where(F.col("account_no").isNotNull())
        .join(last_reconciled, "account_no", "left")
        .select("account_no", "last_statement_day", "last_reconciled_day")
    )


def exclude_accounts(rows: DataFrame, excluded_token: str) -> DataFrame:
    """Drops rows whose name is NULL or contains ``excluded_token`` in any case."""
    return rows.where(~name_excluded("account_name", excluded_token))


def distinct_report_rows(rows: DataFrame) -> DataFrame:
    """Removes repeated rows; a number with different names keeps one row per name."""
    return rows.distinct()


def reportable_names(accounts: DataFrame, excluded_token: str) -> DataFrame:
    """Distinct (number, name) pairs, names right-trimmed, excluded names dropped."""
    names = account_numbers(accounts).select(
        "account_no", trim_right("account_name").alias("account_name")
    )
    return distinct_report_rows(exclude_accounts(names.where(F.col("account_no").isNotNull()), excluded_token))


def attach_account_names(rows: DataFrame, accounts: DataFrame, excluded_token: str) -> DataFrame:
    """One row per reportable name of each row's number; numbers without one drop out.

    Names are reduced to distinct (number, name) pairs and filtered before
    the join, so the join and the result need no further deduplication.
    """
    return rows.join(reportable_names(accounts, excluded_token), "account_no")


def lag_labels(rows: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Adds ``lag_days`` (last statement day minus last reconciled day) and its label."""
    lag = F.datediff("last_statement_day", "last_reconciled_day")
    return rows.withColumn("lag_days", lag).withColumn(
        "lag_label", lag_label("lag_days", never_reconciled_label(cutoff, as_of))
    )


def overdue_flags(rows: DataFrame, grace_days: int) -> DataFrame:
    """Adds ``is_overdue``: never reconciled, or lagging more than ``grace_days``."""
    lag = F.col("lag_days")
    return rows.withColumn("is_overdue", lag.isNull() | (lag > F.lit(grace_days)))


def account_lag_report(
    statement_and_reconciled: DataFrame,
    accounts: DataFrame,
    cutoff: date,
    as_of: date,
    grace_days: int,
    excluded_token: str,
) -> DataFrame:
    """One row per reported (number, name): last reconciled day, lag, label, overdue flag.

    ``statement_and_reconciled`` is the output of :func:`attach_last_reconciled`.
    The lag runs to the last statement day, not to ``as_of``, and negative lags
    stay; only the label shows -1 as '0'.
    """
    named = attach_account_names(statement_and_reconciled, accounts, excluded_token)
    return overdue_flags(lag_labels(named, cutoff, as_of), grace_days).select(
        "account_no", "account_name", "last_reconciled_day", "lag_days", "lag_label", "is_overdue"
    )


def overdue_counts(report: DataFrame) -> DataFrame:
    """One row: distinct reported numbers (``total_accounts``) and distinct overdue ones.

    A number counts as overdue if any of its rows is. Counting per number
    first and then summing keeps the final step a one-row total of partial
    counts instead of a distinct count over all rows.
    """
    per_number = report.groupBy("account_no").agg(F.bool_or("is_overdue").alias("overdue"))
    return per_number.agg(
        F.count("account_no").alias("total_accounts"),
        F.count_if(F.col("overdue")).alias("overdue_accounts"),
    )


def overdue_ratio(overdue_accounts, total_accounts):
    """Overdue over total as a fraction, 0.0 when there is no account."""
    return F.coalesce(
        F.try_divide(F.col(overdue_accounts).cast("double"), F.col(total_accounts).cast("double")),
        F.lit(0.0),
    )


def kpi_row(counts: DataFrame, as_of: date, run_at: datetime) -> DataFrame:
    """Stamps the counts with the reference day and the run time."""
    return counts.select(
        F.lit(as_of).alias("as_of"),
        F.col("overdue_accounts").cast("bigint").alias("overdue_accounts"),
        F.col("total_accounts").cast("bigint").alias("total_accounts"),
        overdue_ratio("overdue_accounts", "total_accounts").alias("overdue_ratio"),
        ntz(run_at).alias("run_at"),
    )


def overdue_kpi(report: DataFrame, as_of: date, run_at: datetime) -> DataFrame:
    """The daily indicator row: overdue numbers over reported numbers, stamped."""
    return kpi_row(overdue_counts(report), as_of, run_at)
