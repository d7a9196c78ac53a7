"""Reports that explain the reconciliation's numbers.

These flag the rows and accounts that the matching counts in surprising ways
(unknown ids, repeated bank balances, shared numbers, bank days without an
ERP row) and break the report down by lag and by day. None of them changes
what the reconciliation computes.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import as_money_sum, name_excluded, ntz, signed_amount, within
from daybook.operators.ledger import calendar_start, days_between
from daybook.sources.tables import account_numbers

# Lag classes of the report, in reading order.
LAG_BUCKETS = ("never", "below_-1", "-1", "0", "1", "over_1")


def ledger_anomalies(ledger: DataFrame, accounts: DataFrame, as_of: date, unique: bool = False) -> DataFrame:
    """Distinct entries with an unknown id, no date, a date after ``as_of``,
    a NULL direction or a NULL amount; one non-NULL flag per condition.

    Entries are never joined with the whole account list: the ledger's
    distinct ids are checked against it first, and entries then meet only
    the unknown ids, a small set that adaptive execution can broadcast once
    it has measured it.
    """
    entries = ledger.select("entry_id", "account_id", "posted_at", "direction", "amount")
    unknown_ids = (
        ledger.select("account_id")
        .distinct()
        .join(accounts.select("account_id"), "account_id", "left_anti")
        .select("account_id", F.lit(True).alias("unknown"))
    )
    flagged = entries.join(unknown_ids, entries["account_id"].eqNullSafe(unknown_ids["account_id"]), "left").select(
        entries["entry_id"],
        entries["account_id"],
        F.coalesce(F.col("unknown"), F.lit(False)).alias("unknown_account"),
        F.col("posted_at").isNull().alias("undated"),
        F.coalesce(F.to_date("posted_at") > F.lit(as_of), F.lit(False)).alias("after_as_of"),
        F.col("direction").isNull().alias("null_direction"),
        F.col("amount").isNull().alias("null_amount"),
    )
    anomalies = flagged.where(
        F.col("unknown_account")
        | F.col("undated")
        | F.col("after_as_of")
        | F.col("null_direction")
        | F.col("null_amount")
    )
    # Copies of an entry are identical, so only the few flagged rows need it.
    return anomalies if unique else anomalies.distinct()


def duplicate_bank_balances(bank: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Account-days of the window with two or more bank balance rows."""
    rows = bank.where(
        F.col("day").between(F.lit(cutoff), F.lit(as_of)) & F.col("account_no").isNotNull()
    )
    return (
        rows.groupBy("account_no", "day")
        .agg(
            F.count(F.lit(1)).alias("bank_rows"),
            F.count_distinct("balance").alias("distinct_balances"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
        .where(F.col("bank_rows") >= 2)
    )


def shared_account_numbers(accounts: DataFrame, excluded_token: str) -> DataFrame:
    """Numbers carried by two or more ids, with how many of those ids the report drops."""
    return (
        account_numbers(accounts)
        .where(F.col("account_no").isNotNull())
        .groupBy("account_no")
        .agg(
            F.count("account_id").alias("id_count"),
            F.count_if(name_excluded("account_name", excluded_token)).alias("excluded_names"),
            F.array_sort(F.collect_list("account_id")).alias("account_ids"),
        )
        .where(F.col("id_count") >= 2)
    )


def unmatched_bank_days(
    balances: DataFrame,
    bank: DataFrame,
    cutoff: date,
    as_of: date,
    tolerance_low: Decimal,
    tolerance_high: Decimal,
) -> DataFrame:
    """Window bank rows with no ERP calendar row for their number and day.

    A number has a calendar row on every day from the clipped calendar start
    through ``as_of``, so one lookup of its final balance replaces the grid.
    """
    first_day = F.greatest(calendar_start(balances), F.lit(cutoff))
    erp_numbers = balances.where(F.col("account_no").isNotNull()).select(
        "account_no", F.lit(True).alias("has_erp")
    )
    rows = bank.where(F.col("day").between(F.lit(cutoff), F.lit(as_of)))
    looked_up = rows.join(erp_numbers, "account_no", "left")
    has_calendar_row = F.coalesce(F.col("has_erp") & (F.col("day") >= first_day), F.lit(False))
    return looked_up.where(~has_calendar_row).select(
        "account_no",
        "day",
        "account_id",
        "balance",
        within(F.coalesce(F.col("balance"), F.lit(0)), tolerance_low, tolerance_high).alias(
            "matched_as_zero"
        ),
    )


def lag_bucket(lag_days) -> F.Column:
    lag = F.col(lag_days) if isinstance(lag_days, str) else lag_days
    return (
        F.when(lag.isNull(), F.lit("never"))
        .when(lag < -1, F.lit("below_-1"))
        .when(lag == -1, F.lit("-1"))
        .when(lag == 0, F.lit("0"))
        .when(lag == 1, F.lit("1"))
        .otherwise(F.lit("over_1"))
    )


def lag_distribution(report: DataFrame) -> DataFrame:
    """Report rows and distinct numbers per lag class; every class has a row."""
    counts = report.groupBy(lag_bucket("lag_days").alias("bucket")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("account_no").alias("accounts"),
    )
    buckets = report.sparkSession.createDataFrame(
        [(name, order) for order, name in enumerate(LAG_BUCKETS)], "bucket string, bucket_order int"
    )
    return buckets.join(counts, "bucket", "left").select(
        "bucket",
        F.coalesce(F.col("report_rows"), F.lit(0)).cast("bigint").alias("report_rows"),
        F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
    )


def balance_mode_differences(report_latest: DataFrame, report_as_of: DataFrame) -> DataFrame:
    """Numbers whose last reconciled day or overdue flag differs between the modes."""

    def per_number(report: DataFrame, suffix: str) -> DataFrame:
        return report.groupBy("account_no").agg(
            F.max("last_reconciled_day").alias(f"last_reconciled_{suffix}"),
            F.bool_or("is_overdue").alias(f"overdue_{suffix}"),
        )

    both = per_number(report_latest, "latest").join(
        per_number(report_as_of, "as_of"), "account_no", "left"
    )
    differs = ~F.col("last_reconciled_latest").eqNullSafe(F.col("last_reconciled_as_of")) | ~F.col(
        "overdue_latest"
    ).eqNullSafe(F.col("overdue_as_of"))
    return both.where(differs).select(
        "account_no",
        "last_reconciled_latest",
        "last_reconciled_as_of",
        "overdue_latest",
        "overdue_as_of",
    )


def daily_reconciliation_status(
    report: DataFrame, reconciled: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Every reported number on every window day, and whether that day reconciled."""
    numbers = report.select("account_no").distinct()
    grid = numbers.select(
        "account_no", F.explode(days_between(F.lit(cutoff), F.lit(as_of))).alias("day")
    )
    matched = reconciled.select("account_no", "day").distinct().withColumn("matched", F.lit(True))
    return grid.join(matched, ["account_no", "day"], "left").select(
        "account_no", "day", F.coalesce(F.col("matched"), F.lit(False)).alias("reconciled")
    )


def overdue_accounts_by_day(status: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Per window day, the reported numbers that reconciled that day and those that did not."""
    counts = status.groupBy("day").agg(
        F.count_if(F.col("reconciled")).alias("reconciled_accounts"),
        F.count_if(~F.col("reconciled")).alias("open_accounts"),
    )
    days = status.sparkSession.range(1).select(
        F.explode(days_between(F.lit(cutoff), F.lit(as_of))).alias("day")
    )
    return days.join(counts, "day", "left").select(
        "day",
        F.coalesce(F.col("reconciled_accounts"), F.lit(0)).cast("bigint").alias("reconciled_accounts"),
        F.coalesce(F.col("open_accounts"), F.lit(0)).cast("bigint").alias("open_accounts"),
    )


def missing_balance_days(
    last_statement: DataFrame, bank: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Per number with statement lines, the window's weekdays without any bank row."""
    numbers = last_statement.where(F.col("account_no").isNotNull()).select("account_no")
    weekdays = F.filter(
        days_between(F.lit(cutoff), F.lit(as_of)), lambda d: ~F.dayofweek(d).isin(1, 7)
    )
    grid = numbers.select("account_no", F.explode(weekdays).alias("day"))
    present = bank.where(
        F.col("day").between(F.lit(cutoff), F.lit(as_of)) & F.col("account_no").isNotNull()
    ).select("account_no", "day")
    missing = (
        grid.join(present, ["account_no", "day"], "left_anti")
        .groupBy("account_no")
        .agg(F.count(F.lit(1)).alias("missing_weekdays"), F.min("day").alias("first_missing_day"))
    )
    return numbers.join(missing, "account_no", "left").select(
        "account_no",
        F.coalesce(F.col("missing_weekdays"), F.lit(0)).cast("bigint").alias("missing_weekdays"),
        "first_missing_day",
    )


def stalled_feeds(
    report: DataFrame, last_statement: DataFrame, as_of: date, max_weekdays_behind: int = 1
) -> DataFrame:
    """Reported numbers whose statement feed stopped before ``as_of``.

    The lag report measures how far the last reconciled day trails the last
    statement day, so an account whose feed stopped keeps a small lag and
    never looks overdue. This counts the weekdays after the last statement
    day through ``as_of`` and returns the numbers with more than
    ``max_weekdays_behind``.
    """
    per_number = report.groupBy("account_no").agg(F.bool_or("is_overdue").alias("is_overdue"))
    later_days = days_between(F.date_add("last_statement_day", 1), F.lit(as_of))
    weekdays_behind = F.size(F.filter(later_days, lambda d: ~F.dayofweek(d).isin(1, 7)))
    behind = per_number.join(last_statement, "account_no").select(
        "account_no",
        "last_statement_day",
        F.datediff(F.lit(as_of), "last_statement_day").alias("days_behind"),
        weekdays_behind.cast("bigint").alias("weekdays_behind"),
        "is_overdue",
    )
    return behind.where(F.col("weekdays_behind") > F.lit(max_weekdays_behind))


def manual_balance_corrections(manual_balances: DataFrame, accounts: DataFrame, cutoff: date) -> DataFrame:
    """Days of one account id in the hand-kept feed, from ``cutoff`` on, with two or more different balances.

    Ids that share an account number hold balances of their own, which are no corrections.

    Both rows take part in the match (one of them is a correction), so the
    day reconciles if either is within tolerance. ``latest_balance`` is the
    one entered last; ties on entry time keep the larger balance.
    """
    rows = (
        manual_balances.where(F.col("posted_at") >= ntz(cutoff))
        .select("balance_id", "account_id", "posted_at", "balance", "entered_at")
        .distinct()
        .join(account_numbers(accounts).select("account_id", "account_no"), "account_id")
        .where(F.col("account_no").isNotNull())
    )
    latest = F.max_by("balance", F.struct("entered_at", "balance"))
    return (
        rows.groupBy("account_id", "account_no", F.to_date("posted_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("balance_rows"),
            F.count_distinct("balance").alias("distinct_balances"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            latest.alias("latest_balance"),
        )
        .where(F.col("distinct_balances") >= 2)
    )


def reconciliation_streaks(status: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Per reported number: open days of the window, the longest run of
    consecutive open days, and the run still open on ``as_of`` (0 if that day
    reconciled).

    Open days of one run share ``day - cutoff - rank``, so each run is one
    group; windows partition per number over at most the window's days.
    """
    numbers = status.select("account_no").distinct()
    by_day = Window.partitionBy("account_no").orderBy("day")
    runs = (
        status.where(~F.col("reconciled"))
        .withColumn("run", F.datediff("day", F.lit(cutoff)) - F.row_number().over(by_day))
        .groupBy("account_no", "run")
        .agg(F.count(F.lit(1)).alias("length"), F.max("day").alias("last_day"))
    )
    per_number = runs.groupBy("account_no").agg(
        F.sum("length").alias("open_days"),
        F.max("length").alias("longest_open_streak"),
        F.max(F.when(F.col("last_day") == F.lit(as_of), F.col("length"))).alias("current_open_streak"),
    )
    zero = F.lit(0).cast("bigint")
    return numbers.join(per_number, "account_no", "left").select(
        "account_no",
        F.coalesce(F.col("open_days").cast("bigint"), zero).alias("open_days"),
        F.coalesce(F.col("longest_open_streak").cast("bigint"), zero).alias("longest_open_streak"),
        F.coalesce(F.col("current_open_streak").cast("bigint"), zero).alias("current_open_streak"),
    )


def late_ledger_entries(
    ledger: DataFrame, credit_code: int = 1, grace_days: int = 1, unique: bool = False
) -> DataFrame:
    """Per account id: distinct dated entries recorded more than ``grace_days``
    after their posting day, the longest delay, their signed total and the
    range of posting days they touch.

    Such entries change indicators already published for their posting days,
    which is what a backfill recomputes. The ledger is reduced per account
    with partial aggregation, so a hot account never gathers in one task.
    """
    entries = ledger.select(
        "entry_id",
        "account_id",
        F.to_date("posted_at").alias("posted_day"),
        F.to_date("entered_at").alias("entered_day"),
        signed_amount("direction", "amount", credit_code).alias("signed_amount"),
    )
    if not unique:
        entries = entries.distinct()
    delay = F.datediff("entered_day", "posted_day")
    late = entries.where(F.col("posted_day").isNotNull() & (delay > F.lit(grace_days)))
    return late.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("late_entries"),
        F.max(delay).alias("max_delay_days"),
        as_money_sum(F.sum("signed_amount")).alias("late_signed_total"),
        F.min("posted_day").alias("first_posted_day"),
        F.max("posted_day").alias("last_posted_day"),
    )


def days_only_in(reconciled: DataFrame, other: DataFrame) -> DataFrame:
    """(number, day) pairs reconciled in ``reconciled`` but not in ``other``, with the ERP balance."""
    keys = other.select("account_no", "day")
    return (
        reconciled.where(F.col("account_no").isNotNull())
        .groupBy("account_no", "day")
        .agg(F.max("erp_balance").alias("erp_balance"))
        .join(keys, ["account_no", "day"], "left_anti")
    )
