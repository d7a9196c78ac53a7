"""ERP side: signed entries, daily nets, running and closing balances, calendars.

The ledger is the largest relation. Every operator here prunes it to the few
columns it needs, drops repeated entries (rows sharing ``entry_id`` are
identical copies, so ``distinct()`` over the pruned columns keeps one, hashes
evenly however hot an account is, and still lets filters reach the scan) and
aggregates before any join, so joins with ``accounts`` only ever see one row
per account id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import as_money_sum, day_of, signed_amount
from daybook.sources.tables import account_numbers


def signed_entries(ledger: DataFrame, credit_code: int = 1, unique: bool = False) -> DataFrame:
    """One row per entry: (entry_id, account_id, day, signed_amount), repeats dropped.

    ``unique=True`` declares that ``ledger`` already holds one row per entry
    (a landed ledger), which skips the deduplicating shuffle.
    """
    entries = ledger.select(
        "entry_id",
        "account_id",
        day_of("posted_at").alias("day"),
        signed_amount("direction", "amount", credit_code).alias("signed_amount"),
    )
    return entries if unique else entries.distinct()


def signed_amounts(ledger: DataFrame, credit_code: int = 1, unique: bool = False) -> DataFrame:
    """Each distinct entry with its amount signed: credits positive, all else negative."""
    entries = ledger.select(
        "entry_id",
        "account_id",
        "posted_at",
        "direction",
        signed_amount("direction", "amount", credit_code).alias("signed_amount"),
    )
    return entries if unique else entries.distinct()


def daily_movements(ledger: DataFrame, credit_code: int = 1, unique: bool = False) -> DataFrame:
    """Net signed amount per account id and posting day over the whole history.

    Undated entries form one row with a NULL day; NULL amounts add nothing.
    """
    return (
        signed_entries(ledger, credit_code, unique)
        .groupBy("account_id", "day")
        .agg(as_money_sum(F.sum("signed_amount")).alias("net_amount"))
    )


def running_balances(daily: DataFrame) -> DataFrame:
    """Cumulative balance per account id in day order, the undated row first.

    Days are unique per id after :func:`daily_movements`, so the frame has no
    ties; each window partition holds one account's days, never its entries.
    """
    by_day = (
        Window.partitionBy("account_id")
        .orderBy(F.col("day").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "account_id",
        "day",
        "net_amount",
        as_money_sum(F.sum("net_amount").over(by_day)).alias("running_balance"),
    )


def last_movement_days(ledger: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Latest posting day of each known account id that has ledger rows.

    The maximum needs no deduplication, and aggregating first means the
    semi-join with ``accounts`` sees one row per id.
    """
    per_id = ledger.groupBy("account_id").agg(F.max(day_of("posted_at")).alias("last_day"))
    return per_id.join(accounts.select("account_id"), "account_id", "left_semi").select(
        "account_id", "last_day", F.lit(as_of).alias("as_of")
    )


def closing_balances(
    ledger: DataFrame, accounts: DataFrame, credit_code: int = 1, unique: bool = False
) -> DataFrame:
    """Each known id's balance at its last posting day.

    The last running balance equals the plain total of the id's signed
    amounts, undated ones included, so one aggregate replaces the daily
    totals, the window and the join back to the last day. Ids whose entries
    are all undated are left out.
    """
    per_id = (
        signed_entries(ledger, credit_code, unique)
        .groupBy("account_id")
        .agg(
            F.max("day").alias("last_day"),
            as_money_sum(F.sum("signed_amount")).alias("balance"),
        )
        .where(F.col("last_day").isNotNull())
    )
    return per_id.join(accounts.select("account_id"), "account_id", "left_semi")


def closing_balances_from_running(running: DataFrame, accounts: DataFrame) -> DataFrame:
    """The same result as :func:`closing_balances`, read off the running balances."""
    per_id = running.groupBy("account_id").agg(
        F.max("day").alias("last_day"),
        F.max_by("running_balance", F.col("day")).alias("balance"),
    )
    return per_id.where(F.col("last_day").isNotNull()).join(
        accounts.select("account_id"), "account_id", "left_semi"
    )


def account_balances(closing: DataFrame, accounts: DataFrame) -> DataFrame:
    """Final ERP balance and latest movement day per bank account number.

    Ids sharing a number are summed whatever their names; NULL numbers form
    one group.
    """
    numbers = account_numbers(accounts).select("account_id", "account_no")
    return (
        closing.join(numbers, "account_id")
        .groupBy("account_no")
        .agg(
            F.max("last_day").alias("last_day"),
            as_money_sum(F.sum("balance")).alias("erp_balance"),
        )
    )


def calendar_start(balances: DataFrame) -> Column:
    """Earliest last movement day over every account number, as a scalar subquery."""
    return balances.select(F.min("last_day")).scalar()


def days_between(start: Column, end: Column) -> Column:
    """Array of days from ``start`` through ``end``; empty when reversed or NULL."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def date_spine(balances: DataFrame, as_of: date) -> DataFrame:
    """Every day from the earliest last movement day through ``as_of``, once."""
    return (
        balances.agg(F.min("last_day").alias("start"))
        .select(F.explode(days_between(F.col("start"), F.lit(as_of))).alias("day"))
    )


def balance_calendar(balances: DataFrame, as_of: date) -> DataFrame:
    """Every account number's final balance on every day of the calendar.

    Each number generates its own days against the scalar calendar start, so
    the grid is built in parallel per account with no cross join.
    """
    start = calendar_start(balances)
    return balances.select(
        F.explode(days_between(start, F.lit(as_of))).alias("day"),
        "account_no",
        "erp_balance",
    )


def erp_daily_latest(balances: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Final balance of each non-NULL number on every day from the clipped start to ``as_of``."""
    start = F.greatest(calendar_start(balances), F.lit(cutoff))
    return balances.where(F.col("account_no").isNotNull()).select(
        "account_no",
        F.explode(days_between(start, F.lit(as_of))).alias("day"),
        "erp_balance",
    )


def erp_daily_as_of(
    ledger: DataFrame,
    accounts: DataFrame,
    cutoff: date,
    as_of: date,
    credit_code: int = 1,
    unique: bool = False,
) -> DataFrame:
    """Each number's balance as it stood at the end of every day of the window.

    Per number, the daily nets are merged over its ids. In one pass over
    those nets, each number's first dated day also emits the number's probe
    days (the window days from that day on), and a running sum in (day,
    probe) order gives every probe the total of the nets on or before its
    day. Undated nets sort first, which counts them from the first dated day
    on, as no probe comes before it. The merge over ids and both windows
    partition by number, so one shuffle of the daily nets serves them all, and
    a partition holds one number's movement days plus at most the window's
    days.
    """
    numbers = account_numbers(accounts).select("account_id", "account_no")
    per_no_day = (
        daily_movements(ledger, credit_code, unique)
        .join(numbers, "account_id")
        .where(F.col("account_no").isNotNull())
        .repartition("account_no")
        .groupBy("account_no", "day")
        .agg(as_money_sum(F.sum("net_amount")).alias("net_amount"))
    )
    by_number = Window.partitionBy("account_no")
    first_day = F.min("day").over(by_number)
    movement = F.struct(
        F.col("day").alias("day"), F.col("net_amount").alias("net_amount"), F.lit(0).alias("probe")
    )
    probe_days = F.transform(
        days_between(F.greatest(F.col("first_day"), F.lit(cutoff)), F.lit(as_of)),
        lambda d: F.struct(
            d.alias("day"), F.lit(None).cast("decimal(38,2)").alias("net_amount"), F.lit(1).alias("probe")
        ),
    )
    emitted = F.when(F.col("day") == F.col("first_day"), F.array_prepend(probe_days, movement)).otherwise(
        F.array(movement)
    )
    rows = (
        per_no_day.where(F.col("day").isNull() | (F.col("day") <= F.lit(as_of)))
        .withColumn("first_day", first_day)
        .select("account_no", F.explode(emitted).alias("row"))
        .select("account_no", "row.*")
    )
    through_day = by_number.orderBy(F.col("day").asc_nulls_first(), F.col("probe")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn("erp_balance", as_money_sum(F.sum("net_amount").over(through_day)))
        .where(F.col("probe") == 1)
        .select("account_no", "day", "erp_balance")
    )
