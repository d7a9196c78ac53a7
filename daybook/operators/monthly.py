"""Account lookups and the ERP's monthly balance snapshots.

The active-account and monthly-total relations compare a raw account number
with hyphen-stripped ones, so a hyphenated number never passes; that is kept
as it is, because downstream readers of these totals depend on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import as_money_sum, ntz, strip_hyphens
from daybook.operators.ledger import signed_entries
from daybook.sources.tables import account_numbers

_ENTRY_COLUMNS = ["entry_id", "account_id", "posted_at", "direction", "amount"]


def _entries(ledger: DataFrame, unique: bool) -> DataFrame:
    entries = ledger.select(*_ENTRY_COLUMNS)
    return entries if unique else entries.distinct()


def lookup_account_no(ledger: DataFrame, accounts: DataFrame, unique: bool = False) -> DataFrame:
    """Every distinct entry with its account number, NULL when the id is unknown.

    ``unique=True`` declares a landed ledger (one row per entry) and skips
    deduplication, here and in the other ledger operators of this module.
    """
    numbers = account_numbers(accounts).select("account_id", "account_no")
    return _entries(ledger, unique).join(numbers, "account_id", "left").select(
        "entry_id", "account_id", "account_no", "posted_at", "direction", "amount"
    )


def attach_account_no(ledger: DataFrame, accounts: DataFrame, unique: bool = False) -> DataFrame:
    """Distinct entries of known accounts with their account number."""
    numbers = account_numbers(accounts).select("account_id", "account_no")
    return _entries(ledger, unique).join(numbers, "account_id").select(
        "entry_id", "account_id", "account_no", "posted_at", "direction", "amount"
    )


def active_accounts(ledger: DataFrame, accounts: DataFrame, since: date) -> DataFrame:
    """Distinct (hyphen-stripped number, id) of accounts with entries since ``since``.

    Both columns come from ``accounts``, so entries of unknown ids give one
    row of NULLs. The ledger is reduced to its distinct ids before the join.
    """
    ids = ledger.where(F.col("posted_at") >= ntz(since)).select("account_id").distinct()
    numbers = account_numbers(accounts).select(
        F.col("account_id").alias("known_id"), "account_no"
    )
    return (
        ids.join(numbers, ids["account_id"] == numbers["known_id"], "left")
        .select(strip_hyphens("account_no").alias("account_no"), F.col("known_id").alias("account_id"))
        .distinct()
    )


def active_monthly_balances(
    monthly_balances: DataFrame, accounts: DataFrame, active: DataFrame
) -> DataFrame:
    """Snapshots of known ids whose raw number equals a non-NULL active number."""
    numbers = account_numbers(accounts).select("account_id", "account_no")
    active_numbers = active.where(F.col("account_no").isNotNull()).select("account_no")
    return (
        monthly_balances.join(numbers, "account_id")
        .join(active_numbers, "account_no", "left_semi")
        .select("account_id", "period", "account_no", "balance")
    )


def monthly_bank_totals(active_monthly: DataFrame, since: date) -> DataFrame:
    """Sum of snapshot balances per period and hyphen-stripped number."""
    return (
        active_monthly.where(F.col("period") >= F.lit(since))
        .groupBy("period", strip_hyphens("account_no").alias("account_no"))
        .agg(as_money_sum(F.sum("balance")).alias("total_balance"))
    )


def monthly_balance_check(
    monthly_balances: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    since: date,
    credit_code: int = 1,
    unique: bool = False,
) -> DataFrame:
    """Each snapshot against the ledger's balance at the end of its month.

    Ledger entries are reduced to one net per id and month; snapshots join
    them as probe rows, and a running sum in (month, probe) order gives each
    snapshot the total through its month. A window partition holds one id's
    months, never its entries.
    """
    snapshots = (
        monthly_balances.where(F.col("period") >= F.lit(since))
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .select(
            "account_id",
            "period",
            F.trunc("period", "month").alias("month"),
            F.col("balance").alias("snapshot_balance"),
            F.lit(None).cast("decimal(38,2)").alias("net"),
            F.lit(1).alias("probe"),
        )
    )
    nets = (
        signed_entries(ledger, credit_code, unique)
        .where(F.col("day").isNotNull())
        .groupBy("account_id", F.trunc("day", "month").alias("month"))
        .agg(as_money_sum(F.sum("signed_amount")).alias("net"))
        .join(snapshots.select("account_id").distinct(), "account_id", "left_semi")
        .select(
            "account_id",
            F.lit(None).cast("date").alias("period"),
            "month",
            F.lit(None).cast("decimal(18,2)").alias("snapshot_balance"),
            "net",
            F.lit(0).alias("probe"),
        )
    )
    through_month = (
        Window.partitionBy("account_id")
        .orderBy("month", "probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ledger_balance = as_money_sum(F.coalesce(F.sum("net").over(through_month), F.lit(0)))
    checked = (
        nets.unionByName(snapshots)
        .withColumn("ledger_balance", ledger_balance)
        .where(F.col("probe") == 1)
    )
    difference = as_money_sum(F.col("snapshot_balance") - F.col("ledger_balance"))
    return checked.select(
        "account_id",
        "period",
        "snapshot_balance",
        "ledger_balance",
        difference.alias("difference"),
        F.coalesce(difference == 0, F.lit(False)).alias("matches"),
    )

