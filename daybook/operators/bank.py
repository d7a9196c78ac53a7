"""Bank side: available balances, pending fees, hand-kept balances.

Label and date filters run before deduplication and joins, and the date
filters reach the Parquet scan. Repeated lines are identical copies, so
``distinct()`` over the projected columns removes them; unlike keeping the
first row per key, it lets later filters (the reporting window, an account)
move below the shuffle into the scan. Only the fee accounts' rows take part in the
fee pairing; every other available balance passes through without a join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import day_of, label_equals, ntz
from daybook.sources.tables import account_numbers


def _with_account_no(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join to the account list: rows of unknown ids are dropped."""
    numbers = account_numbers(accounts).select("account_id", "account_no")
    return rows.join(numbers, "account_id")


def attach_pending_fees(
    available: DataFrame, fees: DataFrame, fee_account_ids: tuple[int, ...]
) -> DataFrame:
    """Fee-account balance rows, each paired with every fee of the same id, number and day.

    A left join: a balance row without a fee that day keeps NULL fee columns.
    Only the fee accounts' rows are joined; the caller keeps the others apart.
    """
    ids = [int(i) for i in fee_account_ids]
    fee_rows = fees.where(F.col("account_id").isin(ids)).select(
        F.col("line_id").alias("fee_line_id"), "day", "account_id", "account_no", "fee"
    )
    return available.where(F.col("account_id").isin(ids)).join(
        fee_rows, ["account_id", "account_no", "day"], "left"
    )


def _once(rows: DataFrame, unique: bool) -> DataFrame:
    """Drops repeated copies unless the rows are known to be one per key already."""
    return rows if unique else rows.distinct()


def available_balances(
    statement_lines: DataFrame, accounts: DataFrame, label: str, unique: bool = False
) -> DataFrame:
    """Lines reporting the day's available balance, any date, with the account number."""
    lines = _once(
        statement_lines.where(label_equals("description", label)).select(
            "line_id", "account_id", "posted_at", "amount"
        ),
        unique,
    )
    return _with_account_no(lines, accounts).select(
        "line_id",
        day_of("posted_at").alias("day"),
        "account_id",
        "account_no",
        F.col("amount").alias("balance"),
    )


def pending_fees(
    statement_lines: DataFrame, accounts: DataFrame, label: str, cutoff: date, unique: bool = False
) -> DataFrame:
    """Pending-fee lines posted from ``cutoff`` on, with the account number."""
    lines = _once(
        statement_lines.where(
            (F.col("posted_at") >= ntz(cutoff)) & label_equals("description", label)
        ).select("line_id", "account_id", "posted_at", "amount"),
        unique,
    )
    return _with_account_no(lines, accounts).select(
        "line_id",
        day_of("posted_at").alias("day"),
        "account_id",
        "account_no",
        F.col("amount").alias("fee"),
    )


def manual_bank_balances(
    manual_balances: DataFrame, accounts: DataFrame, cutoff: date, unique: bool = False
) -> DataFrame:
    """Hand-kept balances posted from ``cutoff`` on, with the account number."""
    rows = _once(
        manual_balances.where(F.col("posted_at") >= ntz(cutoff)).select(
            "balance_id", "account_id", "posted_at", "balance"
        ),
        unique,
    )
    return _with_account_no(rows, accounts).select(
        "balance_id",
        day_of("posted_at").alias("day"),
        "account_id",
        "account_no",
        "balance",
    )


def fee_adjusted_balances(
    available: DataFrame, fees: DataFrame, fee_account_ids: tuple[int, ...]
) -> DataFrame:
    """Available balances where a fee account's zero balance takes a negative fee.

    A fee account's balance row pairs with every pending fee of the same id,
    number and day (one row per pair; fees are not summed). Other accounts'
    rows, and fee-account rows without a fee that day, keep their balance and
    a NULL ``fee_line_id``.
    """
    ids = [int(i) for i in fee_account_ids]
    is_fee_account = F.col("account_id").isin(ids)
    others = available.where(~is_fee_account).select(
        "line_id",
        F.lit(None).cast("bigint").alias("fee_line_id"),
        "day",
        "account_id",
        "account_no",
        "balance",
    )
    paired = attach_pending_fees(available, fees, fee_account_ids)
    adjusted = paired.select(
        "line_id",
        "fee_line_id",
        "day",
        "account_id",
        "account_no",
        F.when((F.col("balance") == 0) & (F.col("fee") < 0), F.col("fee"))
        .otherwise(F.col("balance"))
        .alias("balance"),
    )
    return others.unionByName(adjusted)


def bank_balances(
    statement_lines: DataFrame,
    manual_balances: DataFrame,
    accounts: DataFrame,
    available_label: str,
    fee_label: str,
    fee_account_ids: tuple[int, ...],
    cutoff: date,
    unique: bool = False,
) -> DataFrame:
    """All bank-side balance rows: fee-adjusted statement balances plus hand-kept ones.

    Both feeds are kept as they are: no precedence between them and no merge
    of equal rows, so each bank row is compared on its own.
    """
    available = available_balances(statement_lines, accounts, available_label, unique)
    fees = pending_fees(statement_lines, accounts, fee_label, cutoff, unique)
    statement_side = fee_adjusted_balances(available, fees, fee_account_ids).select(
        "day", "account_id", "account_no", "balance"
    )
    manual_side = manual_bank_balances(manual_balances, accounts, cutoff, unique).select(
        "day", "account_id", "account_no", "balance"
    )
    return statement_side.unionByName(manual_side)
