"""Bank movements: pairing them with ledger entries, and checking the feed for missing lines.

A statement line is a movement unless its description marks a balance or a
pending fee. Movements and ledger entries are the two largest relations that
meet anywhere in the library, so they are never joined: both sides go through
one shuffle on (account, day, amount), and dropping copies, ranking equal
items and pairing them all happen within that partitioning. A busy account is
spread over its days and amounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import as_money_sum, day_of, label_equals, signed_amount
from daybook.sources.tables import account_numbers

MATCHED = "matched"
BANK_ONLY = "bank_only"
LEDGER_ONLY = "ledger_only"


def is_movement(description: Column | str, balance_marks: tuple[str, ...]) -> Column:
    """Whether a line moves money: its description holds none of ``balance_marks``, in any case.

    A line without a description is no movement.
    """
    text = F.lower(F.col(description) if isinstance(description, str) else description)
    marked = F.lit(False)
    for mark in balance_marks:
        marked = marked | text.contains(mark.lower())
    return F.coalesce(~marked, F.lit(False))


def statement_spans(statement_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Days of the first and last statement line of each known account id."""
    return (
        statement_lines.groupBy("account_id")
        .agg(day_of(F.min("posted_at")).alias("first_day"), day_of(F.max("posted_at")).alias("last_day"))
        .join(accounts.select("account_id"), "account_id", "left_semi")
    )


def entries_within_statements(
    ledger: DataFrame, statement_lines: DataFrame, accounts: DataFrame, credit_code: int = 1
) -> DataFrame:
    """Ledger entries of days that the account's statement covers: (account_id, day, amount, entry_id).

    The feed's overall first and last day are applied first, because that
    filter reaches the ledger scan; each account's own days then decide.
    Copies of an entry are kept.
    """
    first = F.to_date(statement_lines.select(F.min("posted_at")).scalar())
    last = F.to_date(statement_lines.select(F.max("posted_at")).scalar())
    return (
        ledger.where(
            (F.col("posted_at") >= first.cast("timestamp_ntz"))
            & (F.col("posted_at") < F.date_add(last, 1).cast("timestamp_ntz"))
        )
        .select(
            "account_id",
            day_of("posted_at").alias("day"),
            signed_amount("direction", "amount", credit_code).alias("amount"),
            "entry_id",
        )
        .join(statement_spans(statement_lines, accounts), "account_id")
        .where(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .drop("first_day", "last_day")
    )


def ledger_bank_matching(
    ledger: DataFrame,
    statement_lines: DataFrame,
    accounts: DataFrame,
    balance_marks: tuple[str, ...],
    credit_code: int = 1,
    unique: bool = False,
) -> DataFrame:
    """Pairs bank movements one to one with the ledger entries that book them.

    A movement and an entry pair when account, day and signed amount are
    equal; among several equals the n-th line takes the n-th entry, by key.
    Every movement and every entry comes out once, with status ``matched``,
    ``bank_only`` or ``ledger_only``. Items without an amount never pair.
    """
    movements = (
        statement_lines.where(is_movement("description", balance_marks))
        .select("account_id", day_of("posted_at").alias("day"), "amount", F.col("line_id").alias("item_id"))
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .withColumn("in_bank", F.lit(True))
    )
    entries = (
        entries_within_statements(ledger, statement_lines, accounts, credit_code)
        .withColumnRenamed("entry_id", "item_id")
        .withColumn("in_bank", F.lit(False))
    )
    equals = ["account_id", "day", "amount", "apart"]
    items = (
        movements.unionByName(entries)
        # An item without an amount is a group of its own.
        .withColumn("apart", F.when(F.col("amount").isNull(), F.struct("in_bank", "item_id")))
        .repartition(*equals)
    )
    if not unique:
        items = items.distinct()
    by_key = Window.partitionBy(*equals, "in_bank").orderBy("item_id")
    return (
        items.withColumn("place", F.row_number().over(by_key))
        .groupBy(*equals, "place")
        .agg(
            F.max(F.when(F.col("in_bank"), F.col("item_id"))).alias("line_id"),
            F.max(F.when(~F.col("in_bank"), F.col("item_id"))).alias("entry_id"),
        )
        .select(
            "account_id",
            "day",
            "amount",
            "line_id",
            "entry_id",
            F.when(F.col("entry_id").isNull(), F.lit(BANK_ONLY))
            .when(F.col("line_id").isNull(), F.lit(LEDGER_ONLY))
            .otherwise(F.lit(MATCHED))
            .alias("status"),
        )
    )


def reconciliation_worklist(report: DataFrame, matching: DataFrame, accounts: DataFrame, cutoff: date) -> DataFrame:
    """Per overdue account number, its unpaired items since it last reconciled.

    ``report`` is the account lag report and ``matching`` the result of
    :func:`ledger_bank_matching`. A number that never reconciled counts items
    from ``cutoff`` on. Unpaired items are added up per account id and day
    before they meet the numbers, so a busy account joins as a few rows.
    """
    overdue = (
        report.where("is_overdue")
        .groupBy("account_no")
        .agg(F.max("last_reconciled_day").alias("last_reconciled_day"))
    )
    in_bank = F.col("status") == F.lit(BANK_ONLY)
    per_day = (
        matching.where(F.col("status") != F.lit(MATCHED))
        .groupBy("account_id", "day")
        .agg(
            F.count_if(in_bank).alias("bank_items"),
            as_money_sum(F.sum(F.when(in_bank, F.col("amount")))).alias("bank_total"),
            F.count_if(~in_bank).alias("ledger_items"),
            as_money_sum(F.sum(F.when(~in_bank, F.col("amount")))).alias("ledger_total"),
        )
    )
    numbers = account_numbers(accounts).select("account_id", "account_no")
    is_open = F.col("day") > F.coalesce(F.col("last_reconciled_day"), F.date_sub(F.lit(cutoff), 1))
    open_items = (
        per_day.join(numbers, "account_id")
        .join(overdue, "account_no")
        .where(is_open)
        .groupBy("account_no")
        .agg(
            F.sum("bank_items").alias("bank_items"),
            F.sum("bank_total").alias("bank_total"),
            F.sum("ledger_items").alias("ledger_items"),
            F.sum("ledger_total").alias("ledger_total"),
            F.min("day").alias("oldest_open_day"),
        )
    )

    def or_zero(name: str, dtype: str) -> Column:
        return F.coalesce(F.col(name).cast(dtype), F.lit(0).cast(dtype))

    return overdue.join(open_items, "account_no", "left").select(
        "account_no",
        "last_reconciled_day",
        or_zero("bank_items", "bigint").alias("bank_only_items"),
        or_zero("bank_total", "decimal(38,2)").alias("bank_only_total"),
        or_zero("ledger_items", "bigint").alias("ledger_only_items"),
        or_zero("ledger_total", "decimal(38,2)").alias("ledger_only_total"),
        "oldest_open_day",
    )


def statement_rollforward(
    statement_lines: DataFrame,
    accounts: DataFrame,
    available_label: str,
    balance_marks: tuple[str, ...],
    unique: bool = False,
) -> DataFrame:
    """Each reported balance against the previous one plus the movements in between.

    ``gap`` is what the movements since the previous balance leave
    unexplained; a row is ``complete`` when it is 0. Movements of days without
    a balance fall to the next balance day, and an account's first balance has
    no row. Where a day reports several balances, the last line counts.

    Lines are reduced to one row per account and day in a single pass, so the
    window that looks back holds an account's days and never its lines.
    """
    moves = is_movement("description", balance_marks)
    lines = statement_lines.select(
        "line_id",
        "account_id",
        day_of("posted_at").alias("day"),
        "amount",
        moves.alias("moves"),
        F.coalesce(label_equals("description", available_label), F.lit(False)).alias("is_balance"),
    ).where(F.col("moves") | (F.col("is_balance") & F.col("amount").isNotNull()))
    if not unique:
        lines = lines.distinct()
    daily = (
        lines.groupBy("account_id", "day")
        .agg(
            F.max_by(F.when(F.col("is_balance"), F.col("amount")), F.when(F.col("is_balance"), F.col("line_id"))).alias(
                "balance"
            ),
            as_money_sum(F.sum(F.when(F.col("moves"), F.col("amount")))).alias("moved"),
        )
        .join(accounts.select("account_id"), "account_id", "left_semi")
    )
    by_day = Window.partitionBy("account_id").orderBy("day")
    moved_so_far = F.coalesce(F.sum("moved").over(by_day.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    balances = daily.withColumn("moved_so_far", as_money_sum(moved_so_far)).where(F.col("balance").isNotNull())
    gap = F.col("balance") - F.col("previous_balance") - F.col("movements")
    return (
        balances.select(
            "account_id",
            "day",
            F.lag("day").over(by_day).alias("previous_day"),
            F.lag("balance").over(by_day).alias("previous_balance"),
            as_money_sum(F.col("moved_so_far") - F.lag("moved_so_far").over(by_day)).alias("movements"),
            "balance",
        )
        .where(F.col("previous_day").isNotNull())
        .withColumn("gap", as_money_sum(gap))
        .withColumn("complete", F.col("gap") == 0)
    )
