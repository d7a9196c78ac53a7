"""Later corrections and cancellations of ledger entries.

A change carries all of an entry's values after it, so an entry's last change
decides alone: the one recorded last and, among equals, the one with the
highest key. That makes the result independent of the order in which changes
arrive, and repeated ones harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import as_money_sum, day_of, signed_amount

# What a change may replace; everything else stays as first recorded.
CHANGEABLE = ("account_id", "posted_at", "direction", "amount")


def last_changes(changes: DataFrame) -> DataFrame:
    """Each entry's last change: (entry_id, change), a struct of its values and flags."""
    values = F.struct(*CHANGEABLE, "cancelled", "changed_at")
    return changes.groupBy("entry_id").agg(F.max_by(values, F.struct("changed_at", "change_id")).alias("change"))


def with_last_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Entries with their last change applied, plus ``changed_at`` and ``cancelled``.

    ``entries`` holds one row per entry. Cancelled entries stay, marked.
    Changes of entries that are missing have no effect.
    """
    changed = F.col("change").isNotNull()

    def current(name: str) -> Column:
        return F.when(changed, F.col(f"change.{name}")).otherwise(F.col(name)).alias(name)

    joined = entries.join(last_changes(changes), "entry_id", "left")
    return joined.select(
        *[current(name) if name in CHANGEABLE else F.col(name) for name in entries.columns],
        F.col("change.changed_at").alias("changed_at"),
        F.coalesce(F.col("change.cancelled"), F.lit(False)).alias("cancelled"),
    )


def closing_balances_before_and_after(
    ledger: DataFrame, changes: DataFrame, credit_code: int = 1, unique: bool = False
) -> DataFrame:
    """Closing balance and last posting day per account id, without and with the changes.

    One pass over the ledger serves both. Only a changed entry counts twice,
    once as it was and once as it is, perhaps for another account.
    """
    entries = ledger.select("entry_id", *CHANGEABLE)
    entries = entries if unique else entries.distinct()
    first = F.struct(*CHANGEABLE, F.lit(True).alias("before"), F.col("change").isNull().alias("after"))
    later = F.struct(
        *[F.col(f"change.{name}").alias(name) for name in CHANGEABLE],
        F.lit(False).alias("before"),
        F.lit(True).alias("after"),
    )
    counts_now = F.col("change").isNotNull() & ~F.col("change.cancelled")
    versions = (
        entries.join(last_changes(changes), "entry_id", "left")
        .select(F.explode(F.when(counts_now, F.array(first, later)).otherwise(F.array(first))).alias("version"))
        .select("version.*")
        .withColumn("day", day_of("posted_at"))
        .withColumn("signed_amount", signed_amount("direction", "amount", credit_code))
    )
    sides = []
    for side in ("before", "after"):
        sides += [
            F.max(F.when(F.col(side), F.col("day"))).alias(f"last_day_{side}"),
            as_money_sum(F.sum(F.when(F.col(side), F.col("signed_amount")))).alias(f"balance_{side}"),
        ]
    return versions.groupBy("account_id").agg(*sides)


def ledger_history(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each entry with the time it was in force.

    ``valid_to`` is when the next version took over, NULL for the current one.
    Cancellations end a version and give no row. The ledger at a moment ``t`` is
    the rows with ``valid_from <= t`` and ``valid_to`` after ``t`` or NULL.

    One shuffle by entry serves it all: an entry's own values sort before its
    changes. Versions that were replaced at once, repeated rows among them, have
    no time in force and go, so neither input needs its repeats removed first.
    """
    first = ledger.select(
        "entry_id", *CHANGEABLE, "entered_at",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("cancelled"),
    )
    later = changes.select(
        "entry_id", *CHANGEABLE, F.lit(None).cast("timestamp_ntz").alias("entered_at"), "changed_at", "change_id", "cancelled"
    )
    in_order = Window.partitionBy("entry_id").orderBy(F.asc_nulls_first("changed_at"), F.asc_nulls_first("change_id"))
    return (
        first.unionByName(later)
        .withColumn("entered_at", F.first("entered_at").over(in_order))
        .withColumn("valid_from", F.greatest("entered_at", "changed_at"))
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
        .where("entered_at IS NOT NULL AND NOT cancelled AND (valid_to IS NULL OR valid_to > valid_from)")
        .select("entry_id", "valid_from", "valid_to", "change_id", *CHANGEABLE)
    )
