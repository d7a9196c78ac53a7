"""Indicators recomputed as they stood at earlier moments, all in one computation.

A :class:`Snapshot` names a reference day and the moment of its run: only
ledger rows and hand-kept balances entered, and statement lines fetched, before
that moment count. :func:`kpi_backfill` takes the end of every day of a window,
:func:`published_kpi_check` the runs that the indicator history records.

One reconciliation per snapshot would scan the ledger once for each. Instead
every row is tagged with the first snapshot that knows it, and whatever follows
holds for a range of snapshots, ``since`` through ``until``:

* Ledger entries are reduced to one row per account id and first snapshot, and
  running sums turn these into ranges with an unchanged balance. An account
  without news has one range, however many snapshots there are.
* A bank row meets only the ranges whose balance it can match. Both sides are
  cut into bands as wide as the tolerance, so that is an equality join.
* Only what matched is spread over its snapshots, to find each one's last
  reconciled day.

Snapshots are few, one for each published day at most. They travel as
literals and as a small table that is broadcast.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import as_money_sum, day_of, label_equals, name_excluded, ntz, signed_amount, within
from daybook.operators.history import kpi_history_latest_per_day
from daybook.operators.ledger import days_between
from daybook.params import PERIOD_END, ReconParams
from daybook.sources.sinks import write_table
from daybook.sources.tables import ReconSources, account_numbers
from daybook.sources.workspace import stage


@dataclass(frozen=True)
class Snapshot:
    """A run for the reference day ``as_of`` that knew what was recorded before ``known_before``."""

    as_of: date
    known_before: datetime


def first_snapshot(recorded: str, snapshots: Sequence[Snapshot]) -> Column:
    """Place of the first snapshot that knows a row, by binary search; their number if none does.

    ``snapshots`` are in order of ``known_before``. A row without a time is never known.
    """

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        known = F.col(recorded) < ntz(snapshots[middle].known_before)
        return F.when(known, search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(snapshots))


def _until_next(key: str, count: int) -> Column:
    """The last snapshot before the key's next row, or the last of all."""
    return F.lead("since", 1, count).over(Window.partitionBy(key).orderBy("since")) - 1


def _each_snapshot() -> Column:
    return F.explode(F.sequence("since", "until")).alias("snapshot")


def lasting_balances(sources: ReconSources, snapshots: Sequence[Snapshot], credit_code: int) -> DataFrame:
    """Per account number and range of snapshots: summed closing balance and latest movement day."""
    entries = sources.ledger.select(
        "entry_id",
        "account_id",
        day_of("posted_at").alias("day"),
        signed_amount("direction", "amount", credit_code).alias("signed_amount"),
        first_snapshot("entered_at", snapshots).alias("since"),
    ).where(F.col("since") < len(snapshots))
    if not sources.landed:
        entries = entries.distinct()
    by_id = Window.partitionBy("account_id").orderBy("since")
    so_far = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An id counts from its first dated entry on, with everything recorded until then.
    per_id = (
        entries.groupBy("account_id", "since")
        .agg(F.sum("signed_amount").alias("net"), F.max("day").alias("last_day"))
        .select(
            "account_id",
            "since",
            F.coalesce(as_money_sum(F.sum("net").over(so_far)), F.lit(0)).alias("balance"),
            F.max("last_day").over(so_far).alias("last_day"),
        )
        .where(F.col("last_day").isNotNull())
        .withColumn("change", as_money_sum(F.col("balance") - F.lag("balance", 1, 0).over(by_id)))
    )
    by_number = Window.partitionBy("account_no").orderBy("since")
    so_far = by_number.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_id.join(account_numbers(sources.accounts).select("account_id", "account_no"), "account_id")
        .groupBy("account_no", "since")
        .agg(F.sum("change").alias("change"), F.max("last_day").alias("last_day"))
        .select(
            "account_no",
            "since",
            _until_next("account_no", len(snapshots)).alias("until"),
            as_money_sum(F.sum("change").over(so_far)).alias("erp_balance"),
            F.max("last_day").over(so_far).alias("last_day"),
        )
    )


def lasting_bank_rows(sources: ReconSources, snapshots: Sequence[Snapshot], params: ReconParams) -> DataFrame:
    """Bank rows of the window and the snapshots that see them: (account_no, day, balance, since, until).

    A fee account's balance counts as it is until the day's first pending fee
    is known, and from then on once for every fee that is.
    """
    p, count = params, len(snapshots)
    last_day = max((s.as_of for s in snapshots), default=p.cutoff)
    in_window = (F.col("posted_at") >= ntz(p.cutoff)) & (F.col("posted_at") < ntz(last_day + timedelta(days=1)))
    numbers = account_numbers(sources.accounts).select("account_id", "account_no").where("account_no IS NOT NULL")
    lines = (
        sources.statement_lines.where(in_window)
        .select(
            "line_id",
            "account_id",
            day_of("posted_at").alias("day"),
            label_equals("description", p.available_label).alias("is_balance"),
            label_equals("description", p.fee_label).alias("is_fee"),
            F.col("amount").alias("balance"),
            first_snapshot("fetched_at", snapshots).alias("since"),
        )
        .where((F.col("is_balance") | F.col("is_fee")) & (F.col("since") < count))
    )
    manual = (
        sources.manual_balances.where(in_window)
        .select(
            "balance_id",
            "account_id",
            day_of("posted_at").alias("day"),
            "balance",
            first_snapshot("entered_at", snapshots).alias("since"),
        )
        .where(F.col("since") < count)
    )
    if not sources.landed:
        lines, manual = lines.distinct(), manual.distinct()
    lines = lines.join(numbers, "account_id")
    takes_fees = F.col("account_id").isin([int(i) for i in p.fee_account_ids])
    same_day = ["account_id", "account_no", "day"]
    with_fees = lines.where(F.col("is_balance") & takes_fees).select(*same_day, "balance", "since")
    fees = lines.where(F.col("is_fee") & takes_fees).select(
        *same_day, F.col("balance").alias("fee"), F.col("since").alias("fee_since")
    )
    to_end = F.lit(count - 1)
    columns = ("account_no", "day", "balance")
    plain = (
        lines.where(F.col("is_balance") & ~takes_fees)
        .select(*columns, "since")
        .unionByName(manual.join(numbers, "account_id").select(*columns, "since"))
        .withColumn("until", to_end)
    )
    before_fees = (
        with_fees.join(fees.groupBy(*same_day).agg(F.min("fee_since").alias("fee_since")), same_day, "left")
        .select(*columns, "since", F.coalesce(F.col("fee_since") - 1, to_end).alias("until"))
        .where(F.col("since") <= F.col("until"))
    )
    adjusted = F.when((F.col("balance") == 0) & (F.col("fee") < 0), F.col("fee")).otherwise(F.col("balance"))
    after_fees = with_fees.join(fees, same_day).select(
        "account_no",
        "day",
        adjusted.alias("balance"),
        F.greatest("since", "fee_since").alias("since"),
        to_end.alias("until"),
    )
    return plain.unionByName(before_fees).unionByName(after_fees)


def statement_days(sources: ReconSources, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Per account number and snapshot that knows any of its lines: the latest statement day."""
    per_id = (
        sources.statement_lines.select("account_id", "posted_at", first_snapshot("fetched_at", snapshots).alias("since"))
        .where(F.col("since") < len(snapshots))
        .groupBy("account_id", "since")
        .agg(day_of(F.max("posted_at")).alias("day"))
    )
    so_far = Window.partitionBy("account_no").orderBy("since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        per_id.join(account_numbers(sources.accounts).select("account_id", "account_no"), "account_id")
        .where(F.col("account_no").isNotNull())
        .groupBy("account_no", "since")
        .agg(F.max("day").alias("day"))
        .select(
            "account_no",
            "since",
            _until_next("account_no", len(snapshots)).alias("until"),
            F.max("day").over(so_far).alias("last_statement_day"),
        )
        .select("account_no", _each_snapshot(), "last_statement_day")
    )


def _calendars(spark: SparkSession, balances: DataFrame, snapshots: Sequence[Snapshot], cutoff: date) -> DataFrame:
    """One row per snapshot: its reference day and the first day of its calendar, NULL without any balance."""
    rows = spark.createDataFrame([(i, s.as_of) for i, s in enumerate(snapshots)], "snapshot int, as_of date")
    starts = (
        balances.select("last_day", _each_snapshot())
        .groupBy("snapshot")
        .agg(F.greatest(F.min("last_day"), F.lit(cutoff)).alias("calendar_start"))
    )
    return rows.join(starts, "snapshot", "left")


def matched_days(balances: DataFrame, bank: DataFrame, calendars: DataFrame, params: ReconParams) -> DataFrame:
    """Reconciled days per number and snapshot: (account_no, snapshot, matched_day), at least the last one."""
    low, high = params.tolerance_low, params.tolerance_high
    width = F.lit(max(high - low, Decimal("0.01")))
    bank_balance = as_money_sum(F.coalesce("balance", F.lit(0)))

    # Bank rows on days of the calendar, against the balances within reach.
    # These span a tolerance's width, so they lie in two bands at most.
    reach = F.array_distinct(F.array(*[F.floor((bank_balance - F.lit(edge)) / width) for edge in (high, low)]))
    from_bank = bank.select("account_no", "day", "balance", "since", "until", F.explode(reach).alias("band"))
    from_books = balances.select(
        "account_no",
        "erp_balance",
        F.floor(F.col("erp_balance") / width).alias("band"),
        F.col("since").alias("erp_since"),
        F.col("until").alias("erp_until"),
    )
    on_calendar = (
        from_bank.join(from_books, ["account_no", "band"])
        .where(within(bank_balance - F.col("erp_balance"), low, high))
        .withColumns({"since": F.greatest("since", "erp_since"), "until": F.least("until", "erp_until")})
        .where(F.col("since") <= F.col("until"))
        .select("account_no", "day", _each_snapshot())
        .join(calendars, "snapshot")
        .where(F.col("day").between(F.col("calendar_start"), F.col("as_of")))
    )

    # Bank rows on other days stand against 0.
    first_known = balances.groupBy("account_no").agg(F.min("since").alias("erp_since"))
    off_calendar = (
        bank.where(within(bank_balance, low, high))
        .join(first_known, "account_no", "left")
        .select("account_no", "day", "erp_since", _each_snapshot())
        .join(calendars, "snapshot")
        .where(F.col("day") <= F.col("as_of"))
        .where(~F.coalesce((F.col("erp_since") <= F.col("snapshot")) & (F.col("day") >= F.col("calendar_start")), F.lit(False)))
    )

    # Days of the calendar without a bank row reconcile where the balance is close to 0.
    seen = bank.groupBy("account_no", "day").agg(F.min("since").alias("seen_since"))
    without_bank = (
        balances.where(F.col("account_no").isNotNull() & within(-F.col("erp_balance"), low, high))
        .select("account_no", _each_snapshot())
        .join(calendars, "snapshot")
        .select("account_no", "snapshot", F.explode(days_between(F.col("calendar_start"), F.col("as_of"))).alias("day"))
        .join(seen, ["account_no", "day"], "left")
        .where(F.col("seen_since").isNull() | (F.col("seen_since") > F.col("snapshot")))
    )
    columns = ("account_no", "snapshot", F.col("day").alias("matched_day"))
    return on_calendar.select(*columns).unionByName(off_calendar.select(*columns)).unionByName(without_bank.select(*columns))


def indicators_at(sources: ReconSources, snapshots: Sequence[Snapshot], params: ReconParams) -> DataFrame:
    """Overdue and reported accounts of each snapshot: (as_of, known_before, overdue_accounts, total_accounts).

    ``params`` gives all rules but the dates. Balances are compared in the
    ``latest`` mode. A reference day before the cutoff has no window, so all
    of its accounts are overdue.
    """
    spark = sources.accounts.sparkSession
    snapshots = sorted(snapshots, key=lambda s: (s.known_before, s.as_of))
    balances = stage(lasting_balances(sources, snapshots, params.credit_code), "lasting_balances")
    bank = stage(lasting_bank_rows(sources, snapshots, params), "lasting_bank_rows")
    calendars = F.broadcast(stage(_calendars(spark, balances, snapshots, params.cutoff), "calendars"))
    reportable = (
        account_numbers(sources.accounts)
        .where(F.col("account_no").isNotNull() & ~name_excluded("account_name", params.excluded_name_token))
        .select("account_no")
        .distinct()
    )
    no_day = F.lit(None).cast("date")
    lag = F.datediff("last_statement_day", "last_reconciled_day")
    counts = (
        statement_days(sources, snapshots)
        .withColumn("matched_day", no_day)
        .unionByName(matched_days(balances, bank, calendars, params).withColumn("last_statement_day", no_day))
        .groupBy("account_no", "snapshot")
        .agg(F.max("last_statement_day").alias("last_statement_day"), F.max("matched_day").alias("last_reconciled_day"))
        .where(F.col("last_statement_day").isNotNull())
        .join(reportable, "account_no", "left_semi")
        .groupBy("snapshot")
        .agg(F.count_if(lag.isNull() | (lag > params.grace_days)).alias("overdue"), F.count("*").alias("total"))
    )
    runs = spark.createDataFrame(
        [(i, s.as_of, s.known_before) for i, s in enumerate(snapshots)],
        "snapshot int, as_of date, known_before timestamp_ntz",
    )
    return runs.join(counts, "snapshot", "left").select(
        "as_of",
        "known_before",
        F.coalesce("overdue", F.lit(0)).cast("bigint").alias("overdue_accounts"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total_accounts"),
    )


def kpi_backfill(sources: ReconSources, params: ReconParams) -> DataFrame:
    """One indicator row per day of ``[cutoff, as_of]``, as published at the end of that day."""
    days = [params.cutoff + timedelta(days=i) for i in range((params.as_of - params.cutoff).days + 1)]
    ends = [Snapshot(day, datetime.combine(day + timedelta(days=1), time())) for day in days]
    ratio = F.try_divide(F.col("overdue_accounts").cast("double"), F.col("total_accounts").cast("double"))
    return indicators_at(sources, ends, params).select(
        "as_of", "overdue_accounts", "total_accounts", F.coalesce(ratio, F.lit(0.0)).alias("overdue_ratio")
    )


def published_kpi_check(history: DataFrame, sources: ReconSources, params: ReconParams) -> DataFrame:
    """Each day's published indicator beside the one recomputed from what its run could know.

    Of a day's runs the latest counts. Their number is that of the days with a
    published indicator, which is why their times may pass through the driver.
    """
    published = kpi_history_latest_per_day(history)
    snapshots = [Snapshot(row.as_of, row.run_at) for row in published.select("as_of", "run_at").collect()]
    recomputed = indicators_at(sources, snapshots, params).select(
        "as_of",
        F.col("overdue_accounts").alias("recomputed_overdue"),
        F.col("total_accounts").alias("recomputed_total"),
    )
    return (
        published.select(
            "as_of",
            "run_at",
            F.col("overdue_accounts").alias("published_overdue"),
            F.col("total_accounts").alias("published_total"),
        )
        .join(recomputed, "as_of")
        .withColumn(
            "agrees",
            (F.col("published_overdue") == F.col("recomputed_overdue"))
            & (F.col("published_total") == F.col("recomputed_total")),
        )
    )


def main(argv: list[str] | None = None) -> None:
    """Command line: write the backfilled indicators of a window to a new table.

        python -m daybook.plans.backfill --sources DIR --out PATH \\
            [--as-of YYYY-MM-DD] [--cutoff YYYY-MM-DD] [--landed]
    """
    parser = argparse.ArgumentParser(prog="daybook-backfill", description="Recompute past daily indicators.")
    parser.add_argument("--sources", required=True, help="folder of extracts, or of landed tables with --landed")
    parser.add_argument("--out", required=True, help="new table for the backfilled rows")
    parser.add_argument("--as-of", type=date.fromisoformat, help="last day of the window (default: yesterday)")
    parser.add_argument("--cutoff", type=date.fromisoformat, default=PERIOD_END.cutoff, help="first day")
    parser.add_argument("--landed", action="store_true", help="the sources are landed tables")
    args = parser.parse_args(argv)

    as_of = args.as_of or date.fromordinal(date.today().toordinal() - 1)
    params = replace(PERIOD_END, as_of=as_of, cutoff=args.cutoff, run_at=datetime.combine(as_of, time()))
    spark = SparkSession.builder.appName("daybook-backfill").getOrCreate()
    sources = ReconSources.read_landed(spark, args.sources) if args.landed else ReconSources.read(spark, args.sources)
    write_table(kpi_backfill(sources, params), args.out)


if __name__ == "__main__":
    main()
