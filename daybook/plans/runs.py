"""Each query of the library as a function of (spark, source folder).

Every function reads the source relations it needs from ``source_dir`` with
their declared schemas and runs one query for the reporting period in
:data:`daybook.params.PERIOD_END`. The result is returned as a DataFrame; the
intermediates that several branches share are staged (written once) while
the plan is built. Functions that publish (landing, histories, run logs) write
under a fresh folder of the cluster's shared checkpoint location and return
the table read back; streaming functions run their feeds over the extract
present and return the state they maintain.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.operators import changes, diagnostics, history, matching, monthly, movements
from daybook.operators import ledger as ledger_ops
from daybook.params import DAILY_JOB, PERIOD_END, ReconParams
from daybook.plans import backfill, corrections, dashboard
from daybook.plans.daily_run import PublishTargets, read_sources_from, run_daily
from daybook.plans.reconcile import Reconciliation
from daybook.sources import catalog, landing, sinks
from daybook.sources.changed_ledger import ChangedLedger
from daybook.sources.tables import ReconSources, read_source
from daybook.sources.workspace import new_workspace
from daybook.streaming import queries as stream_queries
from daybook.streaming.overdue import StreamingReconciliation
from daybook.streaming.queries import StreamLayout
from daybook.streaming.tables import StreamSource


def _recon(spark: SparkSession, source_dir: str, params: ReconParams = PERIOD_END) -> Reconciliation:
    return Reconciliation(ReconSources.read(spark, source_dir), params)


def _as_of_mode(spark: SparkSession, source_dir: str) -> Reconciliation:
    return _recon(spark, source_dir, PERIOD_END.with_mode("as_of"))


# ERP side ------------------------------------------------------------------


def signed_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct ledger entry with its amount signed: credits positive, every other direction negative."""
    return ledger_ops.signed_amounts(read_source(spark, source_dir, "ledger"), PERIOD_END.credit_code)


def daily_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net signed ledger amount per account id and posting day over the whole history."""
    return _recon(spark, source_dir).daily_movements


def running_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative ERP balance per account id, day by day, undated entries first."""
    return _recon(spark, source_dir).running_balances


def last_movement_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest ledger posting day of each known account id, with the reference date."""
    return ledger_ops.last_movement_days(
        read_source(spark, source_dir, "ledger"),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.as_of,
    )


def closing_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each known account id's balance at its last posting day (the total of its entries)."""
    return _recon(spark, source_dir).closing_balances


def account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final ERP balance and latest movement day per bank account number, summed over its ids."""
    return _recon(spark, source_dir).account_balances


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the earliest last movement day of any number through the reference date."""
    return ledger_ops.date_spine(_recon(spark, source_dir).account_balances, PERIOD_END.as_of)


def balance_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every number's final ERP balance repeated on every day of the calendar."""
    return ledger_ops.balance_calendar(_recon(spark, source_dir).account_balances, PERIOD_END.as_of)


def erp_daily_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final ERP balance of each number on every day from the clipped calendar start to the reference date."""
    return _recon(spark, source_dir).erp_daily_latest


def erp_daily_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each number's ERP balance as it stood at the end of every day of the reporting window."""
    return _recon(spark, source_dir).erp_daily_as_of


# Bank side -----------------------------------------------------------------


def available_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines that report the day's available balance, with the account number."""
    return _recon(spark, source_dir).available_balances


def pending_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending-fee statement lines from the cutoff on, with the account number."""
    return _recon(spark, source_dir).pending_fees


def manual_bank_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand-kept bank balances from the cutoff on, with the account number."""
    return _recon(spark, source_dir).manual_bank_balances


def fee_adjusted_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Available balances where the fee account's zero balance takes a negative pending fee."""
    return _recon(spark, source_dir).fee_adjusted_balances


def bank_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """All bank-side balance rows: fee-adjusted statement balances plus hand-kept ones."""
    return _recon(spark, source_dir).bank_balances


# Matching and report -------------------------------------------------------


def balance_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP calendar and bank rows aligned by number and day, with difference and status, unfiltered."""
    recon = _recon(spark, source_dir)
    calendar = ledger_ops.balance_calendar(recon.account_balances, PERIOD_END.as_of)
    return matching.balance_difference(calendar, recon.bank_balances, PERIOD_END.status_threshold)


def reconciled_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-days of the window where the bank balance is within the tolerance of the final ERP balance."""
    return _recon(spark, source_dir).reconciled_days


def reconciled_days_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled account-days compared with each day's own ERP balance."""
    return _as_of_mode(spark, source_dir).reconciled_days


def last_statement_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest statement day per bank account number, over lines of every kind and date."""
    return _recon(spark, source_dir).last_statement_days


def last_reconciled_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest reconciled day per bank account number."""
    return _recon(spark, source_dir).last_reconciled_days


def attach_last_reconciled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each number with statement lines, its latest statement day and latest reconciled day."""
    return _recon(spark, source_dir).attach_last_reconciled


def account_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reported account: last reconciled day, lag behind the latest statement, label, overdue flag."""
    return _recon(spark, source_dir).account_lag_report


def account_lag_report_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account lag report from day-by-day ERP balances."""
    return _as_of_mode(spark, source_dir).account_lag_report


def overdue_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily indicator: overdue account numbers over reported ones, stamped with date and run time."""
    return _recon(spark, source_dir).overdue_kpi


def overdue_kpi_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily indicator from day-by-day ERP balances."""
    return _as_of_mode(spark, source_dir).overdue_kpi


# Movements -----------------------------------------------------------------


def ledger_bank_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank movements paired one to one with the ledger entries that book them, and what either side lacks."""
    return movements.ledger_bank_matching(
        read_source(spark, source_dir, "ledger"),
        read_source(spark, source_dir, "statement_lines"),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.balance_marks,
        PERIOD_END.credit_code,
    )


def reconciliation_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per overdue account number, the unpaired movements and entries since it last reconciled."""
    return movements.reconciliation_worklist(
        _recon(spark, source_dir).account_lag_report,
        ledger_bank_matching(spark, source_dir),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.cutoff,
    )


def statement_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reported bank balance against the previous one plus the movements in between."""
    return movements.statement_rollforward(
        read_source(spark, source_dir, "statement_lines"),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.available_label,
        PERIOD_END.balance_marks,
    )


# Later changes of entries ---------------------------------------------------


def ledger_change_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed ledger after the ERP's corrections and cancellations were merged into it."""
    landed = ChangedLedger(spark, new_workspace(spark, "changed-ledger"))
    return landed.merge(
        ledger=read_source(spark, source_dir, "ledger"), changes=read_source(spark, source_dir, "ledger_changes")
    )


def ledger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each ledger entry with the time it was in force."""
    return changes.ledger_history(
        read_source(spark, source_dir, "ledger"), read_source(spark, source_dir, "ledger_changes")
    )


def correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account numbers whose result corrections and cancellations changed, with balances before and after."""
    later = read_source(spark, source_dir, "ledger_changes")
    return corrections.correction_impact(ReconSources.read(spark, source_dir), later, PERIOD_END)


# Account lookups and monthly snapshots --------------------------------------


def lookup_account_no(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct ledger entry with its account number, NULL for unknown ids."""
    return monthly.lookup_account_no(
        read_source(spark, source_dir, "ledger"), read_source(spark, source_dir, "accounts")
    )


def attach_account_no(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ledger entries of known accounts with their account number."""
    return monthly.attach_account_no(
        read_source(spark, source_dir, "ledger"), read_source(spark, source_dir, "accounts")
    )


def active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct hyphen-stripped numbers and ids of accounts with entries since the activity date."""
    return monthly.active_accounts(
        read_source(spark, source_dir, "ledger"),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.activity_since,
    )


def active_monthly_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ERP snapshots of accounts whose raw number is among the active numbers."""
    accounts = read_source(spark, source_dir, "accounts")
    return monthly.active_monthly_balances(
        read_source(spark, source_dir, "monthly_balances"),
        accounts,
        active_accounts(spark, source_dir),
    )


def monthly_bank_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of monthly snapshot balances per period and hyphen-stripped number, for active accounts."""
    return monthly.monthly_bank_totals(
        active_monthly_balances(spark, source_dir), PERIOD_END.activity_since
    )


def monthly_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monthly ERP snapshot against the ledger's balance at that month's end."""
    return monthly.monthly_balance_check(
        read_source(spark, source_dir, "monthly_balances"),
        read_source(spark, source_dir, "ledger"),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.activity_since,
        PERIOD_END.credit_code,
    )


# Diagnostics ---------------------------------------------------------------


def ledger_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger entries counted in surprising ways: unknown or missing ids, no date, a future date,
    a NULL direction or a NULL amount."""
    return diagnostics.ledger_anomalies(
        read_source(spark, source_dir, "ledger"),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.as_of,
    )


def duplicate_bank_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-days of the window with more than one bank balance row."""
    p = PERIOD_END
    return diagnostics.duplicate_bank_balances(_recon(spark, source_dir).bank_balances, p.cutoff, p.as_of)


def shared_account_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank numbers carried by several account ids, with how many of them the report drops."""
    return diagnostics.shared_account_numbers(
        read_source(spark, source_dir, "accounts"), PERIOD_END.excluded_name_token
    )


def unmatched_bank_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Window bank rows without an ERP calendar row, and whether they match as zero."""
    p = PERIOD_END
    recon = _recon(spark, source_dir)
    return diagnostics.unmatched_bank_days(
        recon.account_balances,
        recon.bank_balances,
        p.cutoff,
        p.as_of,
        p.tolerance_low,
        p.tolerance_high,
    )


def lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows and accounts per lag class; every class has a row."""
    return diagnostics.lag_distribution(_recon(spark, source_dir).account_lag_report)


def balance_mode_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers whose last reconciled day or overdue flag differs between the two balance modes."""
    return diagnostics.balance_mode_differences(
        _recon(spark, source_dir).account_lag_report,
        _as_of_mode(spark, source_dir).account_lag_report,
    )


def daily_reconciliation_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reported number on every window day, and whether that day reconciled."""
    p = PERIOD_END
    recon = _recon(spark, source_dir)
    return diagnostics.daily_reconciliation_status(
        recon.account_lag_report, recon.reconciled_days, p.cutoff, p.as_of
    )


def overdue_accounts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per window day, reported numbers that reconciled that day and those that did not."""
    p = PERIOD_END
    return diagnostics.overdue_accounts_by_day(
        daily_reconciliation_status(spark, source_dir), p.cutoff, p.as_of
    )


def missing_balance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per number with statement lines, the window's weekdays without any bank balance row."""
    p = PERIOD_END
    recon = _recon(spark, source_dir)
    return diagnostics.missing_balance_days(
        recon.last_statement_days, recon.bank_balances, p.cutoff, p.as_of
    )


def fee_dependent_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled account-days that would not reconcile without the pending-fee rule."""
    return _recon(spark, source_dir).fee_dependent_days


def late_ledger_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account id, entries recorded more than a day after their posting day."""
    return diagnostics.late_ledger_entries(
        read_source(spark, source_dir, "ledger"), PERIOD_END.credit_code, PERIOD_END.recording_days
    )


def reconciliation_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reported number: open window days, longest open run, and the run open on the reference date."""
    p = PERIOD_END
    status = daily_reconciliation_status(spark, source_dir)
    return diagnostics.reconciliation_streaks(status, p.cutoff, p.as_of)


def stalled_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported numbers whose statement feed stopped before the reference date."""
    recon = _recon(spark, source_dir)
    return diagnostics.stalled_feeds(recon.account_lag_report, recon.last_statement_days, PERIOD_END.as_of)


def manual_balance_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account-days of the hand-kept feed with two or more different balances."""
    return diagnostics.manual_balance_corrections(
        read_source(spark, source_dir, "manual_balances"),
        read_source(spark, source_dir, "accounts"),
        PERIOD_END.cutoff,
    )


# Histories -----------------------------------------------------------------


def kpi_history_latest_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """One indicator per reference day from the history: the row of the day's latest run."""
    return history.kpi_history_latest_per_day(read_source(spark, source_dir, "kpi_history"))


def latest_run_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scheduled script in the run log: latest outcome, last success, failures since."""
    return history.latest_run_status(read_source(spark, source_dir, "run_log"))


# Landing and publishing ----------------------------------------------------


def _land(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return landing.land(spark, source_dir, name, f"{new_workspace(spark, 'landed')}/{name}")


def land_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the account list with its declared types, numbers right-trimmed."""
    return _land(spark, source_dir, "accounts")


def land_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the ledger extract with its declared types, one row per entry."""
    return _land(spark, source_dir, "ledger")


def land_statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the statement extract with its declared types, one row per line."""
    return _land(spark, source_dir, "statement_lines")


def land_manual_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the hand-kept balances with their declared types, one row per entry."""
    return _land(spark, source_dir, "manual_balances")


def land_monthly_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the monthly ERP snapshots with their declared types."""
    return _land(spark, source_dir, "monthly_balances")


def kpi_history_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends the period's indicator to a history initialised from ``kpi_history``."""
    path = f"{new_workspace(spark, 'kpi-history')}/kpi_history"
    sinks.write_table(read_source(spark, source_dir, "kpi_history"), path)
    sinks.append_kpi(overdue_kpi(spark, source_dir), path)
    return sinks.read_kpi_history(spark, path)


# The day that the replace-by-day run recomputes: the period's second-to-last day.
REPLACED_DAY = ReconParams(as_of=date(2026, 1, 30), run_at=datetime(2026, 1, 30, 23, 0, 0))


def kpi_history_replace_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputes one day's indicator and replaces that day's rows in the history."""
    path = f"{new_workspace(spark, 'kpi-history')}/kpi_history"
    sinks.create_kpi_history_by_day(read_source(spark, source_dir, "kpi_history"), path)
    kpi = _recon(spark, source_dir, REPLACED_DAY).overdue_kpi
    sinks.replace_kpi_day(kpi, path)
    return sinks.read_kpi_history(spark, path)


def run_log_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends the daily job's success row to a log initialised from ``run_log``."""
    path = f"{new_workspace(spark, 'run-log')}/run_log"
    sinks.write_table(read_source(spark, source_dir, "run_log"), path)
    sinks.append_run_log(history.run_log_row(spark, DAILY_JOB, PERIOD_END.run_at), path)
    return sinks.read_run_log(spark, path)


def daily_reconciliation_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job for the period, publishing into fresh history and log tables."""
    workspace = new_workspace(spark, "daily-run")
    targets = PublishTargets(
        kpi_history=f"{workspace}/kpi_history",
        run_log=f"{workspace}/run_log",
        staging=f"{workspace}/staging",
    )
    return run_daily(spark, read_sources_from(spark, source_dir), PERIOD_END, targets)


def publish_dashboard_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the period's indicator, account report and day statuses as tables of a fresh database."""
    workspace = new_workspace(spark, "dashboard")
    database = f"dashboard_{workspace.rsplit('/', 1)[-1]}"
    catalog.create_database(spark, f"{database}_sources", f"{workspace}/sources")
    catalog.create_database(spark, database, f"{workspace}/published")
    names = ("accounts", "ledger", "statement_lines", "manual_balances", "kpi_history")
    catalog.register_extracts(spark, source_dir, f"{database}_sources", names)
    return dashboard.publish_dashboard_tables(
        spark, f"{database}_sources", database, f"{workspace}/tables", PERIOD_END
    )


# Streaming -----------------------------------------------------------------


def _finish(*started: StreamingQuery) -> None:
    for query in started:
        query.awaitTermination()


def _feeds(spark: SparkSession, source_dir: str) -> StreamingReconciliation:
    return StreamingReconciliation(
        spark,
        StreamSource.table_in(source_dir, "ledger"),
        StreamSource.table_in(source_dir, "statement_lines"),
        StreamSource.table_in(source_dir, "manual_balances"),
        read_source(spark, source_dir, "accounts"),
        StreamLayout(new_workspace(spark, "streams")),
        PERIOD_END,
    )


def _ledger_feed(spark: SparkSession, source_dir: str) -> StreamLayout:
    layout = StreamLayout(new_workspace(spark, "streams"))
    source = StreamSource.table_in(source_dir, "ledger")
    _finish(stream_queries.start_ledger_feed(spark, source, layout, PERIOD_END.credit_code))
    return layout


def streaming_ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the ledger extract as a stream, one row per entry."""
    return stream_queries.read_landed_ledger(spark, _ledger_feed(spark, source_dir))


def streaming_daily_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net signed amount per account id and day, kept by the streaming ledger feed."""
    return stream_queries.read_daily_movements(spark, _ledger_feed(spark, source_dir))


def streaming_closing_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balances of known ids, kept by the streaming ledger feed."""
    layout = _ledger_feed(spark, source_dir)
    return stream_queries.read_closing_balances(spark, layout, read_source(spark, source_dir, "accounts"))


def streaming_last_statement_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest statement day per number, kept by the streaming statement feed."""
    layout = StreamLayout(new_workspace(spark, "streams"))
    source = StreamSource.table_in(source_dir, "statement_lines")
    _finish(stream_queries.start_statement_feed(spark, source, layout, PERIOD_END))
    return stream_queries.read_last_statement_days(spark, layout, read_source(spark, source_dir, "accounts"))


def streaming_bank_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank-side balance rows built from the streaming statement and hand-kept feeds."""
    layout = StreamLayout(new_workspace(spark, "streams"))
    lines = StreamSource.table_in(source_dir, "statement_lines")
    manual = StreamSource.table_in(source_dir, "manual_balances")
    _finish(
        stream_queries.start_statement_feed(spark, lines, layout, PERIOD_END),
        stream_queries.start_manual_feed(spark, manual, layout, PERIOD_END),
    )
    accounts = read_source(spark, source_dir, "accounts")
    return stream_queries.read_bank_balances(spark, layout, accounts, PERIOD_END)


def streaming_overdue_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily indicator computed from the parts the three streaming feeds keep."""
    feeds = _feeds(spark, source_dir)
    _finish(*feeds.start())
    return feeds.current_kpi()


# Backfill ------------------------------------------------------------------


def kpi_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The indicator for every day of the period's window, as known at each day's end."""
    return backfill.kpi_backfill(ReconSources.read(spark, source_dir), PERIOD_END)


def published_kpi_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published indicator beside the one recomputed from the data that its run could know."""
    published = read_source(spark, source_dir, "kpi_history")
    return backfill.published_kpi_check(published, ReconSources.read(spark, source_dir), PERIOD_END)
