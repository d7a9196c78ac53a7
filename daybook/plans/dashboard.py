"""The day's results as named tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.diagnostics import daily_reconciliation_status
from daybook.operators.report import overdue_kpi
from daybook.params import ReconParams
from daybook.plans.reconcile import Reconciliation
from daybook.sources import catalog
from daybook.sources.workspace import stage

#: Published tables, with the column of the last day that each covers.
PUBLISHED = {
    "kpi_history": "as_of",
    "account_lag_report": "last_reconciled_day",
    "daily_reconciliation_status": "day",
}


def publish_dashboard_tables(
    spark: SparkSession, sources: str, target: str, root: str, params: ReconParams
) -> DataFrame:
    """Reads the source tables of database ``sources`` and publishes three tables in database ``target``.

    The account report and the day statuses replace those of the last run. The
    indicator history starts as a copy of the sources' own and gets one row per
    run; that row is added last, so a run that fails before leaves none. New
    files go under ``root``. Returns what each table holds when read back.
    """
    run = Reconciliation(catalog.named_sources(spark, sources), params)
    report = stage(run.account_lag_report, "account_lag_report")
    statuses = daily_reconciliation_status(report, run.reconciled_days, params.cutoff, params.as_of)
    catalog.replace_named(report, target, "account_lag_report", root)
    catalog.replace_named(statuses, target, "daily_reconciliation_status", root)
    if not spark.catalog.tableExists(catalog.table_name(target, "kpi_history")):
        catalog.replace_named(catalog.read_named(spark, sources, "kpi_history"), target, "kpi_history", root)
    catalog.append_named(overdue_kpi(report, params.as_of, params.run_at), target, "kpi_history")
    return published_tables(spark, target)


def published_tables(spark: SparkSession, target: str) -> DataFrame:
    """Rows, account numbers and last day of each published table, read by name."""
    summaries = []
    for name, day in PUBLISHED.items():
        table = spark.table(catalog.table_name(target, name))
        accounts = F.count_distinct("account_no") if "account_no" in table.columns else F.lit(None).cast("bigint")
        summaries.append(
            table.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                accounts.alias("account_count"),
                F.max(day).alias("last_day"),
            )
        )
    return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])
