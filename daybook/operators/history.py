"""Indicator history and run log: reading them back and building their rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import run_key
from daybook.params import RUN_FAILED, RUN_SUCCEEDED, JobIdentity
from daybook.schemas import KPI, RUN_LOG

KPI_COLUMNS = [f.name for f in KPI.fields]
RUN_LOG_COLUMNS = [f.name for f in RUN_LOG.fields]


def kpi_history_latest_per_day(history: DataFrame) -> DataFrame:
    """One indicator per reference day: the row of the day's latest run.

    Among rows with the same latest ``run_at`` the one with more overdue
    accounts, then more accounts, wins. A per-day ``max_by`` aggregates
    partially on every task, so a day with many reruns never gathers in one.
    """
    latest = F.max_by(
        F.struct(*KPI_COLUMNS),
        F.struct("run_at", "overdue_accounts", "total_accounts"),
    )
    return history.groupBy("as_of").agg(latest.alias("row")).select("row.*")


def latest_run_status(run_log: DataFrame) -> DataFrame:
    """Per script: its latest run's outcome, its last success and the failures since.

    Identical log rows count once. When several rows share the latest time,
    a failure wins.
    """
    rows = run_log.distinct()
    failed = F.col("status") == F.lit(RUN_FAILED)
    per_job = rows.groupBy("job_name").agg(
        F.max("run_at").alias("last_run_at"),
        F.max_by(
            F.struct(F.col("status").alias("last_status"), F.col("error_message").alias("last_error")),
            F.struct("run_at", failed.cast("int"), F.coalesce("error_message", F.lit(""))),
        ).alias("last"),
        F.max(F.when(F.col("status") == F.lit(RUN_SUCCEEDED), F.col("run_at"))).alias(
            "last_success_at"
        ),
    )
    failures = (
        rows.where(failed)
        .select("job_name", F.col("run_at").alias("failed_at"))
        .join(per_job.select("job_name", "last_success_at"), "job_name")
        .where(F.col("last_success_at").isNull() | (F.col("failed_at") > F.col("last_success_at")))
        .groupBy("job_name")
        .agg(F.count(F.lit(1)).alias("failures_since_success"))
    )
    return per_job.join(failures, "job_name", "left").select(
        "job_name",
        "last_run_at",
        "last.last_status",
        "last.last_error",
        "last_success_at",
        F.coalesce(F.col("failures_since_success"), F.lit(0)).cast("bigint").alias(
            "failures_since_success"
        ),
    )


def run_log_row(
    spark: SparkSession,
    job: JobIdentity,
    run_at: datetime,
    error: str | None = None,
) -> DataFrame:
    """The run log's row for one run: success when ``error`` is None, else failure."""
    status = RUN_SUCCEEDED if error is None else RUN_FAILED
    row = (run_key(run_at, job.label), job.script, run_at.date(), run_at, status, job.owner, None, error)
    return spark.createDataFrame([row], RUN_LOG)
