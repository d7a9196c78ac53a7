"""The daily job: read the sources, compute the indicator, publish it, log the run.

``as_of`` and ``run_at`` are bound once in the parameters, so a run that
crosses midnight still describes one day. The indicator is computed once and
staged as a table in the run's own folder, with the intermediates the
reconciliation stages, which cuts the lineage: the history append and the
returned row both read the staged copy instead of recomputing the
reconciliation.

Any failure, in the read, the computation, the publish or the success log, takes
back the indicator row, appends a failure row with the error text to the run log
and is then raised again. Trouble on the way is added to that error as a note.

A run can also die without handling anything. The success row in the log is
therefore what commits a run: ``sinks.read_committed_kpi`` shows an indicator
only once that row exists, and the next run logs the dead one as failed. This
needs runs that publish to one history to follow each other, not to overlap.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.history import run_log_row
from daybook.params import DAILY_JOB, JobIdentity, ReconParams
from daybook.plans.reconcile import Reconciliation
from daybook.schemas import KPI
from daybook.sources import sinks
from daybook.sources.tables import ReconSources
from daybook.sources.workspace import path_exists


@dataclass(frozen=True)
class PublishTargets:
    """Where the run writes: the indicator history, the run log, and a staging folder
    under which every run takes a fresh sub-folder."""

    kpi_history: str
    run_log: str
    staging: str
    fmt: str = "parquet"


def run_daily(
    spark: SparkSession,
    read_sources: Callable[[], ReconSources],
    params: ReconParams,
    targets: PublishTargets,
    job: JobIdentity = DAILY_JOB,
) -> DataFrame:
    """Runs the daily indicator end to end and returns its one row."""
    published: list[str] = []
    run_id = uuid.uuid4().hex
    run_folder = f"{targets.staging}/{run_id}"

    def log(outcome: str, error: str | None = None) -> None:
        row = run_log_row(spark, job, params.run_at, error)
        sinks.append_run_log(row, targets.run_log, targets.fmt, f"{run_folder}/{outcome}", run_id)

    try:
        log_interrupted_runs(spark, targets, run_folder, job)
        sources = read_sources()
        kpi = Reconciliation(sources, params, workspace=run_folder).overdue_kpi
        staged_path = f"{run_folder}/kpi"
        sinks.write_table(kpi, staged_path, targets.fmt)
        staged = sinks.read_table(spark, staged_path, KPI, targets.fmt)
        published = sinks.publish_kpi(staged, f"{run_folder}/published", targets.kpi_history, run_id, targets.fmt)
        log("succeeded")
    except Exception as error:
        for step in (lambda: sinks.withdraw(spark, published), lambda: log("failed", str(error))):
            try:
                step()
            except Exception as further:
                error.add_note(f"While the failure was handled: {further}")
        raise
    return staged


#: The error text of a run that died before it could log one.
INTERRUPTED = "The run ended after publishing its indicator and before logging an outcome."


def log_interrupted_runs(spark: SparkSession, targets: PublishTargets, run_folder: str, job: JobIdentity) -> None:
    """Logs runs as failed, once each, whose indicator is in the history and whose outcome isn't logged."""
    if not path_exists(spark, targets.kpi_history):
        return
    # One row per run that died since the last one that didn't.
    for run_id, run_at in sinks.interrupted_runs(spark, targets.kpi_history, targets.run_log, targets.fmt).collect():
        row = run_log_row(spark, job, run_at, INTERRUPTED)
        sinks.append_run_log(row, targets.run_log, targets.fmt, f"{run_folder}/interrupted-{run_id}", run_id)


def read_sources_from(spark: SparkSession, source_dir: str) -> Callable[[], ReconSources]:
    """A reader of the four relations under ``source_dir`` with their declared schemas."""
    return lambda: ReconSources.read(spark, source_dir)
