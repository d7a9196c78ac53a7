"""The daily job publishes one indicator and one log row, or logs its failure and re-raises."""

import tempfile

import pytest
from pyspark.sql import functions as F

from daybook.params import PERIOD_END, RUN_FAILED, RUN_SUCCEEDED
from daybook.plans.backfill import main as backfill_main
from daybook.plans.daily_run import INTERRUPTED, PublishTargets, read_sources_from, run_daily
from daybook.plans.reconcile import Reconciliation
from daybook.sources import sinks
from daybook.sources.tables import ReconSources
from daybook.sources.workspace import path_exists
from tests.compare import assert_same_rows, data_dir


def _targets():
    root = tempfile.mkdtemp(prefix="daily-")
    return PublishTargets(kpi_history=f"{root}/kpi", run_log=f"{root}/log", staging=f"{root}/staging")


def test_a_successful_run_appends_the_indicator_then_a_success_row(spark):
    targets = _targets()
    source = data_dir("sf0.001")
    for _ in range(2):
        row = run_daily(spark, read_sources_from(spark, source), PERIOD_END, targets).collect()
    expected = Reconciliation(ReconSources.read(spark, source), PERIOD_END, stage=False).overdue_kpi.collect()
    assert_same_rows([tuple(r) for r in row], [tuple(r) for r in expected], "indicator")
    assert sinks.read_kpi_history(spark, targets.kpi_history).count() == 2
    log = sinks.read_run_log(spark, targets.run_log).collect()
    assert [(r.status, r.error_message, r.run_key) for r in log] == [
        (RUN_SUCCEEDED, None, "2026-01-31 23:00:00 - daily_recon_indicator")
    ] * 2


def test_a_failed_read_is_logged_and_raised_again_without_an_indicator(spark):
    targets = _targets()

    def broken_read():
        # The failure is made up for the test.
        raise OSError("extract folder unreachable")

    with pytest.raises(OSError, match="extract folder unreachable"):
        run_daily(spark, broken_read, PERIOD_END, targets)
    log = sinks.read_run_log(spark, targets.run_log)
    assert [(r.status, r.error_message) for r in log.collect()] == [(RUN_FAILED, "extract folder unreachable")]
    assert not path_exists(spark, targets.kpi_history)


def test_a_failed_computation_is_logged_too(spark):
    targets = _targets()
    missing = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(Exception) as raised:
        run_daily(spark, read_sources_from(spark, missing), PERIOD_END, targets)
    log = sinks.read_run_log(spark, targets.run_log).where(F.col("status") == RUN_FAILED).collect()
    assert len(log) == 1 and log[0].error_message == str(raised.value)


@pytest.mark.parametrize("failing_logs", [1, 2])
def test_a_failed_log_takes_the_indicator_back(spark, monkeypatch, failing_logs):
    targets = _targets()
    run_daily(spark, read_sources_from(spark, data_dir("sf0.001")), PERIOD_END, targets)
    write, failed = sinks.append_run_log, []

    def broken_log(row, path, *place):
        # The failures are made up for the test: the success log, then also the failure log.
        if len(failed) < failing_logs:
            failed.append(path)
            raise OSError(f"log unreachable {len(failed)}")
        write(row, path, *place)

    monkeypatch.setattr(sinks, "append_run_log", broken_log)
    with pytest.raises(OSError, match="log unreachable 1"):
        run_daily(spark, read_sources_from(spark, data_dir("sf0.001")), PERIOD_END, targets)
    assert sinks.read_kpi_history(spark, targets.kpi_history).count() == 1
    log = [r.status for r in sinks.read_run_log(spark, targets.run_log).collect()]
    assert sorted(log) == sorted([RUN_SUCCEEDED] + [RUN_FAILED] * (2 - failing_logs))


def test_a_run_that_dies_before_its_log_row_never_shows(spark, monkeypatch):
    targets = _targets()
    read = read_sources_from(spark, data_dir("sf0.001"))
    committed = lambda: sinks.read_committed_kpi(spark, targets.kpi_history, targets.run_log).count()
    run_daily(spark, read, PERIOD_END, targets)

    class Killed(BaseException):
        """Made up for the test: an end that no handler of errors sees."""

    def killed(*place):
        raise Killed

    with monkeypatch.context() as patch, pytest.raises(Killed):
        patch.setattr(sinks, "append_run_log", killed)
        run_daily(spark, read, PERIOD_END, targets)
    assert (sinks.read_kpi_history(spark, targets.kpi_history).count(), committed()) == (2, 1)
    for runs in (2, 3):
        run_daily(spark, read, PERIOD_END, targets)
        assert committed() == runs
    log = [(r.status, r.error_message) for r in sinks.read_run_log(spark, targets.run_log).collect()]
    assert sorted(log, key=str) == sorted([(RUN_SUCCEEDED, None)] * 3 + [(RUN_FAILED, INTERRUPTED)], key=str)


def test_the_command_line_runs_the_daily_job(spark, capsys):
    from daybook.__main__ import main

    targets = _targets()
    main(
        [
            "--sources", data_dir("sf0.001"),
            "--kpi-history", targets.kpi_history,
            "--run-log", targets.run_log,
            "--as-of", "2026-01-31",
            "--run-at", "2026-01-31T23:00:00",
        ]
    )
    assert "2026-01-31:" in capsys.readouterr().out
    history = sinks.read_kpi_history(spark, targets.kpi_history).collect()
    expected = Reconciliation(ReconSources.read(spark, data_dir("sf0.001")), PERIOD_END, stage=False).overdue_kpi
    assert_same_rows([tuple(r) for r in history], [tuple(r) for r in expected.collect()], "published row")
    assert [r.status for r in sinks.read_run_log(spark, targets.run_log).collect()] == [RUN_SUCCEEDED]


def test_the_backfill_command_writes_one_row_per_day(spark):
    out = tempfile.mkdtemp(prefix="backfill-") + "/rows"
    backfill_main(["--sources", data_dir("sf0.001"), "--out", out, "--as-of", "2026-01-31", "--cutoff", "2026-01-20"])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.as_of.day for r in rows) == list(range(20, 32))
    with pytest.raises(Exception):
        backfill_main(["--sources", data_dir("sf0.001"), "--out", out, "--as-of", "2026-01-31"])
