"""Published indicators recomputed at the moment of their run equal separate runs on what was known then."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions import ntz
from daybook.params import PERIOD_END
from daybook.plans.backfill import published_kpi_check
from daybook.plans.reconcile import Reconciliation
from daybook.sources.tables import ReconSources
from tests.compare import assert_same_rows, data_dir, spark_rows

# Made-up history: a rerun, a day published after a later one, one before the cutoff, one before all data.
RUNS = [
    (date(2026, 1, 5), datetime(2026, 1, 5, 7, 30)),
    (date(2026, 1, 5), datetime(2026, 1, 5, 12, 47, 36, 732380)),
    (date(2025, 12, 22), datetime(2026, 1, 20, 9, 0)),
    (date(2025, 11, 28), datetime(2026, 1, 20, 9, 0)),
    (date(2026, 1, 30), datetime(2026, 1, 30, 7, 11)),
    (date(2023, 1, 2), datetime(2023, 1, 2, 7, 0)),
]


def known_at(sources, moment):
    limit = ntz(moment)
    return replace(
        sources,
        ledger=sources.ledger.where(F.col("entered_at") < limit),
        statement_lines=sources.statement_lines.where(F.col("fetched_at") < limit),
        manual_balances=sources.manual_balances.where(F.col("entered_at") < limit),
    )


def test_recomputed_indicators_equal_runs_on_what_was_known(spark):
    sources = ReconSources.read(spark, data_dir("odd"))
    expected, history = [], []
    for place, (as_of, run_at) in enumerate(RUNS):
        history.append((as_of, 0, 0, 0.0, run_at))
        if place == 0:
            continue
        params = PERIOD_END.with_as_of(as_of, run_at)
        kpi = Reconciliation(known_at(sources, run_at), params, stage=False).overdue_kpi.first()
        agrees = kpi.overdue_accounts == 0 and kpi.total_accounts == 0
        expected.append((as_of, run_at, 0, 0, kpi.overdue_accounts, kpi.total_accounts, agrees))
    assert len({row[4] for row in expected}) > 2, "the runs should differ"
    found = published_kpi_check(spark.createDataFrame(history, schemas.KPI), sources, PERIOD_END)
    assert_same_rows(spark_rows(found)[1], expected, "published")


def test_an_empty_history_has_nothing_to_check(spark):
    none = spark.createDataFrame([], schemas.KPI)
    assert published_kpi_check(none, ReconSources.read(spark, data_dir("odd")), PERIOD_END).count() == 0
