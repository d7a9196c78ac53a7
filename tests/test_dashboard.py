"""Named tables: safe replacement, and a second run of the dashboard's publication."""

import uuid
from dataclasses import replace
from datetime import datetime

import pytest

from daybook.params import PERIOD_END
from daybook.plans.dashboard import publish_dashboard_tables
from daybook.sources import catalog
from daybook.sources.workspace import new_workspace
from tests.compare import data_dir


@pytest.fixture
def database(spark):
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, new_workspace(spark, "database"))
    return name


def test_a_table_keeps_its_rows_until_new_ones_are_complete(spark, database):
    root = new_workspace(spark, "named")
    catalog.replace_named(spark.range(3), database, "numbers", root)
    table = catalog.table_name(database, "numbers")
    catalog.append_named(spark.range(3, 5), database, "numbers")
    assert spark.table(table).count() == 5
    with pytest.raises(ValueError, match="columns"):
        catalog.replace_named(spark.range(1).selectExpr("id AS other"), database, "numbers", root)
    assert spark.table(table).count() == 5
    catalog.replace_named(spark.range(9), database, "numbers", root, compression="gzip")
    assert spark.table(table).count() == 9


def test_a_second_run_adds_one_indicator_and_replaces_the_rest(spark, database):
    sources = f"{database}_sources"
    catalog.create_database(spark, sources, new_workspace(spark, "database"))
    names = ("accounts", "ledger", "statement_lines", "manual_balances", "kpi_history")
    catalog.register_extracts(spark, data_dir("odd"), sources, names)
    root = new_workspace(spark, "named")
    runs = []
    for params in (PERIOD_END, replace(PERIOD_END, run_at=datetime(2026, 2, 1, 8))):
        found = publish_dashboard_tables(spark, sources, database, root, params).collect()
        runs.append({row.table_name: row.asDict() for row in found})
    history = catalog.read_named(spark, sources, "kpi_history").count()
    assert [run["kpi_history"]["row_count"] for run in runs] == [history + 1, history + 2]
    for name in ("account_lag_report", "daily_reconciliation_status"):
        assert runs[0][name] == runs[1][name]
        assert runs[0][name]["row_count"] > 0
