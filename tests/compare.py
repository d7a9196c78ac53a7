"""Helpers to compare a Spark result with rows from another engine or by hand."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "accounts",
    "ledger",
    "ledger_changes",
    "statement_lines",
    "manual_balances",
    "monthly_balances",
    "kpi_history",
    "run_log",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) of the test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Multiset equality of two row lists, with a readable difference."""
    a, e = normalized(actual), normalized(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:10]
    extra = list((a - e).elements())[:10]
    raise AssertionError(
        f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
        f"missing (first 10): {missing}\nunexpected (first 10): {extra}"
    )


def _sortable(v):
    return (v is None, str(type(v)), v if v is not None else 0)


def sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: [_sortable(v) for v in r])


__all__ = [
    "assert_same_rows",
    "data_dir",
    "duckdb_rows",
    "normalized",
    "sorted_rows",
    "spark_rows",
]

