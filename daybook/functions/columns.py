"""Scalar column expressions.

Each helper returns a ``Column`` made of built-in functions only, so every
operator stays inside whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.params import NEVER_RECONCILED_PREFIX, NEVER_RECONCILED_SUFFIX
from daybook.schemas import MONEY_SUM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(moment: datetime | date) -> Column:
    """A literal ``TIMESTAMP_NTZ``; a date stands for its midnight."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp without time zone."""
    return F.to_date(_col(ts))


def trim_right(s: Column | str) -> Column:
    """Drops trailing spaces, as the ERP's string comparison ignores them."""
    return F.rtrim(_col(s))


def strip_hyphens(s: Column | str) -> Column:
    """Account number without any '-'."""
    return F.replace(_col(s), F.lit("-"), F.lit(""))


def label_equals(s: Column | str, label: str) -> Column:
    """Case-insensitive label test that ignores trailing spaces.

    Accents and leading spaces still count, and NULL never matches.
    """
    return F.lower(F.rtrim(_col(s))) == F.lit(label.rstrip(" ").lower())


def signed_amount(direction: Column | str, amount: Column | str, credit_code: int = 1) -> Column:
    """Credits keep their sign; every other direction, NULL included, is a debit."""
    amount = _col(amount)
    return F.when(_col(direction) == F.lit(credit_code), amount).otherwise(-amount)


def as_money_sum(c: Column | str) -> Column:
    """Cast to the type of summed money."""
    return _col(c).cast(MONEY_SUM)


def within(c: Column | str, low: Decimal, high: Decimal) -> Column:
    """Inclusive range test on exact decimals."""
    return _col(c).between(F.lit(low), F.lit(high))


def month_boundaries(start: date, end: date) -> int:
    """Month boundaries crossed going from ``start`` to ``end``.

    From 31 December to 1 January is one boundary, whatever the day count.
    """
    return (end.year - start.year) * 12 + end.month - start.month


def never_reconciled_label(cutoff: date, as_of: date) -> str:
    """Label of an account with no reconciled day: "more than N months."."""
    return f"{NEVER_RECONCILED_PREFIX}{month_boundaries(cutoff, as_of)}{NEVER_RECONCILED_SUFFIX}"


def lag_label(lag_days: Column | str, never_label: str) -> Column:
    """Text form of a lag: NULL reads as the never-reconciled label, -1 as '0'."""
    lag = _col(lag_days)
    return (
        F.when(lag.isNull(), F.lit(never_label))
        .when(lag == F.lit(-1), F.lit("0"))
        .otherwise(lag.cast("string"))
    )


def name_excluded(name: Column | str, token: str) -> Column:
    """True for a NULL name or one containing ``token`` in any case."""
    name = _col(name)
    return name.isNull() | F.lower(name).contains(token.lower())


def run_key(run_at: datetime, label: str) -> str:
    """Run-log key: the run time to the second, ' - ', then the job label."""
    return f"{run_at:%Y-%m-%d %H:%M:%S} - {label}"
