"""Declared schemas of the source tables and of the published outputs.

Sources are always read with these schemas, never inferred, so a drifting
extract fails fast instead of silently changing types. Money is
``DECIMAL(18,2)``; sums of money are ``DECIMAL(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("account_id", T.LongType()),
    ("account_no", T.StringType()),
    ("account_name", T.StringType()),
)

LEDGER = _schema(
    ("entry_id", T.LongType()),
    ("account_id", T.LongType()),
    ("posted_at", T.TimestampNTZType()),
    ("direction", T.IntegerType()),
    ("amount", MONEY),
    ("memo", T.StringType()),
    ("entered_at", T.TimestampNTZType()),
)

LEDGER_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("entry_id", T.LongType()),
    ("cancelled", T.BooleanType()),
    ("account_id", T.LongType()),
    ("posted_at", T.TimestampNTZType()),
    ("direction", T.IntegerType()),
    ("amount", MONEY),
    ("changed_at", T.TimestampNTZType()),
)

STATEMENT_LINES = _schema(
    ("line_id", T.LongType()),
    ("account_id", T.LongType()),
    ("posted_at", T.TimestampNTZType()),
    ("description", T.StringType()),
    ("amount", MONEY),
    ("fetched_at", T.TimestampNTZType()),
)

MANUAL_BALANCES = _schema(
    ("balance_id", T.LongType()),
    ("account_id", T.LongType()),
    ("posted_at", T.TimestampNTZType()),
    ("balance", MONEY),
    ("entered_by", T.StringType()),
    ("entered_at", T.TimestampNTZType()),
)

MONTHLY_BALANCES = _schema(
    ("account_id", T.LongType()),
    ("period", T.DateType()),
    ("balance", MONEY),
)

KPI = _schema(
    ("as_of", T.DateType()),
    ("overdue_accounts", T.LongType()),
    ("total_accounts", T.LongType()),
    ("overdue_ratio", T.DoubleType()),
    ("run_at", T.TimestampNTZType()),
)

RUN_LOG = _schema(
    ("run_key", T.StringType()),
    ("job_name", T.StringType()),
    ("run_date", T.DateType()),
    ("run_at", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("owner", T.StringType()),
    ("log_url", T.StringType()),
    ("error_message", T.StringType()),
)

REPORT = _schema(
    ("account_no", T.StringType()),
    ("account_name", T.StringType()),
    ("last_reconciled_day", T.DateType()),
    ("lag_days", T.IntegerType()),
    ("lag_label", T.StringType()),
    ("is_overdue", T.BooleanType()),
)

# Source tables by name, with the column whose repeats are identical copies.
SOURCES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "ledger": LEDGER,
    "ledger_changes": LEDGER_CHANGES,
    "statement_lines": STATEMENT_LINES,
    "manual_balances": MANUAL_BALANCES,
    "monthly_balances": MONTHLY_BALANCES,
    "kpi_history": KPI,
    "run_log": RUN_LOG,
}

ENTRY_KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("account_id",),
    "ledger": ("entry_id",),
    "ledger_changes": ("change_id",),
    "statement_lines": ("line_id",),
    "manual_balances": ("balance_id",),
    "monthly_balances": ("account_id", "period"),
}
