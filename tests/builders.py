"""Small hand-made inputs for the reconciliation, written compactly.

All rows are made up for the tests. A ledger entry is ``(account_id, day,
kind, amount)`` with kind ``cr`` (direction 1), ``db`` (-1), ``zero``
(direction 0) or ``null`` (NULL direction); a bank row is ``(account_id, day,
kind, amount)`` with kind ``avail``, ``fee``, ``other`` or ``manual``.
"""

from __future__ import annotations

from datetime import date, datetime, time
from decimal import Decimal

from daybook import schemas
from daybook.sources.tables import ReconSources

DIRECTIONS = {"cr": 1, "db": -1, "zero": 0, "null": None}
DESCRIPTIONS = {"avail": "Saldo disponível", "fee": "Tarifas Pendentes", "other": "Pix recebido"}


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def at(day: date | None, hour: int = 0) -> datetime | None:
    return None if day is None else datetime.combine(day, time(hour))


def sources(spark, accounts, ledger=(), bank=(), raw_lines=()) -> ReconSources:
    """``accounts`` are ``(id, number, name)``; ``raw_lines`` are extra statement
    rows ``(account_id, day, description, amount)`` with any description."""
    ledger_rows = [
        (1000 + i, acc, at(day, 9), DIRECTIONS[kind], money(amount), None, at(day, 10) or datetime(2026, 1, 1))
        for i, (acc, day, kind, amount) in enumerate(ledger)
    ]
    line_rows, manual_rows = [], []
    for i, (acc, day, kind, amount) in enumerate(bank):
        if kind == "manual":
            manual_rows.append((5000 + i, acc, at(day), money(amount), "staff", at(day, 12)))
        else:
            line_rows.append((7000 + i, acc, at(day), DESCRIPTIONS[kind], money(amount), at(day, 23)))
    for i, (acc, day, description, amount) in enumerate(raw_lines):
        line_rows.append((8000 + i, acc, at(day), description, money(amount), at(day, 23)))
    return ReconSources(
        accounts=spark.createDataFrame(list(accounts), schemas.ACCOUNTS),
        ledger=spark.createDataFrame(ledger_rows, schemas.LEDGER),
        statement_lines=spark.createDataFrame(line_rows, schemas.STATEMENT_LINES),
        manual_balances=spark.createDataFrame(manual_rows, schemas.MANUAL_BALANCES),
    )


def feb(day: int) -> date:
    return date(2026, 2, day)
