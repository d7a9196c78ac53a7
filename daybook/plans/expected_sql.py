"""Reference SQL of the queries, for checking the Spark plans against another engine.

Each ``sql/<query>.sql`` holds the final SELECT of one query for the period in
:data:`daybook.params.PERIOD_END`; ``sql/_base.sql`` holds the relations they
share, written in the plain relational form (running sums by window, the
calendar cross joined with every account, full outer joins). The statements
read the source relations as tables or views named ``accounts``, ``ledger``,
``statement_lines``, ``manual_balances``, ``monthly_balances``,
``kpi_history`` and ``run_log``, in SQL that DuckDB runs.

The period's dates appear as ``{AS_OF}``, ``{CUTOFF}`` and ``{RUN_AT}``; a
query file may set its own with a header line such as ``-- as_of: 2026-01-30``.
A file headed ``-- each_day: <query>`` reads a relation ``each_day``: the
rows of ``<query>`` run as of every day from the cutoff through the reference
date, each over the source rows recorded by the end of that day.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from importlib import resources

from daybook.params import PERIOD_END

_SQL = resources.files("daybook.plans") / "sql"
_SETTING = re.compile(r"^-- (as_of|run_at|cutoff): (.+)$", re.MULTILINE)
_EACH_DAY = re.compile(r"^-- each_day: (\w+)$", re.MULTILINE)

# How a run at the end of a day sees each source: rows recorded before the next day.
_KNOWN_BY = {
    "ledger": "entered_at",
    "statement_lines": "fetched_at",
    "manual_balances": "entered_at",
}


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in _SQL.iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def statement(name: str, as_of: date | None = None, cutoff: date | None = None) -> str:
    """The full statement of query ``name``: shared relations, then its SELECT.

    ``as_of`` and ``cutoff`` replace the period's dates (the run time becomes
    23:00 on ``as_of``); a date set in the query file's header still wins.
    """
    body = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    day = as_of or PERIOD_END.as_of
    settings = {
        "as_of": day.isoformat(),
        "cutoff": (cutoff or PERIOD_END.cutoff).isoformat(),
        "run_at": f"{PERIOD_END.run_at:%Y-%m-%d %H:%M:%S}" if as_of is None else f"{day.isoformat()} 23:00:00",
    }
    settings.update(dict(_SETTING.findall(body)))
    each_day = _EACH_DAY.search(body)
    if each_day:
        days = _days(settings["cutoff"], settings["as_of"])
        parts = [
            f"SELECT * FROM ({_as_known_at(each_day.group(1), day, settings['cutoff'])}) AS day_{i}"
            for i, day in enumerate(days)
        ]
        return "WITH each_day AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n" + body
    if not body.lstrip().upper().startswith("WITH"):
        body = (_SQL / "_base.sql").read_text(encoding="utf-8") + "\n" + body
    for key, value in settings.items():
        body = body.replace("{" + key.upper() + "}", value)
    return body


def statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}


def _days(first: str, last: str) -> list[date]:
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def _as_known_at(name: str, day: date, cutoff: str) -> str:
    """Query ``name`` as of ``day``, over the source rows recorded before the next day."""
    text = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    text = (_SQL / "_base.sql").read_text(encoding="utf-8") + "\n" + text
    settings = {
        "AS_OF": day.isoformat(),
        "CUTOFF": cutoff,
        "RUN_AT": f"{day.isoformat()} 23:00:00",
    }
    for key, value in settings.items():
        text = text.replace("{" + key + "}", value)
    limit = (day + timedelta(days=1)).isoformat()
    known = []
    for table, column in _KNOWN_BY.items():
        text = re.sub(rf"\bFROM {table}\b", f"FROM {table}_known", text)
        known.append(f"{table}_known AS (SELECT * FROM {table} WHERE {column} < TIMESTAMP '{limit} 00:00:00')")
    head, rest = text.split("WITH\n", 1)
    return head + "WITH\n" + ",\n".join(known) + ",\n" + rest
