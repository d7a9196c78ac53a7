"""Command line: run the daily indicator job over a folder of source extracts.

    python -m daybook --sources DIR --kpi-history PATH --run-log PATH \\
        [--as-of YYYY-MM-DD] [--run-at "YYYY-MM-DD HH:MM:SS"] [--mode latest|as_of] [--landed]

``--as-of`` defaults to today and ``--run-at`` to now; both are read once,
so a run that crosses midnight still describes one day. Any failure is
logged to the run log and the command exits non-zero.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from daybook.params import PERIOD_END
from daybook.plans.daily_run import PublishTargets, read_sources_from, run_daily
from daybook.sources.tables import ReconSources
from daybook.sources.workspace import new_workspace


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__.splitlines()[0])
    parser.add_argument("--sources", required=True, help="folder holding <relation>.parquet extracts")
    parser.add_argument("--kpi-history", required=True, help="indicator history table to append to")
    parser.add_argument("--run-log", required=True, help="run log table to append to")
    parser.add_argument("--as-of", type=date.fromisoformat, help="reference day (default: today)")
    parser.add_argument("--run-at", type=datetime.fromisoformat, help="run time (default: now)")
    parser.add_argument("--mode", choices=["latest", "as_of"], default="latest")
    parser.add_argument(
        "--landed",
        action="store_true",
        help="the sources are landed tables (<relation>/ folders, one row per entry)",
    )
    args = parser.parse_args(argv)

    run_at = args.run_at or datetime.now().replace(microsecond=0)
    as_of = args.as_of or run_at.date()
    params = replace(PERIOD_END, as_of=as_of, run_at=run_at, balance_mode=args.mode)

    spark = SparkSession.builder.appName("daybook-daily-indicator").getOrCreate()
    targets = PublishTargets(
        kpi_history=args.kpi_history,
        run_log=args.run_log,
        staging=new_workspace(spark, "daily-run"),
    )
    if args.landed:
        def read() -> ReconSources:
            return ReconSources.read_landed(spark, args.sources)

    else:
        read = read_sources_from(spark, args.sources)
    row = run_daily(spark, read, params, targets).first()
    print(f"{row.as_of}: {row.overdue_accounts} of {row.total_accounts} accounts overdue ({row.overdue_ratio:.2%})")


if __name__ == "__main__":
    main()
