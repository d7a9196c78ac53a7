"""The overdue indicator kept current as ledger and bank rows stream in.

Three feeds (ledger, statement lines, hand-kept balances) keep the parts the
indicator needs: partial closing sums per account id, the logged balance and
fee lines, the latest line time per account id, and the logged hand-kept
balances. The indicator is computed from those parts, which are small next to
the ledger, so refreshing it never rescans the ledger. A new entry can turn a
reconciled account into a never-reconciled one, so the indicator may move
either way between refreshes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.params import ReconParams
from daybook.plans.reconcile import Reconciliation
from daybook.streaming import queries
from daybook.streaming.queries import StreamLayout, Trigger
from daybook.streaming.tables import StreamSource


@dataclass(frozen=True)
class StreamingReconciliation:
    spark: SparkSession
    ledger: StreamSource
    statement_lines: StreamSource
    manual_balances: StreamSource
    accounts: DataFrame
    layout: StreamLayout
    params: ReconParams

    def start(self, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
        spark, layout, p = self.spark, self.layout, self.params
        return [
            queries.start_ledger_feed(spark, self.ledger, layout, p.credit_code, trigger),
            queries.start_statement_feed(spark, self.statement_lines, layout, p, trigger),
            queries.start_manual_feed(spark, self.manual_balances, layout, p, trigger),
        ]

    def reconciliation(self) -> Reconciliation:
        spark, layout, p = self.spark, self.layout, self.params
        return Reconciliation.from_parts(
            self.accounts,
            queries.read_closing_balances(spark, layout, self.accounts),
            queries.read_bank_balances(spark, layout, self.accounts, p),
            queries.read_last_statement_days(spark, layout, self.accounts),
            p,
        )

    def current_kpi(self) -> DataFrame:
        """The indicator over everything the feeds have processed so far."""
        return self.reconciliation().overdue_kpi
