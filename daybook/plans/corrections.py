"""What later corrections and cancellations change in the reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.changes import closing_balances_before_and_after
from daybook.params import ReconParams
from daybook.plans.reconcile import Reconciliation
from daybook.sources.tables import ReconSources
from daybook.sources.workspace import stage


def correction_impact(sources: ReconSources, changes: DataFrame, params: ReconParams) -> DataFrame:
    """Account numbers whose last reconciled day or overdue flag the changes altered.

    Changes reach the reconciliation only through the closing balances, and
    one pass over the ledger gives these without and with the changes. The bank
    side is the same for both and is prepared once. The two comparisons then
    run on one row per account id and the window's bank rows. They cover all
    accounts, because a changed entry of one account can move the first
    calendar day of every other.
    """
    whole = Reconciliation(sources, params)
    bank = whole.window_bank_balances
    statement_days = stage(whole.last_statement_days, "last_statement_days")
    closing = closing_balances_before_and_after(sources.ledger, changes, params.credit_code, sources.landed)
    closing = stage(closing.join(sources.accounts.select("account_id"), "account_id", "left_semi"), "closing_balances")

    def side(name: str) -> DataFrame:
        balances = closing.select(
            "account_id", F.col(f"last_day_{name}").alias("last_day"), F.col(f"balance_{name}").alias("balance")
        ).where(F.col("last_day").isNotNull())
        run = Reconciliation.from_parts(sources.accounts, balances, bank, statement_days, params)
        results = run.account_lag_report.groupBy("account_no").agg(
            F.max("last_reconciled_day").alias(f"last_reconciled_{name}"), F.max("is_overdue").alias(f"overdue_{name}")
        )
        final = run.account_balances.select("account_no", F.col("erp_balance").alias(f"balance_{name}"))
        return results.join(final, "account_no", "left")

    same = F.col("last_reconciled_before").eqNullSafe(F.col("last_reconciled_after")) & (
        F.col("overdue_before") == F.col("overdue_after")
    )
    return (
        side("before")
        .join(side("after"), "account_no")
        .where(~same)
        .select(
            "account_no",
            "balance_before",
            "balance_after",
            "last_reconciled_before",
            "last_reconciled_after",
            "overdue_before",
            "overdue_after",
        )
    )
