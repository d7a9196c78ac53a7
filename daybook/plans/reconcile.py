"""The reconciliation as one plan: sources in, report and indicator out.

:class:`Reconciliation` wires the operators for one set of sources and
parameters. Two intermediates feed several branches of the matching: the
per-number ERP balances (one row per account number; the calendar start is
a scalar over them) and the reporting window's bank rows. Catalyst pushes
different filters into each branch, so it cannot share them by exchange
reuse; left lazy, each branch would rescan and re-aggregate the ledger and
the statement feed. They are therefore staged once as tables in the
cluster's shared folder (``stage=True``, the default) and every branch reads
the staged copy (under ``workspace`` when given). Everything else stays lazy
until an action.

A reconciliation can also start from parts that are maintained elsewhere,
such as streaming state: closing balances per id, bank rows, and last
statement days per number (:meth:`Reconciliation.from_parts`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators import bank as bank_ops
from daybook.operators import ledger as ledger_ops
from daybook.operators import diagnostics, matching, report
from daybook.params import ReconParams
from daybook.sources.tables import ReconSources
from daybook.sources.workspace import stage


@dataclass(frozen=True)
class Reconciliation:
    sources: ReconSources
    params: ReconParams
    stage: bool = True
    closing_part: DataFrame | None = None
    bank_part: DataFrame | None = None
    statement_days_part: DataFrame | None = None
    workspace: str | None = None

    @classmethod
    def from_parts(
        cls,
        accounts: DataFrame,
        closing_balances: DataFrame,
        bank_balances: DataFrame,
        last_statement_days: DataFrame,
        params: ReconParams,
        stage: bool = True,
    ) -> Reconciliation:
        """A latest-mode reconciliation over maintained parts instead of raw sources."""
        if params.balance_mode != "latest":
            raise ValueError("parts carry final balances only; use balance_mode='latest'")
        sources = ReconSources(accounts, None, None, None)
        return cls(sources, params, stage, closing_balances, bank_balances, last_statement_days)

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, name, self.workspace) if self.stage else df

    # Bank side -----------------------------------------------------------
    @cached_property
    def available_balances(self) -> DataFrame:
        s, p = self.sources, self.params
        return bank_ops.available_balances(s.statement_lines, s.accounts, p.available_label, s.landed)

    @cached_property
    def pending_fees(self) -> DataFrame:
        s, p = self.sources, self.params
        return bank_ops.pending_fees(s.statement_lines, s.accounts, p.fee_label, p.cutoff, s.landed)

    @cached_property
    def manual_bank_balances(self) -> DataFrame:
        s, p = self.sources, self.params
        return bank_ops.manual_bank_balances(s.manual_balances, s.accounts, p.cutoff, s.landed)

    @cached_property
    def fee_adjusted_balances(self) -> DataFrame:
        return bank_ops.fee_adjusted_balances(
            self.available_balances, self.pending_fees, self.params.fee_account_ids
        )

    @cached_property
    def bank_balances(self) -> DataFrame:
        if self.bank_part is not None:
            return self.bank_part
        s, p = self.sources, self.params
        return bank_ops.bank_balances(
            s.statement_lines,
            s.manual_balances,
            s.accounts,
            p.available_label,
            p.fee_label,
            p.fee_account_ids,
            p.cutoff,
            s.landed,
        )

    @cached_property
    def window_bank_balances(self) -> DataFrame:
        """Bank rows of the reporting window ``[cutoff, as_of]``."""
        p = self.params
        rows = self.bank_balances.where(F.col("day").between(F.lit(p.cutoff), F.lit(p.as_of)))
        return self._shared(rows, "window_bank_balances")

    # ERP side ------------------------------------------------------------
    @cached_property
    def daily_movements(self) -> DataFrame:
        s = self.sources
        return ledger_ops.daily_movements(s.ledger, self.params.credit_code, s.landed)

    @cached_property
    def running_balances(self) -> DataFrame:
        return ledger_ops.running_balances(self.daily_movements)

    @cached_property
    def closing_balances(self) -> DataFrame:
        if self.closing_part is not None:
            return self.closing_part
        s, p = self.sources, self.params
        return ledger_ops.closing_balances(s.ledger, s.accounts, p.credit_code, s.landed)

    @cached_property
    def account_balances(self) -> DataFrame:
        balances = ledger_ops.account_balances(self.closing_balances, self.sources.accounts)
        return self._shared(balances, "account_balances")

    @cached_property
    def erp_daily_latest(self) -> DataFrame:
        p = self.params
        return ledger_ops.erp_daily_latest(self.account_balances, p.cutoff, p.as_of)

    @cached_property
    def erp_daily_as_of(self) -> DataFrame:
        s, p = self.sources, self.params
        return ledger_ops.erp_daily_as_of(
            s.ledger, s.accounts, p.cutoff, p.as_of, p.credit_code, s.landed
        )

    # Matching ------------------------------------------------------------
    def _matched(self, window_bank: DataFrame) -> DataFrame:
        p = self.params
        if p.balance_mode == "latest":
            return matching.reconciled_days_latest(
                self.account_balances,
                window_bank,
                p.cutoff,
                p.as_of,
                p.tolerance_low,
                p.tolerance_high,
                p.status_threshold,
            )
        return matching.reconciled_days(
            self.erp_daily_as_of,
            window_bank,
            p.cutoff,
            p.as_of,
            p.tolerance_low,
            p.tolerance_high,
            p.status_threshold,
        )

    @cached_property
    def reconciled_days(self) -> DataFrame:
        return self._matched(self.window_bank_balances)

    @cached_property
    def fee_dependent_days(self) -> DataFrame:
        """Reconciled (number, day) pairs that would not reconcile without the pending-fee rule."""
        p = self.params
        unadjusted = self.available_balances.select("day", "account_id", "account_no", "balance").unionByName(
            self.manual_bank_balances.select("day", "account_id", "account_no", "balance")
        )
        window = self._shared(matching.reporting_window(unadjusted, p.cutoff, p.as_of), "window_unadjusted_bank")
        return diagnostics.days_only_in(self.reconciled_days, self._matched(window))

    # Report --------------------------------------------------------------
    @cached_property
    def last_statement_days(self) -> DataFrame:
        if self.statement_days_part is not None:
            return self.statement_days_part
        s = self.sources
        return report.last_statement_days(s.statement_lines, s.accounts)

    @cached_property
    def last_reconciled_days(self) -> DataFrame:
        return report.last_reconciled_days(self.reconciled_days)

    @cached_property
    def attach_last_reconciled(self) -> DataFrame:
        return report.attach_last_reconciled(self.last_statement_days, self.last_reconciled_days)

    @cached_property
    def account_lag_report(self) -> DataFrame:
        p = self.params
        return report.account_lag_report(
            self.attach_last_reconciled,
            self.sources.accounts,
            p.cutoff,
            p.as_of,
            p.grace_days,
            p.excluded_name_token,
        )

    @cached_property
    def overdue_kpi(self) -> DataFrame:
        p = self.params
        return report.overdue_kpi(self.account_lag_report, p.as_of, p.run_at)
