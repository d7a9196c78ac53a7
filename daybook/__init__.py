"""daybook: ledger-to-bank reconciliation on Spark DataFrames.

From the ERP's ledger and account list and the bank's statement feed, it
rebuilds account balances, adjusts for pending fees, compares both sides day
by day within a tolerance, reports how far each account has fallen behind,
and publishes a daily overdue-account indicator with a log of every run.
"""

from daybook.params import PERIOD_END, ReconParams

__all__ = ["PERIOD_END", "ReconParams"]
