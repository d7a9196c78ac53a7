"""Run parameters of the reconciliation.

Every operator takes its constants from a :class:`ReconParams` instead of
reading a clock or hard-coding a date, so one run sees one reference date and
one run time from the first scan to the last write.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from decimal import Decimal

# Status labels of a compared account-day: within the status threshold, and above it.
STATUS_RECONCILED = "Corretamente conciliada com o banco"
STATUS_PENDING = "Conciliações pendentes"

# Label of an account that never reconciled: "more than N months."
NEVER_RECONCILED_PREFIX = "mais que "
NEVER_RECONCILED_SUFFIX = " meses."

# Run-log statuses: the script succeeded, the script failed.
RUN_SUCCEEDED = "Script bem sucedido"
RUN_FAILED = "Script mal sucedido"

BALANCE_MODES = ("latest", "as_of")


@dataclass(frozen=True)
class ReconParams:
    """Constants of one reconciliation run.

    ``as_of`` is the reference day and ``run_at`` the run's timestamp; both are
    bound once per run. ``balance_mode`` picks how the ERP side is compared:
    ``"latest"`` repeats each account's final balance on every day, ``"as_of"``
    uses the balance as it stood at the end of each day.
    """

    as_of: date
    run_at: datetime
    cutoff: date = date(2025, 12, 1)
    activity_since: date = date(2024, 1, 1)
    available_label: str = "Saldo disponível"
    fee_label: str = "Tarifas Pendentes"
    # Parts of a description, in any case, that mark a line as a balance or a pending fee.
    balance_marks: tuple[str, ...] = ("saldo dispon", "tarifas pendentes")
    fee_account_ids: tuple[int, ...] = (178,)
    credit_code: int = 1
    tolerance_low: Decimal = Decimal("0.00")
    tolerance_high: Decimal = Decimal("2.00")
    status_threshold: Decimal = Decimal("1.00")
    excluded_name_token: str = "apl"
    grace_days: int = 1
    recording_days: int = 1
    balance_mode: str = "latest"

    def __post_init__(self) -> None:
        if self.balance_mode not in BALANCE_MODES:
            raise ValueError(f"balance_mode must be one of {BALANCE_MODES}, got {self.balance_mode!r}")
        if self.tolerance_low > self.tolerance_high:
            raise ValueError("tolerance_low must not exceed tolerance_high")
        if not self.fee_account_ids:
            raise ValueError("fee_account_ids must name at least one account")

    def with_mode(self, balance_mode: str) -> ReconParams:
        return replace(self, balance_mode=balance_mode)

    def with_as_of(self, as_of: date, run_at: datetime | None = None) -> ReconParams:
        return replace(self, as_of=as_of, run_at=run_at or self.run_at)


# The reporting period that the bundled extracts close on: 31 January 2026,
# published at 23:00 that day.
PERIOD_END = ReconParams(as_of=date(2026, 1, 31), run_at=datetime(2026, 1, 31, 23, 0, 0))


@dataclass(frozen=True)
class JobIdentity:
    """How the daily job names itself in the shared run log."""

    label: str = "daily_recon_indicator"
    script: str = "daily_recon_indicator.py"
    owner: str = "tesouraria.dados@example.org"


DAILY_JOB = JobIdentity()
