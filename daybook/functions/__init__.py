"""Column expressions shared by the operators; all are built-in Spark functions."""

from daybook.functions.columns import (
    as_money_sum,
    day_of,
    label_equals,
    lag_label,
    month_boundaries,
    name_excluded,
    never_reconciled_label,
    ntz,
    run_key,
    signed_amount,
    strip_hyphens,
    trim_right,
    within,
)

__all__ = [
    "as_money_sum",
    "day_of",
    "label_equals",
    "lag_label",
    "month_boundaries",
    "name_excluded",
    "never_reconciled_label",
    "ntz",
    "run_key",
    "signed_amount",
    "strip_hyphens",
    "trim_right",
    "within",
]
