"""Composed jobs: the reconciliation plan, the daily run and per-query entry points."""
