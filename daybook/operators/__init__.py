"""Relational operators of the reconciliation, as functions of DataFrames."""
