"""Sources and sinks: declared-schema reads, landing, history tables, JDBC."""

from daybook.sources.tables import (
    ReconSources,
    account_numbers,
    distinct_rows,
    read_source,
    source_path,
)
from daybook.sources.workspace import new_workspace, shared_root

__all__ = [
    "ReconSources",
    "account_numbers",
    "distinct_rows",
    "new_workspace",
    "read_source",
    "shared_root",
    "source_path",
]
