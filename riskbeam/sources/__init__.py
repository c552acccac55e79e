"""Readers with declared schemas, input checks, and table sinks."""

from riskbeam.sources.sinks import append_table, overwrite_csv, overwrite_table, preview
from riskbeam.sources.tables import (
    SCHEMAS,
    InputCheck,
    check_input,
    read_csv_table,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "InputCheck",
    "append_table",
    "overwrite_csv",
    "preview",
    "check_input",
    "overwrite_table",
    "read_csv_table",
    "read_table",
    "table_path",
]
