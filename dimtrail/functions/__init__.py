"""Column-expression helpers: dates, null-safe comparison and text normalisation.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows through Python.
"""
from dimtrail.functions.dates import (
    InvalidRunDate,
    iso_date_or_null,
    parse_run_date,
    previous_day,
    run_date_or_null,
)

__all__ = [
    "InvalidRunDate",
    "iso_date_or_null",
    "parse_run_date",
    "previous_day",
    "run_date_or_null",
]
