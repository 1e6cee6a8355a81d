"""Run dates and calendar arithmetic.

A job is started with one argument, the run date as ``yyyyMMdd``. It sets the
effective date of every version opened by the run and, one day earlier, the
expiry date of every version it closes.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN_ARG = re.compile(r"[0-9]{8}")


class InvalidRunDate(ValueError):
    """The run argument is not an existing ``yyyyMMdd`` date."""


def parse_run_date(arg) -> dt.date:
    """Parse a ``yyyyMMdd`` run argument strictly (no rolling of 20180231 into March)."""
    if isinstance(arg, dt.datetime):
        return arg.date()
    if isinstance(arg, dt.date):
        return arg
    text = "" if arg is None else str(arg)
    if not _RUN_ARG.fullmatch(text):
        raise InvalidRunDate(f"run date must be eight digits yyyyMMdd, got {arg!r}")
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as exc:
        raise InvalidRunDate(f"run date {arg!r} is not an existing date") from exc


def format_run_date(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def previous_day(day: dt.date) -> dt.date:
    """The expiry date given to versions closed by a run on ``day``."""
    return day - dt.timedelta(days=1)


def run_date_or_null(col: Column | str) -> Column:
    """DATE of a ``yyyyMMdd`` text column after trimming; NULL unless it is eight digits
    forming an existing date."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def iso_date_or_null(col: Column | str) -> Column:
    """DATE of a ``yyyy-MM-dd`` text column; NULL for empty text or anything that is
    not an existing date in exactly that form."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def month_start(col: Column | str) -> Column:
    """First day of the month of a timestamp or date, as DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def snap_date_of_file(col: Column | str) -> Column:
    """The ``yyyyMMdd`` embedded in a file name such as ``user_20180731-0000.csv``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"([0-9]{8})", 1)
