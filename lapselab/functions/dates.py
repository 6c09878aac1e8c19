"""Calendar rules for run months, policy years and renewal dates."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_YYYYMM = re.compile(r"^(\d{4})(\d{2})$")


def period_to_date(period: str | dt.date | None = None, today: dt.date | None = None) -> dt.date:
    """Resolve a run month once per job.

    Accepts ``'YYYYMM'``, ``'YYYY-MM-DD'`` or a date and returns the first of that
    month.  ``None``, ``'None'`` and ``''`` mean the current month.  Anything else
    raises ``ValueError``.
    """
    if isinstance(period, dt.datetime):
        period = period.date()
    if isinstance(period, dt.date):
        return period.replace(day=1)
    text = "" if period is None else str(period).strip()
    if text in ("", "None"):
        today = today or dt.date.today()
        return today.replace(day=1)
    m = _YYYYMM.match(text)
    if m:
        year, month = int(m.group(1)), int(m.group(2))
        if not 1 <= month <= 12:
            raise ValueError(f"run month {period!r} has no month {month}")
        return dt.date(year, month, 1)
    try:
        return dt.date.fromisoformat(text).replace(day=1)
    except ValueError:
        raise ValueError(f"run month {period!r} is neither YYYYMM nor a date") from None


def months_crossed(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``; days are ignored."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def policy_year(anchor: Column, period: Column, term_months: int = 12) -> Column:
    """Completed policy years at ``period``, counted from ``anchor``."""
    return F.floor(months_crossed(anchor, period) / F.lit(term_months)).cast("int")


def renewal_date(anchor: Column, year: Column, term_months: int = 12) -> Column:
    """Anniversary closing policy year ``year``; 29 February becomes 28 February."""
    return F.add_months(anchor, (year + 1) * term_months)


def check_date(renewal: Column, offset_months: int = 1) -> Column:
    """Month in which survival of a renewal is checked, day clamped to month end."""
    return F.add_months(renewal, offset_months)


def first_of_month(c: Column) -> Column:
    return F.trunc(c, "month")


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A zone-free timestamp literal, independent of the session and process time zones."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
