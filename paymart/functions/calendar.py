"""Calendar helpers: business days and run dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_date(ts: Column) -> Column:
    """Calendar day of a zone-less timestamp, with no zone shift."""
    return ts.cast("date")


def previous_day(run_date: Column) -> Column:
    """The business day a run publishes: the run date minus one day, as a date."""
    return F.date_sub(F.to_date(run_date), 1)


def previous_day_of(run_date: str | _dt.date) -> _dt.date:
    """Plain-Python form of :func:`previous_day` for job parameters."""
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return run_date - _dt.timedelta(days=1)


def as_date(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value
