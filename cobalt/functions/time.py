"""Calendar helpers. Every calendar field is computed in UTC (see ``cobalt.session.use_utc``)."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(text: str) -> Column:
    """A timestamp literal for ``'yyyy-MM-dd[ HH:mm:ss]'`` read as UTC, whatever the session zone."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.lit(moment)


def utc_day_text(ts: Column) -> Column:
    """The UTC calendar day of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def utc_month_text(ts: Column) -> Column:
    """The UTC year and month of a timestamp as ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def epoch_day_text(epoch_seconds: Column) -> Column:
    """The UTC calendar day of an epoch second as ``yyyy-MM-dd``."""
    return F.date_format(F.timestamp_seconds(epoch_seconds), "yyyy-MM-dd")


def epoch_month_text(epoch_seconds: Column) -> Column:
    """The UTC year and month of an epoch second as ``yyyy-MM``."""
    return F.date_format(F.timestamp_seconds(epoch_seconds), "yyyy-MM")


def epoch_range(first_day: str, last_day: str) -> tuple[int, int]:
    """Epoch-second bounds ``[lo, hi)`` covering the UTC days ``first_day`` to ``last_day`` inclusive.

    Comparing the raw epoch column with constant bounds lets the filter reach the file scan, which a
    comparison on formatted date text would not.
    """
    lo = datetime.combine(date.fromisoformat(first_day), datetime.min.time(), timezone.utc)
    hi = datetime.combine(date.fromisoformat(last_day) + timedelta(days=1), datetime.min.time(), timezone.utc)
    return int(lo.timestamp()), int(hi.timestamp())
