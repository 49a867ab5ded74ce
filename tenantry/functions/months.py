"""Calendar arithmetic. A month is represented by the ``DATE`` of its first day."""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sequence, to_date, trunc


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return an integer index that increments by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates; for example, 31 January to 1 February is one."""
    return month_index(end) - month_index(start)


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return the array of months from ``start`` to ``end`` inclusive. ``end`` must not precede ``start``."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def to_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_timestamp_ntz(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a UTC ``TIMESTAMP_NTZ`` literal, matching the ledger's ingestion timestamps."""
    return lit(to_utc(timestamp).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def series_month(month: Column | str, run_at: datetime) -> Column:
    """Return the number of calendar months from ``month`` to the UTC date of ``run_at``."""
    return months_apart(month, lit(to_utc(run_at).date()))


def shift_month(base_date: date, months: int) -> date:
    """Shift ``base_date`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def trailing_window(run_at: datetime, time_zone: str, months: int) -> tuple[date, date]:
    """Return ``[start, end)`` for the trailing ``months``, through the month of ``run_at`` in ``time_zone``."""
    local_date = to_utc(run_at).astimezone(ZoneInfo(time_zone)).date()
    return shift_month(local_date, 1 - months), shift_month(local_date, 1)
