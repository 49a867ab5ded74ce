"""Operators for monthly time series.

Inputs must have at most one row per key and date. Window partitions therefore stay small: their
size is bounded by the number of dates, regardless of how many fact rows a key had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    dayofmonth,
    lag,
    last_day,
    lead,
    lit,
    when,
)

from tenantry.functions.months import month_index, month_start
from tenantry.sources.storage import materialize_with_metrics


def value_at_month_offset(
    value_col: Column | str, keys: Sequence[str], offset: int
) -> Column:
    """Return the key's ``value_col`` exactly ``offset`` months later (earlier if negative), or null if missing."""
    window = Window.partitionBy(*keys).orderBy(month_index("month"))
    return F.max(value_col).over(window.rangeBetween(offset, offset))


def same_day_next_month(value_col: str, keys: Sequence[str]) -> Column:
    """Return the key's ``value_col`` one month later. Dates may fall on any day of the month.

    If the next month is too short, the date is clamped to its last day: for example, 29 to 31
    January all map to 28 February.
    """
    window = _date_window(keys)
    month_end_value = when(col("month") == last_day("month"), col(value_col))
    return coalesce(
        F.max(value_col).over(window.rangeBetween(100, 100)),
        F.max(month_end_value).over(window.rangeBetween(97, 99)),
    )


def is_first_in_month(keys: Sequence[str]) -> Column:
    """Return whether the row is its key's first in the calendar month. Dates may fall on any day of the month."""
    return ~month_start(lag("month").over(_date_window(keys))).eqNullSafe(
        month_start("month")
    )


def _date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date, encoded so that one month spans 100 units."""
    return Window.partitionBy(*keys).orderBy(
        month_index("month") * 100 + dayofmonth("month")
    )


def next_month_value(value_col: Column | str, keys: Sequence[str]) -> Column:
    """Return the key's ``value_col`` for the next calendar month, or null if missing."""
    return _adjacent_month_value(value_col, keys, 1)


def previous_month_value(value_col: Column | str, keys: Sequence[str]) -> Column:
    """Return the key's ``value_col`` for the previous calendar month, or null if missing."""
    return _adjacent_month_value(value_col, keys, -1)


def _adjacent_month_value(
    value_col: Column | str, keys: Sequence[str], offset: int
) -> Column:
    window = Window.partitionBy(*keys).orderBy("month")
    return when(
        lead("month", offset).over(window) == add_months("month", offset),
        lead(value_col, offset).over(window),
    )


def with_run_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` ID shared by a key's rows in consecutive calendar months (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    return df.withColumn("run", month_index("month") - row_number)


def with_month_bounds(
    df: DataFrame, earliest: str = "month", latest: str = "month"
) -> DataFrame:
    """Add the global ``earliest_month`` and ``latest_month`` of an aggregated DataFrame to every row.

    Eagerly materializes ``df`` and collects the bounds in the same pass. Computing them in a
    subquery would scan the underlying facts a second time.
    """
    materialized, bounds = materialize_with_metrics(
        df, earliest_month=F.min(earliest), latest_month=F.max(latest)
    )
    return materialized.withColumns(
        {name: lit(month).cast("date") for name, month in bounds.items()}
    )
