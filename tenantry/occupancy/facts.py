"""Shared filters on the monthly occupancy fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tenantry.functions.months import month_start, shift_month
from tenantry.operators.joins import filter_not_null
from tenantry.sources.schemas import CALENDAR_MONTH

# Values of the fact table's bom_or_eom column.
BEGINNING_OF_MONTH = "bom"
END_OF_MONTH = "eom"


def filter_opening_rows(occupancy: DataFrame) -> DataFrame:
    """Return beginning-of-month rows with their dates unchanged."""
    return occupancy.filter(col("bom_or_eom") == BEGINNING_OF_MONTH)


def get_monthly_openings(occupancy: DataFrame, *required_cols: str) -> DataFrame:
    """Return beginning-of-month rows with non-null ``month`` and ``required_cols``, truncating dates to the month."""
    return filter_not_null(
        filter_opening_rows(occupancy), "month", *required_cols
    ).withColumn("month", month_start(_date_filter_column(occupancy)))


def filter_since_month(occupancy: DataFrame, month: date) -> DataFrame:
    """Return rows in or after the given calendar month, using a plain range filter to allow predicate pushdown."""
    return occupancy.filter(_date_filter_column(occupancy) >= shift_month(month, 0))


def filter_to_month(occupancy: DataFrame, month: date) -> DataFrame:
    """Return rows in the given calendar month."""
    return filter_since_month(occupancy, month).filter(
        _date_filter_column(occupancy) < shift_month(month, 1)
    )


def _date_filter_column(occupancy: DataFrame) -> Column:
    """Return a date in each row's month, using the partition column if present to allow partition pruning."""
    return col(CALENDAR_MONTH if CALENDAR_MONTH in occupancy.columns else "month")
