"""Monthly time series per account, used to build cohorts, bridges and models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tenantry.occupancy.facts import get_monthly_openings


def active_months(occupancy: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per account and month with occupied desks, including ``desks`` and any extra ``measures``.

    Grouping by account and month limits skew: a large account is spread across tasks and partially
    aggregated before the shuffle, leaving at most one row per month.
    """
    return (
        get_monthly_openings(occupancy, "account_uuid")
        .groupBy("account_uuid", "month")
        .agg(F.sum("desk_occ").alias("desks"), *measures)
        .filter(col("desks") > 0)
    )


def account_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by month, ascending."""
    return Window.partitionBy("account_uuid").orderBy("month")


def size_band(desks: Column, bands: Mapping[str, int]) -> Column:
    """Return the size band for ``desks``. ``bands`` maps labels to minimum desk counts, in ascending order."""
    return coalesce(
        *(
            when(desks >= min_desks, label)
            for label, min_desks in reversed(bands.items())
        )
    )
