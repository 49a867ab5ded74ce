"""Compare the growth tables of two runs to detect restated history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from tenantry.functions.months import series_month
from tenantry.growth.model import COLUMNS

_KEYS = ["report_month", "region", "row_kind"]
_MEASURES = [name for name in COLUMNS if name not in (*_KEYS, "series_month")]

# Differences within this fraction of the larger value are treated as rounding error.
TOLERANCE = 1e-9


def diff_growth_tables(
    old_df: DataFrame, new_df: DataFrame, old_run_at: datetime
) -> DataFrame:
    """Return one row per measure that differs between two growth tables. Both must have ``row_kind``.

    A value is ``added`` or ``removed`` if it is null or its row is missing on one side. Otherwise it is
    ``restated`` if its month had ended by the time of the old run, and ``updated`` if not.
    """

    def unpivot_measures(df: DataFrame, value_column: str) -> DataFrame:
        measures = [col(name).cast("double").alias(name) for name in _MEASURES]
        return df.unpivot(_KEYS, measures, "column_name", value_column)

    old_value = col("old_value")
    new_value = col("new_value")
    combined_df = unpivot_measures(old_df, "old_value").unionByName(
        unpivot_measures(new_df, "new_value"), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*_KEYS, "column_name").agg(
        F.max(old_value).alias("old_value"), F.max(new_value).alias("new_value")
    )
    exceeds_tolerance = F.abs(new_value - old_value) > TOLERANCE * greatest(
        F.abs(old_value), F.abs(new_value)
    )
    change_type = (
        when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .when(series_month("report_month", old_run_at) > 0, "restated")
        .otherwise("updated")
    )
    return paired_df.filter(
        (old_value.isNull() != new_value.isNull()) | exceeds_tolerance
    ).withColumn("change", change_type)
