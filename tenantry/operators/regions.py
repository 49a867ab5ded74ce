"""Location filters and joins that add a region to fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenantry.settings import EXCLUDED_REGIONS


def filter_reported_locations(
    locations: DataFrame, excluded_regions: Sequence[str] = EXCLUDED_REGIONS
) -> DataFrame:
    """Keep locations covered by executive reports: those with a non-null region not in ``excluded_regions``."""
    return locations.filter(
        col("region").isNotNull() & ~col("region").isin(*excluded_regions)
    )


def filter_wholly_owned(locations: DataFrame) -> DataFrame:
    """Keep locations that are not joint ventures. Rows with a null flag are excluded."""
    return locations.filter(~col("is_joint_venture"))


def join_locations(fact_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner-join fact rows to ``locations`` to add ``region``, which may be null."""
    return fact_df.join(locations.select("location_uuid", "region"), "location_uuid")


def join_regions(fact_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner-join fact rows to ``locations`` to add ``region``, excluding locations where it is null."""
    return join_locations(fact_df, locations.filter(col("region").isNotNull()))
