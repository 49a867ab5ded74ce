"""Occupancy per location, region and company, with distinct member counts at each level.

Distinct counts under a rollup would shuffle every row once per level and count. Instead, each
member's first row in a region and in a month is flagged, and the flags are summed as additive measures.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, grouping_id, lag, lit

from tenantry.functions.measures import safe_divide, total
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators.regions import join_regions
from tenantry.settings import ALL

_LOCATION_KEYS = ["month", "region", "location_uuid"]

# Level names, indexed by the number of dimensions (location, region) that are rolled up.
_LEVELS = ["location", "region", "all"]


def occupancy_drilldown(
    occupancy: DataFrame, locations: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Roll up monthly desks, desk-weighted occupancy rate, and distinct accounts and organizations to each level."""
    account_totals = (
        join_regions(get_monthly_openings(occupancy), locations)
        .groupBy(*_LOCATION_KEYS, "account_uuid")
        .agg(F.sum("capacity").alias("desk_cap"), F.sum("desk_occ").alias("desk_occ"))
        .join(accounts, "account_uuid", "left")
    )
    org_totals = _sum_by(
        _to_distinct_count_flags(account_totals, "account_uuid", "accounts"),
        [*_LOCATION_KEYS, "organization_uuid"],
    )
    location_totals = _sum_by(
        _to_distinct_count_flags(org_totals, "organization_uuid", "orgs"),
        _LOCATION_KEYS,
    )

    level_index = bit_count(grouping_id())

    def count_distinct_at_level(prefix: str) -> Column:
        return array(*(F.sum(f"{prefix}_{level}") for level in _LEVELS))[level_index]

    measures = {
        "desk_cap": total("desk_cap"),
        "desk_occ": total("desk_occ"),
        "occ_perc": safe_divide(total("desk_occ"), total("desk_cap")),
        "accounts_count": count_distinct_at_level("accounts"),
        "orgs_count": count_distinct_at_level("orgs"),
    }
    return (
        location_totals.groupingSets(
            [_LOCATION_KEYS, _LOCATION_KEYS[:2], _LOCATION_KEYS[:1]], *_LOCATION_KEYS
        )
        .agg(
            lit(_LEVELS)[level_index].alias("level"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .fillna(ALL, ["region", "location_uuid"])
        .select("month", "level", "region", "location_uuid", *measures)
    )


def _to_distinct_count_flags(df: DataFrame, member_col: str, prefix: str) -> DataFrame:
    """Replace ``member_col``, which must be unique per location and month, with a first-occurrence flag per level."""
    previous_region = lag("region").over(
        Window.partitionBy(member_col, "month").orderBy("region")
    )
    is_first_by_level = {
        "location": lit(True),
        "region": ~previous_region.eqNullSafe(col("region")),
        "all": previous_region.isNull(),
    }
    flags = {
        f"{prefix}_{level}": (col(member_col).isNotNull() & is_first).cast("int")
        for level, is_first in is_first_by_level.items()
    }
    return df.withColumns(flags).drop(member_col)


def _sum_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )
