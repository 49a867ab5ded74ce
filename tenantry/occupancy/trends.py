"""Occupancy trends by location and region."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tenantry.functions.measures import positive_part, safe_divide, total
from tenantry.functions.months import (
    month_range,
    month_start,
    months_apart,
    series_month,
)
from tenantry.occupancy.facts import (
    BEGINNING_OF_MONTH,
    END_OF_MONTH,
    get_monthly_openings,
)
from tenantry.operators.joins import filter_not_null
from tenantry.operators.regions import join_locations, join_regions
from tenantry.operators.timelines import value_at_month_offset, with_month_bounds

# Months after opening at which a new location's occupancy is reported, and the rate that counts as full.
RAMP_UP_AGES = (3, 6, 12)
FULL_OCCUPANCY_THRESHOLD = 0.8


def net_absorption(occupancy: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute desks newly occupied and released between the beginning and end of each month, per region."""
    is_bom = col("bom_or_eom") == BEGINNING_OF_MONTH
    snapshots = filter_not_null(occupancy, "month", "reservable_uuid").filter(
        col("bom_or_eom").isin(BEGINNING_OF_MONTH, END_OF_MONTH)
    )
    reservables = (
        join_regions(snapshots, locations)
        .groupBy(month_start("month").alias("month"), "region", "reservable_uuid")
        .agg(
            total("desk_occ", is_bom).alias("bom_desks"),
            total("desk_occ", ~is_bom).alias("eom_desks"),
            bool_or(is_bom).alias("has_beginning"),
            bool_or(~is_bom).alias("has_end"),
        )
    )
    desk_change = col("eom_desks") - col("bom_desks")
    return (
        reservables.groupBy("month", "region")
        .agg(
            F.sum("bom_desks").alias("bom_desks"),
            F.sum("eom_desks").alias("eom_desks"),
            F.sum(positive_part(desk_change)).alias("taken_desks"),
            F.sum(positive_part(-desk_change)).alias("released_desks"),
            F.sum(desk_change).alias("net_desks"),
            (bool_or("has_beginning") & bool_or("has_end")).alias("complete"),
        )
        .filter("complete")
        .drop("complete")
    )


def same_location_growth(occupancy: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute MoM and YoY growth in occupied desks, plus YoY growth for locations open in both periods."""
    location_totals = (
        join_regions(get_monthly_openings(occupancy), locations)
        .groupBy("month", "region", "location_uuid")
        .agg(total("desk_occ").alias("desks"))
        .withColumn(
            "year_before", value_at_month_offset("desks", ["location_uuid"], -12)
        )
    )
    comparable_desks = total("desks", col("year_before").isNotNull())
    region_totals = location_totals.groupBy("month", "region").agg(
        F.sum("desks").alias("desk_occ"),
        count("year_before").alias("same_locations"),
        _growth_rate(comparable_desks, F.sum("year_before")).alias(
            "same_location_growth"
        ),
    )
    return region_totals.select(
        "month",
        "region",
        "desk_occ",
        _growth_rate(
            "desk_occ", value_at_month_offset("desk_occ", ["region"], -1)
        ).alias("mom_growth"),
        _growth_rate(
            "desk_occ", value_at_month_offset("desk_occ", ["region"], -12)
        ).alias("yoy_growth"),
        "same_locations",
        "same_location_growth",
    )


def _growth_rate(current: Column | str, previous: Column) -> Column:
    return safe_divide(current, previous) - 1


def location_ramp_up(occupancy: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each location's occupancy rate at ``RAMP_UP_AGES`` and the months it took to first reach 80%.

    Locations already open in the first month of data are excluded because their opening date is unknown.
    """
    is_open = col("capacity") > 0
    monthly_rates = (
        join_locations(get_monthly_openings(occupancy), locations)
        .groupBy("location_uuid", "region", "month")
        .agg(total("capacity").alias("capacity"), total("desk_occ").alias("desks"))
        .withColumns(
            {
                "rate": when(is_open, safe_divide("desks", "capacity")),
                "opened": F.min(when(is_open, col("month"))).over(
                    Window.partitionBy("location_uuid")
                ),
            }
        )
    )
    age = months_apart("opened", "month")
    rate = col("rate")
    ramp_up_metrics = monthly_rates.groupBy("location_uuid", "region", "opened").agg(
        *(
            F.max(when(age == target_age, rate)).alias(f"rate_{target_age}")
            for target_age in RAMP_UP_AGES
        ),
        F.min(when(rate >= FULL_OCCUPANCY_THRESHOLD, age)).alias("months_to_80"),
        F.min("month").alias("month"),
    )
    new_locations = with_month_bounds(ramp_up_metrics).filter(
        col("opened") > col("earliest_month")
    )
    return new_locations.drop("month", "earliest_month", "latest_month")


def region_month_backfill(
    occupancy: DataFrame, locations: DataFrame, run_at: datetime
) -> DataFrame:
    """Build a gap-free monthly series per region, with a ``status`` explaining any month without metrics."""
    reported_months = with_month_bounds(
        join_regions(get_monthly_openings(occupancy), locations)
        .groupBy("month", "region")
        .agg(
            F.sum("capacity").alias("desk_cap_bom"),
            F.sum("desk_occ").alias("desk_occ_bom"),
        )
    )
    metrics = struct("desk_cap_bom", "desk_occ_bom")
    month_spine = (
        reported_months.groupBy("region", "earliest_month", "latest_month")
        .agg(
            F.min("month").alias("opened"),
            F.max("month").alias("closed"),
            map_from_entries(collect_list(struct("month", metrics))).alias("by_month"),
        )
        .withColumn("month", explode(month_range("earliest_month", "latest_month")))
        .withColumn("figures", try_element_at("by_month", "month"))
    )
    status = (
        when(col("figures").isNotNull(), "reported")
        .when(col("month") < col("opened"), "before_opening")
        .when(col("month") > col("closed"), "after_closing")
        .otherwise("gap")
    )
    return month_spine.select(
        "month",
        "region",
        series_month("month", run_at).alias("series_month"),
        status.alias("status"),
        "figures.*",
    )
