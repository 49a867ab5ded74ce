"""Occupancy per month and region, as reported in the growth table.

``locations`` determines which regions are included; pass ``filter_reported_locations(locations)``
for executive reporting.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tenantry.functions.measures import safe_divide
from tenantry.functions.months import series_month
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators.joins import filter_not_in
from tenantry.operators.regions import join_regions

REGION_MONTH_KEYS = ["month", "region"]
MEMBER_COUNT_COLUMNS = ["accounts_count", "orgs_count"]

_OCCUPANCY_METRIC_COLUMNS = [
    "desk_cap_bom",
    "desk_occ_bom",
    "desk_occ_perc_bom",
    "res_occ_perc_bom",
    "nonhd_cap_bom",
    "nonhd_occ_bom",
    "nonhd_desk_occ_perc_bom",
]


def capacity_by_region(offered: DataFrame, locations: DataFrame) -> DataFrame:
    """Return desk capacity and the distinct reservable count per snapshot month and region."""
    return (
        join_regions(offered, locations)
        .groupBy(REGION_MONTH_KEYS)
        .agg(
            F.sum("capacity").alias("desk_cap_bom"),
            count_distinct("reservable_uuid").alias("res_cap_bom"),
        )
    )


def occupancy_by_region(occupied: DataFrame, locations: DataFrame) -> DataFrame:
    """Return rented desks and distinct reservable, account and organization counts per snapshot month and region."""
    return (
        join_regions(occupied, locations)
        .groupBy(REGION_MONTH_KEYS)
        .agg(
            F.sum("real_capacity").alias("desk_occ_bom"),
            count_distinct("reservable_uuid").alias("res_occ_bom"),
            count_distinct("account_uuid").alias("accounts_count"),
            count_distinct("organization_uuid").alias("orgs_count"),
        )
    )


def snapshot_occupancy(
    offered: DataFrame, occupied: DataFrame, locations: DataFrame, run_at: datetime
) -> DataFrame:
    """Compute occupancy from the snapshots; it is null where capacity was recorded but no rentals were.

    Snapshots do not distinguish hot desks, so the non-hot-desk measures are set to zero.
    """
    metrics = capacity_by_region(offered, locations).join(
        occupancy_by_region(occupied, locations), REGION_MONTH_KEYS, "left"
    )
    derived_cols = {
        "desk_occ_perc_bom": safe_divide("desk_occ_bom", "desk_cap_bom"),
        "res_occ_perc_bom": safe_divide("res_occ_bom", "res_cap_bom"),
        "nonhd_cap_bom": lit(0).cast("bigint"),
        "nonhd_occ_bom": lit(0).cast("bigint"),
        "nonhd_desk_occ_perc_bom": lit(0.0),
    }
    return _select_history_columns(
        metrics.withColumns(derived_cols), run_at, *MEMBER_COUNT_COLUMNS
    )


def select_fallback_rows(
    occupancy: DataFrame, offered: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return beginning-of-month fact rows, joined to their region, for months that have no snapshot.

    A single snapshot row excludes its month for all regions. As with SQL ``NOT IN``, a snapshot row
    with a null month excludes every month.
    """
    return join_regions(
        filter_not_in(get_monthly_openings(occupancy), "month", offered), locations
    )


def aggregate_fallback_metrics(fallback_df: DataFrame, run_at: datetime) -> DataFrame:
    """Aggregate :func:`select_fallback_rows` output into desks and occupancy rates with one shuffle by reservable."""
    source_cols = {
        "desk_cap_bom": "capacity",
        "desk_occ_bom": "desk_occ",
        "nonhd_cap_bom": "non_hotdesk_capacity",
        "nonhd_occ_bom": "non_hotdesk_occ",
    }
    reservable_totals = fallback_df.groupBy(*REGION_MONTH_KEYS, "reservable_uuid").agg(
        *(F.sum(source).alias(name) for name, source in source_cols.items()),
        (F.max("desk_occ") > 0).alias("in_use"),
    )
    occupied_count = count(when(col("in_use"), col("reservable_uuid")))
    metrics = reservable_totals.groupBy(REGION_MONTH_KEYS).agg(
        *(F.sum(name).alias(name) for name in source_cols),
        safe_divide(F.sum("desk_occ_bom"), F.sum("desk_cap_bom")).alias(
            "desk_occ_perc_bom"
        ),
        safe_divide(occupied_count, count("reservable_uuid")).alias("res_occ_perc_bom"),
        safe_divide(F.sum("nonhd_occ_bom"), F.sum("nonhd_cap_bom")).alias(
            "nonhd_desk_occ_perc_bom"
        ),
    )
    return _select_history_columns(metrics, run_at)


def fallback_occupancy(
    fallback_df: DataFrame, accounts: DataFrame, run_at: datetime
) -> DataFrame:
    """Return :func:`aggregate_fallback_metrics` output with distinct account and organization counts.

    Accounts are deduplicated per month and region first, so large ones do not skew the account dimension join.
    """
    members = (
        fallback_df.select(*REGION_MONTH_KEYS, "account_uuid")
        .distinct()
        .join(accounts, "account_uuid", "left")
    )
    member_counts = members.groupBy(REGION_MONTH_KEYS).agg(
        count("account_uuid").alias("accounts_count"),
        count_distinct("organization_uuid").alias("orgs_count"),
    )
    metrics = aggregate_fallback_metrics(fallback_df, run_at)
    return metrics.join(member_counts, REGION_MONTH_KEYS).select(
        *metrics.columns, *MEMBER_COUNT_COLUMNS
    )


def with_targets(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each month and region's target and attainment (null if unset) before the member count columns."""
    region_targets = targets.select(
        col("month_start_date").alias("month"),
        col("region_name").alias("region"),
        col("members_target_amt").alias("occ_target"),
    )
    leading_cols = [
        name for name in history.columns if name not in MEMBER_COUNT_COLUMNS
    ]
    attainment = safe_divide("desk_occ_bom", "occ_target").alias("occ_perc_to_target")
    return history.join(region_targets, REGION_MONTH_KEYS, "left").select(
        *leading_cols, "occ_target", attainment, *MEMBER_COUNT_COLUMNS
    )


def _select_history_columns(
    metrics: DataFrame, run_at: datetime, *extra_cols: str
) -> DataFrame:
    return metrics.select(
        "month",
        series_month("month", run_at).alias("series_month"),
        "region",
        *_OCCUPANCY_METRIC_COLUMNS,
        *extra_cols,
    )
