"""Occupancy reports on the warehouse at ``source``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenantry.occupancy import (
    commitments,
    drilldown,
    regional,
    reservables,
    sketches,
    trends,
)
from tenantry.operators.regions import filter_reported_locations
from tenantry.settings import GROWTH_RUN_AT
from tenantry.sources.storage import new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse


def capacity_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return desk and reservable capacity per region and snapshot month."""
    warehouse = Warehouse(spark, source)
    return regional.capacity_by_region(
        warehouse.offered, filter_reported_locations(warehouse.locations)
    )


def occupancy_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return rented desks and exact member counts per region and snapshot month."""
    warehouse = Warehouse(spark, source)
    return regional.occupancy_by_region(
        warehouse.occupied, filter_reported_locations(warehouse.locations)
    )


def snapshot_occupancy(
    spark: SparkSession, source: str, run_at: datetime = GROWTH_RUN_AT
) -> DataFrame:
    """Return occupancy rates per region for months that have snapshots."""
    warehouse = Warehouse(spark, source)
    return regional.snapshot_occupancy(
        warehouse.offered,
        warehouse.occupied,
        filter_reported_locations(warehouse.locations),
        run_at,
    )


def fallback_occupancy(
    spark: SparkSession, source: str, run_at: datetime = GROWTH_RUN_AT
) -> DataFrame:
    """Return occupancy rates per region for months that have no snapshot."""
    warehouse = Warehouse(spark, source)
    fallback_df = regional.select_fallback_rows(
        warehouse.occupancy,
        warehouse.offered,
        filter_reported_locations(warehouse.locations),
    )
    return regional.fallback_occupancy(fallback_df, warehouse.accounts, run_at)


def occupancy_vs_target(
    spark: SparkSession, source: str, run_at: datetime = GROWTH_RUN_AT
) -> DataFrame:
    """Return each region's full occupancy history joined to its targets."""
    snapshot_df = snapshot_occupancy(spark, source, run_at)
    fallback_df = fallback_occupancy(spark, source, run_at)
    # The inputs cover disjoint months, so their union needs no deduplication.
    return regional.with_targets(
        snapshot_df.unionByName(fallback_df), Warehouse(spark, source).targets
    )


def occupancy_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Return occupancy per location, region and company, with distinct member counts at each level."""
    warehouse = Warehouse(spark, source)
    return drilldown.occupancy_drilldown(
        warehouse.occupancy, warehouse.locations, warehouse.accounts
    )


def net_absorption(spark: SparkSession, source: str) -> DataFrame:
    """Return desks newly occupied and vacated within each month, per region."""
    warehouse = Warehouse(spark, source)
    return trends.net_absorption(warehouse.occupancy, warehouse.locations)


def same_location_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return month-over-month, year-over-year and like-for-like growth in occupied desks."""
    warehouse = Warehouse(spark, source)
    return trends.same_location_growth(warehouse.occupancy, warehouse.locations)


def location_ramp_up(spark: SparkSession, source: str) -> DataFrame:
    """Measure how quickly occupancy ramped up at each new location."""
    warehouse = Warehouse(spark, source)
    return trends.location_ramp_up(warehouse.occupancy, warehouse.locations)


def region_month_backfill(
    spark: SparkSession, source: str, run_at: datetime = GROWTH_RUN_AT
) -> DataFrame:
    """Return a row for every region and month, for charts that cannot handle missing rows."""
    warehouse = Warehouse(spark, source)
    return trends.region_month_backfill(
        warehouse.occupancy, filter_reported_locations(warehouse.locations), run_at
    )


def daily_committed_occupancy(
    spark: SparkSession, source: str, run_date: date = GROWTH_RUN_AT.date()
) -> DataFrame:
    """Roll each location's occupancy forward daily using the ledger and report any unreconciled difference."""
    warehouse = Warehouse(spark, source)
    locations = filter_reported_locations(warehouse.locations)
    return commitments.daily_committed_occupancy(
        warehouse.occupancy, warehouse.transactions, locations, run_date
    )


def vacancy_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each reservable's vacancy periods with their lost desk-months and outcome."""
    return reservables.vacancy_spells(Warehouse(spark, source).occupancy)


def capacity_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down each region's capacity change between consecutive snapshots."""
    warehouse = Warehouse(spark, source)
    return reservables.capacity_bridge(warehouse.offered, warehouse.locations)


def approx_member_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct reservables, accounts and organizations, by region and company-wide."""
    warehouse = Warehouse(spark, source)
    return sketches.approx_member_counts(
        warehouse.occupied, filter_reported_locations(warehouse.locations)
    )


def approx_trailing_accounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the ``account_summaries`` sketch table and use it to estimate distinct accounts in each trailing year."""
    warehouse = Warehouse(spark, source)
    sketch_table = Table(
        spark, f"{output or new_temp_path(spark, 'summaries')}/account_summaries"
    )
    sketch_table.replace(
        sketches.build_account_sketches(warehouse.occupancy, warehouse.locations)
    )
    return sketches.estimate_trailing_accounts(sketch_table.read())


def approx_account_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate account size quantiles per region and month."""
    warehouse = Warehouse(spark, source)
    return sketches.approx_account_size_quantiles(
        warehouse.occupancy, warehouse.locations
    )


def approx_region_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of accounts shared by two regions, which the company-wide row double-counts."""
    warehouse = Warehouse(spark, source)
    return sketches.approx_region_overlap(
        warehouse.occupied, filter_reported_locations(warehouse.locations)
    )
