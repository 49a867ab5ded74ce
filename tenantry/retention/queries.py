"""Churn and retention reports on the warehouse at ``source``."""

from pyspark.sql import DataFrame, SparkSession

from tenantry.companies.organizations import resolve_accounts
from tenantry.operators.regions import filter_reported_locations
from tenantry.retention import lifecycle, regional
from tenantry.sources.warehouse import Warehouse


def churn_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return churned desks per region and month, and their share of opening occupied desks."""
    tables = Warehouse(spark, source)
    return regional.churn_rate(
        tables.churn, tables.occupancy, filter_reported_locations(tables.locations)
    )


def churn_vs_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compare each region's monthly churn with the churn expected from its previous 12 months."""
    tables = Warehouse(spark, source)
    return regional.churn_vs_trend(
        tables.churn, tables.occupancy, filter_reported_locations(tables.locations)
    )


def account_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Return occupied desks per account, region and month, as used to compute retention."""
    tables = Warehouse(spark, source)
    return regional.account_occupancy(
        tables.occupancy, filter_reported_locations(tables.locations)
    )


def next_month_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return month-over-month net desk retention per region."""
    tables = Warehouse(spark, source)
    return regional.next_month_retention(
        tables.occupancy, filter_reported_locations(tables.locations)
    )


def gross_and_logo_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return account and desk retention per region after 1, 3 and 12 months."""
    tables = Warehouse(spark, source)
    return regional.gross_and_logo_retention(
        tables.occupancy, filter_reported_locations(tables.locations)
    )


def desk_movement_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down the month-over-month change in occupied desks by movement type."""
    return lifecycle.desk_movement_bridge(Warehouse(spark, source).occupancy)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return retained accounts and desks by monthly cohort and cohort age."""
    return lifecycle.cohort_retention(Warehouse(spark, source).occupancy)


def account_survival(spark: SparkSession, source: str) -> DataFrame:
    """Return survival curves for accounts' first tenancies, by initial size."""
    return lifecycle.account_survival(Warehouse(spark, source).occupancy)


def organization_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return next-month organization retention, with manual overrides applied."""
    tables = Warehouse(spark, source)
    return lifecycle.organization_retention(
        tables.occupancy, resolve_accounts(tables.accounts, tables.overrides)
    )


def size_band_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project current accounts by size band over the next 12 months."""
    return lifecycle.size_band_projection(Warehouse(spark, source).occupancy)
