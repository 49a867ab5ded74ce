"""Models trained on the warehouse at ``source``."""

from pyspark.sql import DataFrame, SparkSession

from tenantry.models import accounts, companies, locations, mistakes
from tenantry.sources.storage import new_temp_path
from tenantry.sources.warehouse import Warehouse


def account_churn_scores(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Score each account's churn probability, backtested on the latest month, and save the model to ``model_path``."""
    occupancy = Warehouse(spark, source).occupancy
    return accounts.score_account_churn(
        occupancy, model_path or new_temp_path(spark, "churn-model")
    )


def account_segments(spark: SparkSession, source: str) -> DataFrame:
    """Group current accounts into five segments by size, tenure and footprint."""
    return accounts.segment_accounts(Warehouse(spark, source).occupancy)


def location_occupancy_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each location's occupied desks over three months, backtested on the latest months."""
    return locations.forecast_location_occupancy(Warehouse(spark, source).occupancy)


def employee_count_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the headcount of every valid company profile."""
    return companies.estimate_employee_counts(Warehouse(spark, source).payloads)


def sector_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each company's sector from its description and tags."""
    return companies.predict_sectors(Warehouse(spark, source).payloads)


def override_mistake_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank accepted sheet rows by the probability that they map to the wrong company."""
    warehouse = Warehouse(spark, source)
    return mistakes.override_mistake_scores(
        warehouse.sheet, warehouse.payloads, warehouse.accounts, warehouse.occupied
    )


def checked_mistake_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank accepted sheet rows by how often reviewers marked similar rows as wrong."""
    warehouse = Warehouse(spark, source)
    return mistakes.checked_mistake_scores(
        warehouse.sheet,
        warehouse.reviews,
        warehouse.payloads,
        warehouse.accounts,
        warehouse.occupied,
    )
