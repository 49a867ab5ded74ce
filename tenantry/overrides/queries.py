"""Reports for override sheet maintainers, run against the warehouse at ``source``."""

from pyspark.sql import DataFrame, SparkSession

from tenantry.overrides import candidates, checks, decisions, sheet
from tenantry.sources.warehouse import Warehouse


def new_override_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return sheet rows that have not been applied yet."""
    warehouse = Warehouse(spark, source)
    return sheet.filter_new_rows(warehouse.sheet, warehouse.overrides)


def applied_override_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return applied sheet rows joined to their accounts' existing overrides."""
    warehouse = Warehouse(spark, source)
    return sheet.join_existing_overrides(warehouse.sheet, warehouse.overrides)


def pending_overrides(spark: SparkSession, source: str) -> DataFrame:
    """Preview the overrides that the next daily run would add, without writing anything."""
    warehouse = Warehouse(spark, source)
    return decisions.override_rows(
        decisions.decide(
            sheet.filter_new_rows(warehouse.sheet, warehouse.overrides),
            warehouse.payloads,
        )
    )


def override_sheet_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return sheet edits that the daily run ignores because the account already has an override."""
    warehouse = Warehouse(spark, source)
    return sheet.sheet_drift(warehouse.sheet, warehouse.overrides)


def override_small_company_review(spark: SparkSession, source: str) -> DataFrame:
    """Return valid sheet rows whose company is small or of unknown size."""
    warehouse = Warehouse(spark, source)
    return decisions.small_company_review(
        warehouse.sheet, warehouse.overrides, warehouse.payloads
    )


def override_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Return accounts whose name fuzzy-matches a known company they are not assigned to."""
    warehouse = Warehouse(spark, source)
    return candidates.override_candidates(
        warehouse.transactions,
        warehouse.accounts,
        warehouse.overrides,
        warehouse.payloads,
    )


def sheet_keeper_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Return each maintainer's error rate on reviewed rows and the number of wrong rows currently applied."""
    warehouse = Warehouse(spark, source)
    return checks.keeper_accuracy(
        warehouse.sheet, warehouse.reviews, warehouse.overrides
    )
