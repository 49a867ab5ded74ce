"""Company and organization reports on the warehouse at ``source``."""

from pyspark.sql import DataFrame, SparkSession

from tenantry.companies import changes, families, organizations
from tenantry.operators.regions import filter_reported_locations
from tenantry.sources.storage import new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse


def account_organization_resolved(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply overrides to the account dimension and write the result to the ``resolved_accounts`` table."""
    warehouse = Warehouse(spark, source).verified(
        "dim_account", "organization_overrides"
    )
    resolved_table = Table(
        spark, f"{output or new_temp_path(spark, 'accounts')}/resolved_accounts"
    )
    resolved_table.replace(
        organizations.resolve_accounts(warehouse.accounts, warehouse.overrides)
    )
    return resolved_table.read()


def account_hash_keys(spark: SparkSession, source: str) -> DataFrame:
    """Generate stable integer hash keys for account IDs."""
    return organizations.account_hash_keys(Warehouse(spark, source).accounts)


def override_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report how applying overrides would change the growth table's organization counts."""
    warehouse = Warehouse(spark, source)
    return organizations.override_impact(
        warehouse.occupied,
        warehouse.overrides,
        filter_reported_locations(warehouse.locations),
    )


def top_organizations(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten largest organizations per region and month, with their share of rented desks."""
    warehouse = Warehouse(spark, source)
    return organizations.top_organizations(
        warehouse.occupied, warehouse.overrides, warehouse.locations
    )


def occupancy_by_sector(spark: SparkSession, source: str) -> DataFrame:
    """Sum rented desks by the member company's sector and size."""
    warehouse = Warehouse(spark, source)
    return organizations.occupancy_by_sector(
        warehouse.occupied, warehouse.overrides, warehouse.payloads
    )


def corporate_families(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's corporate family and the number of accounts in that family."""
    warehouse = Warehouse(spark, source)
    return families.corporate_families(
        warehouse.accounts, warehouse.overrides, warehouse.payloads
    )


def canonical_domains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each lookup domain to its ultimate parent's domain."""
    return families.resolve_canonical_domains(Warehouse(spark, source).payloads)


def company_profile_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report changes between a company's consecutive profiles and whether it crossed the 500-employee threshold."""
    return changes.detect_profile_changes(Warehouse(spark, source).payloads)
