"""Sales reports on the warehouse at ``source``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenantry.companies.organizations import resolve_accounts
from tenantry.operators.ranking import with_row_number
from tenantry.sales import breakdowns, goals, history, netting
from tenantry.settings import GROWTH_RUN_AT
from tenantry.sources.storage import new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse


def sales_vs_goal_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return new sales, upgrades and the sales goal per region and month."""
    tables = Warehouse(spark, source)
    return goals.sales_vs_goal_by_region(
        tables.transactions, tables.locations, tables.goals
    )


def sales_vs_goal_global(
    spark: SparkSession, source: str, run_at: datetime = GROWTH_RUN_AT
) -> DataFrame:
    """Return company-wide sales and goals for the trailing 12 months."""
    tables = Warehouse(spark, source)
    return goals.sales_vs_goal_global(
        tables.transactions, tables.locations, tables.goals, run_at
    )


def account_sales_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return new sales and upgrades per account, region and month."""
    tables = Warehouse(spark, source)
    return netting.account_sales(
        netting.get_wholly_owned_bookings(tables.transactions, tables.locations),
        ["month", "region"],
    )


def account_sales_global(spark: SparkSession, source: str) -> DataFrame:
    """Return new sales and upgrades per account and month, netted across regions, with a row number as ``id``."""
    tables = Warehouse(spark, source)
    bookings = netting.get_wholly_owned_bookings(tables.transactions, tables.locations)
    return with_row_number(netting.account_sales(bookings, ["month"]), "id")


def sales_goal_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write account-level sales joined to goals to the ``sales_goal_extract`` table for BI tools, and return it."""
    tables = Warehouse(spark, source).verified(
        "desk_transactions", "dim_location", "desk_sales_goals"
    )
    extract = Table(
        spark, f"{output or new_temp_path(spark, 'extract')}/sales_goal_extract"
    )
    extract.replace(
        goals.sales_goal_extract(tables.transactions, tables.locations, tables.goals)
    )
    return extract.read()


def goal_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Flag regions and months that have bookings but no goal, or a goal but no bookings."""
    tables = Warehouse(spark, source)
    return goals.goal_coverage(tables.transactions, tables.locations, tables.goals)


def sales_pacing(spark: SparkSession, source: str) -> DataFrame:
    """Return each region's daily progress towards its monthly goal."""
    tables = Warehouse(spark, source)
    return goals.sales_pacing(tables.transactions, tables.locations, tables.goals)


def sales_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Return sales by week, month and quarter, by region and company-wide, with and without joint ventures."""
    tables = Warehouse(spark, source)
    return breakdowns.sales_by_period(tables.transactions, tables.locations)


def upgrade_overstatement(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much transfers between account name variants or within an organization inflate upgrades."""
    tables = Warehouse(spark, source)
    accounts = resolve_accounts(tables.accounts, tables.overrides)
    return breakdowns.upgrade_overstatement(
        tables.transactions, tables.locations, accounts
    )


def transfer_flows(spark: SparkSession, source: str) -> DataFrame:
    """Return desks transferred between regions, which count as regional upgrades but not company growth."""
    tables = Warehouse(spark, source)
    return breakdowns.transfer_flows(tables.transactions, tables.locations)


def booking_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Count booked move-ins that converted to occupancy, with the mean time to conversion."""
    tables = Warehouse(spark, source)
    return breakdowns.booking_conversion(
        tables.transactions, tables.occupancy, tables.locations
    )


def sales_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much late-arriving transactions changed each month's sales after they were first reported."""
    tables = Warehouse(spark, source)
    return history.sales_restatements(tables.transactions, tables.locations)


def trailing_sales_replay(
    spark: SparkSession,
    source: str,
    first_run: date | None = None,
    last_run: date = GROWTH_RUN_AT.date(),
) -> DataFrame:
    """Reconstruct trailing sales as of each daily refresh, by default from January 1 of ``last_run``'s year."""
    tables = Warehouse(spark, source)
    first_run = first_run or date(last_run.year, 1, 1)
    return history.trailing_sales_replay(
        tables.transactions, tables.locations, first_run, last_run
    )
