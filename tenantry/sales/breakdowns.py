"""Sales breakdowns by period and grouping, transfer analysis and booking conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from tenantry.companies.organizations import ORGANIZATION_KEYS, with_organization_key
from tenantry.functions.measures import positive_part, total
from tenantry.functions.months import month_start
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators.joins import filter_not_null
from tenantry.operators.regions import join_regions
from tenantry.sales.goals import GLOBAL, REGION
from tenantry.sales.netting import (
    MOVE_IN,
    to_movements,
    net_by_account,
    get_attributed_bookings,
    aggregate_net_sales,
)
from tenantry.settings import UNKNOWN

PERIODS = ("Week", "Month", "Quarter")

# A booking counts as converted if the account occupies desks within this many months.
CONVERSION_MONTHS = 3


def sales_by_period(
    transactions: DataFrame, locations: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Aggregate sales at each time grain, by region and company-wide, with and without joint ventures.

    The ledger is scanned and netted once at the finest grain; only that aggregate is exploded per combination.
    """
    bookings = filter_not_null(transactions, "date_reserved_local").join(
        locations, "location_uuid", "left"
    )
    grain_columns = {
        **{period: trunc(to_date("date_reserved_local"), period) for period in periods},
        "region": coalesce("region", lit(UNKNOWN)),
        "owned": col("is_joint_venture").eqNullSafe(False),
    }
    netted = net_by_account(
        to_movements(bookings.withColumns(grain_columns), *grain_columns),
        list(grain_columns),
    )
    period_starts = map_from_arrays(lit(list(periods)), array(*periods))
    selections = create_map(lit(REGION), "region", lit(GLOBAL), lit(GLOBAL))
    combinations = (
        netted.select(
            "*", explode(period_starts).alias("time_grouping", "period_start")
        )
        .select("*", explode(selections).alias("select_grouping", "user_selection"))
        .withColumn("include_jv", explode(lit([True, False])))
        .filter(col("include_jv") | col("owned"))
    )
    keys = [
        "time_grouping",
        "select_grouping",
        "include_jv",
        "user_selection",
        "period_start",
    ]
    return aggregate_net_sales(net_by_account(combinations, keys), keys)


def upgrade_overstatement(
    transactions: DataFrame, locations: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compare reported regional upgrades with upgrades netted per account and per organization.

    Reports net each account name variant separately, so a transfer between name variants, or
    between accounts in the same organization, is reported as growth.
    """
    keys = ["month", "region"]
    desks = col("transferred")
    transfers = filter_not_null(
        get_attributed_bookings(transactions, locations), "transfer_type"
    )
    per_account = (
        net_by_account(to_movements(transfers, *keys), keys)
        .groupBy(*keys, "account_uuid")
        .agg(
            F.sum(desks).alias("transferred"),
            F.sum(positive_part(desks)).alias("reported"),
        )
    )
    per_organization = (
        with_organization_key(per_account, accounts)
        .groupBy(*keys, *ORGANIZATION_KEYS)
        .agg(
            F.sum(desks).alias("transferred"),
            F.sum("reported").alias("reported"),
            F.sum(positive_part(desks)).alias("by_account"),
        )
    )
    return per_organization.groupBy(keys).agg(
        F.sum("reported").alias("reported_upgrades"),
        F.sum("by_account").alias("account_upgrades"),
        F.sum(positive_part(desks)).alias("organization_upgrades"),
    )


def transfer_flows(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the desks transferred between each pair of regions per month.

    An account's losses are allocated pro rata to its gains, capped at the smaller of the two
    totals. The collected loss and gain arrays hold at most one entry per region.
    """
    desks = col("desks")
    net_transfers = (
        filter_not_null(
            get_attributed_bookings(transactions, locations),
            "transfer_type",
            "account_uuid",
        )
        .groupBy("month", "account_uuid", "region")
        .agg(total("desks_changed").alias("desks"))
    )
    region_change = struct("region", F.abs(desks).cast("double").alias("desks"))
    account_transfers = net_transfers.groupBy("month", "account_uuid").agg(
        collect_list(when(desks < 0, region_change)).alias("losses"),
        collect_list(when(desks > 0, region_change)).alias("gains"),
        greatest(F.sum(positive_part(desks)), F.sum(positive_part(-desks))).alias(
            "larger_total"
        ),
    )
    return (
        account_transfers.withColumn("loss", explode("losses"))
        .withColumn("gain", explode("gains"))
        .groupBy(
            "month",
            col("loss.region").alias("from_region"),
            col("gain.region").alias("to_region"),
        )
        .agg(
            F.sum(col("loss.desks") * col("gain.desks") / col("larger_total")).alias(
                "desks"
            ),
            count("*").alias("accounts"),
        )
    )


def booking_conversion(
    transactions: DataFrame,
    occupancy: DataFrame,
    locations: DataFrame,
    within_months: int = CONVERSION_MONTHS,
) -> DataFrame:
    """Count booked move-ins that converted to occupancy per month and region, with the mean lag in months."""
    tenant_keys = ["account_uuid", "location_uuid"]
    move_ins = filter_not_null(
        transactions, "account_uuid", "date_reserved_local"
    ).filter(col("action_type") == MOVE_IN)
    candidate_months = (
        join_regions(move_ins, locations)
        .groupBy(
            *tenant_keys, "region", month_start("date_reserved_local").alias("month")
        )
        .agg(F.sum("desks_changed").alias("desks"))
        .filter(col("desks") > 0)
        .withColumn("lag", explode(sequence(lit(1), lit(within_months))))
        .withColumn("due", add_months("month", "lag"))
    )
    occupied_months = (
        get_monthly_openings(occupancy, *tenant_keys)
        .filter(col("desk_occ") > 0)
        .select(*tenant_keys, col("month").alias("due"))
        .distinct()
        .withColumn("present", lit(True))
    )
    bookings = (
        candidate_months.join(occupied_months, [*tenant_keys, "due"], "left")
        .groupBy(*tenant_keys, "region", "month", "desks")
        .agg(F.min(when(col("present"), col("lag"))).alias("lag"))
    )
    return bookings.groupBy("month", "region").agg(
        count("*").alias("bookings"),
        count("lag").alias("converted"),
        F.sum("desks").alias("booked_desks"),
        total("desks", col("lag").isNull()).alias("unconverted_desks"),
        avg("lag").alias("mean_lag"),
    )
