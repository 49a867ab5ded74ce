"""Churn and retention per month and region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from tenantry.functions.measures import null_to_zero, positive_part, safe_divide, total
from tenantry.functions.months import month_index, month_start
from tenantry.occupancy.facts import get_monthly_openings, filter_opening_rows
from tenantry.operators.joins import filter_not_null
from tenantry.operators.regions import join_regions
from tenantry.operators.timelines import (
    value_at_month_offset,
    same_day_next_month,
    with_month_bounds,
)
from tenantry.settings import CHURN_TARGET

HORIZON_MONTHS = (1, 3, 12)


def with_churn(
    opening: DataFrame,
    churn: DataFrame,
    locations: DataFrame,
    target: int = CHURN_TARGET,
) -> DataFrame:
    """Join churn measures to ``opening_desks`` by month and region; they are null if no churn rows match."""
    monthly_churn = (
        join_regions(churn, locations)
        .groupBy(month_start("month").alias("month"), "region")
        .agg(
            F.sum("real_capacity").alias("desk_churn"),
            lit(target).cast("bigint").alias("churn_target"),
            lit(0.0).alias("churn_perc_to_target"),
        )
    )
    joined = opening.join(monthly_churn, ["month", "region"], "left")
    return joined.withColumn("churn_perc", safe_divide("desk_churn", "opening_desks"))


def _aggregate_monthly_churn(
    churn: DataFrame, occupancy: DataFrame, locations: DataFrame
) -> DataFrame:
    grouped = join_regions(get_monthly_openings(occupancy), locations).groupBy(
        "month", "region"
    )
    return with_churn(
        grouped.agg(F.sum("desk_occ").alias("opening_desks")), churn, locations
    )


def churn_rate(
    churn: DataFrame, occupancy: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return churned desks per month and region, and their share of opening occupied desks."""
    monthly_churn = filter_not_null(
        _aggregate_monthly_churn(churn, occupancy, locations), "churn_target"
    )
    return monthly_churn.select(
        "month",
        "region",
        "desk_churn",
        "churn_perc",
        "churn_target",
        "churn_perc_to_target",
    )


def churn_vs_trend(
    churn: DataFrame, occupancy: DataFrame, locations: DataFrame, months: int = 12
) -> DataFrame:
    """Compare actual churn with the churn expected from the region's rate over the preceding ``months``.

    Unlike the flat churn target, this baseline scales with the size of each region.
    """
    lookback_window = (
        Window.partitionBy("region")
        .orderBy(month_index("month"))
        .rangeBetween(-months, -1)
    )
    baseline_rate = safe_divide(
        F.sum("desk_churn").over(lookback_window),
        F.sum("opening_desks").over(lookback_window),
    )
    return (
        _aggregate_monthly_churn(churn, occupancy, locations)
        .select("month", "region", "opening_desks", "desk_churn")
        .fillna(0)
        .withColumn("expected_churn", baseline_rate * col("opening_desks"))
        .withColumn("churn_to_expected", safe_divide("desk_churn", "expected_churn"))
    )


def account_occupancy(occupancy: DataFrame, locations: DataFrame) -> DataFrame:
    """Sum occupied desks per snapshot date, account and region; vacant reservables have a null account."""
    return (
        join_regions(filter_opening_rows(occupancy), locations)
        .groupBy("month", "account_uuid", "region")
        .agg(
            F.sum("desk_occ").alias("desk_occ"),
            F.sum("non_hotdesk_occ").alias("nonhd_desk_occ"),
        )
    )


def next_months_desks() -> Column:
    """Return the account's desks in the same region one month later, for each :func:`account_occupancy` row.

    Uses a window over the account's dates, because a self-join would scan the fact table twice.
    """
    has_account_and_month = col("account_uuid").isNotNull() & col("month").isNotNull()
    return when(
        has_account_and_month,
        same_day_next_month("desk_occ", ["account_uuid", "region"]),
    )


def next_month_retention(occupancy: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ratio of next-month desks to current desks for each month and region's accounts.

    Expansion is included, so the ratio may exceed 1. It is null if none of the accounts appears the next month.
    """
    return (
        account_occupancy(occupancy, locations)
        .withColumn("next_desks", next_months_desks())
        .groupBy("month", "region")
        .agg(
            safe_divide(F.sum("next_desks"), F.sum("desk_occ")).alias("retention_perc")
        )
    )


def gross_and_logo_retention(
    occupancy: DataFrame, locations: DataFrame, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Return logo, gross and net retention per month and region at each of ``horizons``, in months.

    Logo retention counts accounts; net retention counts desks. Gross retention caps each account at
    its starting desks, so expansion cannot offset losses. Horizons past the latest month are excluded.
    """
    desks = col("desks")
    is_active = col("desks") > 0
    account_months = (
        join_regions(get_monthly_openings(occupancy, "account_uuid"), locations)
        .groupBy("month", "region", "account_uuid")
        .agg(positive_part(F.sum("desk_occ")).alias("desks"))
        .withColumns(
            {
                f"after_{n}": null_to_zero(
                    value_at_month_offset(desks, ["account_uuid", "region"], n)
                )
                for n in horizons
            }
        )
    )

    def build_metrics(horizon: int) -> Column:
        future_desks = col(f"after_{horizon}")
        return struct(
            lit(horizon).alias("horizon"),
            count_if(is_active).alias("accounts"),
            safe_divide(
                count_if(is_active & (future_desks > 0)), count_if(is_active)
            ).alias("logo_retention"),
            safe_divide(F.sum(least(desks, future_desks)), F.sum(desks)).alias(
                "gross_retention"
            ),
            safe_divide(total(future_desks, is_active), F.sum(desks)).alias(
                "net_retention"
            ),
        )

    retention = account_months.groupBy("month", "region").agg(
        array(*map(build_metrics, horizons)).alias("horizons")
    )
    return (
        with_month_bounds(retention)
        .select("month", "region", "latest_month", inline("horizons"))
        .filter(
            (col("accounts") > 0)
            & (add_months("month", "horizon") <= col("latest_month"))
        )
        .drop("latest_month")
    )
