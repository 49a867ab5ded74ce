"""Approximate metrics from bounded-size sketches, for when exact distinct counts are too expensive.

Each task pre-aggregates its rows into one sketch per month and region, so IDs are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tenantry.functions.measures import total
from tenantry.functions.months import month_start
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators.joins import filter_not_null
from tenantry.operators.regions import join_regions
from tenantry.settings import ALL

# 2**14 HyperLogLog registers: 16 KiB, with a standard error of 0.8%.
HLL_PRECISION = 14
# 2**16 Theta entries: about 512 KiB. A 1% overlap has a relative standard error of 4%.
THETA_PRECISION = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_MONTHS_PER_YEAR = 12


def _build_hll_sketch(id_col: str) -> Column:
    # Hash the IDs first: sketches ignore empty strings, which are valid IDs here.
    return hll_sketch_agg(
        when(col(id_col).isNotNull(), xxhash64(id_col)), HLL_PRECISION
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def _with_company_rows(regional_df: DataFrame) -> DataFrame:
    return regional_df.withColumn("region", explode(array("region", lit(ALL))))


def approx_member_counts(occupied: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate distinct reservables, accounts and organizations per month, by region and company-wide."""
    id_cols = {
        "reservables": "reservable_uuid",
        "accounts": "account_uuid",
        "organizations": "organization_uuid",
    }
    regional_sketches = (
        join_regions(filter_not_null(occupied, "month"), locations)
        .groupBy("month", "region")
        .agg(
            total("real_capacity").alias("desk_occ"),
            *(
                _build_hll_sketch(id_col).alias(name)
                for name, id_col in id_cols.items()
            ),
        )
    )
    return (
        _with_company_rows(regional_sketches)
        .groupBy("month", "region")
        .agg(
            F.sum("desk_occ").alias("desk_occ"),
            *(_estimate_distinct_count(name).alias(name) for name in id_cols),
        )
    )


def build_account_sketches(occupancy: DataFrame, locations: DataFrame) -> DataFrame:
    """Build an HLL sketch of the accounts with occupied desks for each month and region."""
    occupied = filter_not_null(occupancy, "month", "account_uuid").filter(
        col("desk_occ") > 0
    )
    return (
        join_regions(occupied, locations)
        .groupBy(month_start("month").alias("month"), "region")
        .agg(_build_hll_sketch("account_uuid").alias("accounts"))
    )


def estimate_trailing_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts over each trailing 12-month window from :func:`build_account_sketches` output."""
    coverage_mask = bit_or(expr("shiftleft(1, age)"))
    return (
        _with_company_rows(sketches)
        .withColumn("age", explode(sequence(lit(0), lit(_MONTHS_PER_YEAR - 1))))
        .groupBy(add_months("month", "age").alias("month"), "region")
        .agg(
            _estimate_distinct_count("accounts").alias("accounts_12m"),
            bit_count(coverage_mask).alias("months_covered"),
            F.min("age").alias("youngest"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def approx_account_size_quantiles(
    occupancy: DataFrame, locations: DataFrame
) -> DataFrame:
    """Estimate the median and upper percentiles of occupied desks per account, by month and region."""
    account_sizes = (
        join_regions(get_monthly_openings(occupancy, "account_uuid"), locations)
        .groupBy("month", "region", "account_uuid")
        .agg(F.sum("desk_occ").alias("desks"))
        .filter(col("desks") > 0)
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("desks", list(quantiles.values()), QUANTILE_ACCURACY)
    return account_sizes.groupBy("month", "region").agg(
        count("*").alias("accounts"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("desks").alias("max_desks"),
    )


def approx_region_overlap(occupied: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate the number of accounts in the union and intersection of each region pair, per month.

    The self-join runs on the regional sketches rather than the underlying rows.
    """
    sketches = (
        join_regions(filter_not_null(occupied, "month", "account_uuid"), locations)
        .groupBy("month", "region")
        .agg(theta_sketch_agg(xxhash64("account_uuid"), THETA_PRECISION))
    )
    pairs = sketches.toDF("month", "region_a", "in_a").join(
        sketches.toDF("month", "region_b", "in_b"), "month"
    )
    union_count = theta_sketch_estimate(theta_union("in_a", "in_b", THETA_PRECISION))
    intersection_count = theta_sketch_estimate(theta_intersection("in_a", "in_b"))
    return pairs.filter(col("region_a") < col("region_b")).select(
        "month",
        "region_a",
        "region_b",
        union_count.alias("either_accounts"),
        least(intersection_count, union_count).alias("shared_accounts"),
    )
