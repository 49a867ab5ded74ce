"""Account lifecycle reports across all regions.

Each report first aggregates the per-account time series to a summary whose size is bounded by the
number of months, and only then fills in missing months or compares against the latest month.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_remove,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    product,
    row_number,
    sequence,
    struct,
    try_element_at,
)

from tenantry.companies.organizations import ORGANIZATION_KEYS, with_organization_key
from tenantry.functions.measures import null_to_zero, positive_part, safe_divide, total
from tenantry.functions.months import month_range, months_apart
from tenantry.operators.timelines import (
    next_month_value,
    previous_month_value,
    with_month_bounds,
)
from tenantry.retention.activity import account_window, active_months, size_band

# Size band labels mapped to their minimum desk counts.
STARTING_BANDS = {"1": 1, "2-9": 2, "10+": 10}
PROJECTION_BANDS = {"gone": 0, "1": 1, "2-9": 2, "10-49": 10, "50+": 50}


def desk_movement_bridge(occupancy: DataFrame) -> DataFrame:
    """Break down each month's change in desks by new, returning, expanding, contracting and churned accounts."""
    desks = col("desks")
    previous_desks = col("before")
    activity = active_months(occupancy).withColumns(
        {
            "before": previous_month_value("desks", ["account_uuid"]),
            "is_new": lag("month").over(account_window()).isNull(),
        }
    )
    movements = {
        "new_desks": total(desks, col("is_new")),
        "returned_desks": total(desks, previous_desks.isNull() & ~col("is_new")),
        "expansion_desks": total(positive_part(desks - previous_desks)),
        "contraction_desks": total(positive_part(previous_desks - desks)),
        "carried_desks": total(previous_desks),
        "closing_desks": total(desks),
    }
    monthly_totals = with_month_bounds(
        activity.groupBy("month").agg(
            *(expr.alias(name) for name, expr in movements.items())
        )
    )
    month_spine = monthly_totals.filter(col("month") == col("earliest_month")).select(
        explode(
            array_remove(month_range("earliest_month", "latest_month"), col("month"))
        ).alias("month")
    )
    opening_balances = monthly_totals.select(
        add_months("month", 1).alias("month"),
        col("closing_desks").alias("opening_desks"),
    )
    bridge = (
        month_spine.join(opening_balances, "month", "left")
        .join(monthly_totals, "month", "left")
        .fillna(0)
    )
    return bridge.select(
        "month",
        "opening_desks",
        "new_desks",
        "returned_desks",
        "expansion_desks",
        "contraction_desks",
        (col("opening_desks") - col("carried_desks")).alias("churned_desks"),
        "closing_desks",
    )


def cohort_retention(occupancy: DataFrame) -> DataFrame:
    """Build the cohort triangle of retained accounts and desks by months since first move-in."""
    cohort_totals = with_month_bounds(
        active_months(occupancy)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("account_uuid"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            struct(F.count("*").alias("accounts"), F.sum("desks").alias("desks")).alias(
                "cell"
            )
        )
    )
    triangle = (
        cohort_totals.groupBy("cohort_month", "latest_month")
        .agg(map_from_entries(collect_list(struct("month", "cell"))).alias("by_month"))
        .select(
            "*",
            posexplode(month_range("cohort_month", "latest_month")).alias(
                "age", "month"
            ),
        )
    )
    current = try_element_at("by_month", "month")
    baseline = try_element_at("by_month", "cohort_month")
    accounts = null_to_zero(current["accounts"])
    desks = null_to_zero(current["desks"])
    return triangle.select(
        "cohort_month",
        "age",
        accounts.alias("active_accounts"),
        desks.alias("desks"),
        safe_divide(accounts, baseline["accounts"]).alias("account_retention"),
        safe_divide(desks, baseline["desks"]).alias("desk_retention"),
    )


def account_survival(occupancy: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves for accounts' first continuous stays, by starting size band.

    Accounts active in the earliest month have an unknown start date and are excluded. Stays that reach
    the latest month are right-censored and count only for the months they are known to have survived.
    """
    activity = active_months(occupancy).withColumns(
        {
            "first_month": F.min("month").over(account_window()),
            "position": row_number().over(account_window()),
        }
    )
    first_stays = activity.groupBy("account_uuid", "first_month").agg(
        size_band(min_by("desks", "month"), STARTING_BANDS).alias("size_band"),
        count_if(months_apart("first_month", "month") < col("position"))
        .cast("int")
        .alias("length"),
        F.max("month").alias("last_month"),
    )
    stay_counts = first_stays.groupBy("size_band", "first_month", "length").agg(
        F.count("*").alias("accounts"), F.max("last_month").alias("last_month")
    )
    has_ended = add_months("first_month", "length") <= col("latest_month")
    is_last_month = col("tenure") == col("length")
    risk_table = (
        with_month_bounds(stay_counts, earliest="first_month", latest="last_month")
        .filter(col("first_month") > col("earliest_month"))
        .withColumn("tenure", explode(sequence(lit(1), "length")))
        .filter(has_ended | ~is_last_month)
        .groupBy("size_band", "tenure")
        .agg(
            F.sum("accounts").alias("at_risk"),
            total("accounts", is_last_month).alias("ended"),
        )
    )
    cumulative_window = Window.partitionBy("size_band").orderBy("tenure")
    return risk_table.withColumn(
        "survival", product(1 - safe_divide("ended", "at_risk")).over(cumulative_window)
    )


def organization_retention(occupancy: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute next-month retention at organization level, so moves within an organization do not count as churn.

    ``accounts`` maps accounts to organizations. An unmapped account is treated as its own organization.
    """
    desks, next_desks = col("desks"), col("later")
    activity = (
        with_organization_key(active_months(occupancy), accounts)
        .groupBy(*ORGANIZATION_KEYS, "month")
        .agg(F.sum(desks).alias("desks"))
        .withColumn("later", null_to_zero(next_month_value("desks", ORGANIZATION_KEYS)))
    )
    retention = activity.groupBy("month").agg(
        F.count("*").alias("organizations"),
        count_if(next_desks == 0).alias("lost_organizations"),
        F.sum(desks).alias("desks"),
        safe_divide(F.sum(least(desks, next_desks)), F.sum(desks)).alias(
            "gross_retention"
        ),
        safe_divide(F.sum(next_desks), F.sum(desks)).alias("net_retention"),
    )
    return (
        with_month_bounds(retention)
        .filter(col("month") < col("latest_month"))
        .select(retention.columns)
    )


def size_band_projection(occupancy: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Project the distribution of current accounts across size bands for each upcoming month.

    Uses a Markov chain fitted to the observed transitions. A band with no observed outgoing
    transitions is treated as an absorbing state.
    """
    transitions = with_month_bounds(
        active_months(occupancy)
        .withColumn("later", null_to_zero(next_month_value("desks", ["account_uuid"])))
        .groupBy(
            "month",
            size_band(col("desks"), PROJECTION_BANDS).alias("band"),
            size_band(col("later"), PROJECTION_BANDS).alias("next_band"),
        )
        .count()
    )
    # Safe to collect: there are at most two rows per pair of bands.
    count_rows = (
        transitions.groupBy(col("month") == col("latest_month"), "band", "next_band")
        .sum("count")
        .collect()
    )
    bands = list(PROJECTION_BANDS)
    account_counts = np.zeros(len(bands))
    transition_counts = np.zeros((len(bands), len(bands)))
    for is_latest, band, next_band, count in count_rows:
        if is_latest:
            account_counts[bands.index(band)] += count
        else:
            transition_counts[bands.index(band), bands.index(next_band)] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    projection = [
        {"months_ahead": horizon, "size_band": band, "expected_accounts": expected}
        for horizon in range(months_ahead + 1)
        for band, expected in zip(
            bands,
            account_counts @ np.linalg.matrix_power(transition_matrix, horizon),
            strict=True,
        )
    ]
    return occupancy.sparkSession.createDataFrame(
        pa.Table.from_pylist(projection),
        "months_ahead int, size_band string, expected_accounts double",
    )
