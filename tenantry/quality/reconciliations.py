"""Reconciliation checks between sources that should be consistent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit, to_date, when

from tenantry.functions.measures import null_to_zero, total
from tenantry.functions.months import month_start
from tenantry.occupancy.facts import filter_opening_rows
from tenantry.operators.joins import filter_not_null
from tenantry.sales.netting import MOVE_OUT


def snapshot_fact_reconciliation(offered: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Return reservables whose capacity differs between the snapshot and the fact table, for months present in both."""
    keys = ["month", "location_uuid", "reservable_uuid"]

    def select_capacity(df: DataFrame, alias: str) -> DataFrame:
        monthly = filter_not_null(df, *keys).withColumn("month", month_start("month"))
        return monthly.select(*keys, null_to_zero("capacity").alias(alias))

    snapshot = select_capacity(offered, "snapshot_capacity")
    fact = select_capacity(filter_opening_rows(occupancy), "fact_capacity")
    # Each side has few distinct months. Broadcast them to filter out non-overlapping months before the shuffle.
    combined = snapshot.join(
        broadcast(fact.select("month").distinct()), "month", "left_semi"
    ).unionByName(
        fact.join(broadcast(snapshot.select("month").distinct()), "month", "left_semi"),
        allowMissingColumns=True,
    )
    snapshot_capacity = col("snapshot_capacity")
    fact_capacity = col("fact_capacity")
    issue = when(fact_capacity.isNull(), "only_snapshot").when(
        snapshot_capacity.isNull(), "only_fact"
    )
    return (
        combined.groupBy(keys)
        .agg(
            F.sum(snapshot_capacity).alias("snapshot_capacity"),
            F.sum(fact_capacity).alias("fact_capacity"),
        )
        .filter(~snapshot_capacity.eqNullSafe(fact_capacity))
        .withColumn("issue", issue.otherwise("capacity_differs"))
    )


def churn_ledger_reconciliation(churn: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the locations and months where the churn fact table and the ledger's move-outs differ.

    ``open_difference`` is a running total per location, so pure timing differences net to zero.
    """
    recorded_churn = churn.select("month", "location_uuid", "real_capacity")
    move_outs = transactions.filter(col("action_type") == MOVE_OUT).select(
        to_date("date_reserved_local").alias("month"), "location_uuid", "desks_changed"
    )
    return (
        filter_not_null(
            recorded_churn.unionByName(move_outs, allowMissingColumns=True),
            "month",
            "location_uuid",
        )
        .groupBy(month_start("month").alias("month"), "location_uuid")
        .agg(
            total("real_capacity").alias("churn_desks"),
            (-total("desks_changed")).alias("ledger_desks"),
        )
        .withColumn("difference", col("churn_desks") - col("ledger_desks"))
        .filter(col("difference") != 0)
        .withColumn(
            "open_difference",
            F.sum("difference").over(
                Window.partitionBy("location_uuid").orderBy("month")
            ),
        )
    )


def overbooked_reservables(occupied: DataFrame, offered: DataFrame) -> DataFrame:
    """Return reservables that are rented while not on offer, to multiple accounts, or over capacity."""
    keys = ["month", "reservable_uuid"]
    rented = (
        filter_not_null(occupied, *keys)
        .groupBy(keys)
        .agg(
            total("real_capacity").alias("occupied"),
            count_distinct("account_uuid").alias("accounts"),
        )
    )
    listed = offered.groupBy(keys).agg(
        F.max("capacity").cast("bigint").alias("capacity"), lit(True).alias("listed")
    )
    issue = (
        when(col("listed").isNull(), "not_offered")
        .when(col("accounts") > 1, "several_accounts")
        .when(col("occupied") > col("capacity"), "over_capacity")
    )
    return filter_not_null(
        rented.join(listed, keys, "left").withColumn("issue", issue), "issue"
    ).drop("listed")
