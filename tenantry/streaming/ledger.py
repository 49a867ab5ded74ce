"""Streaming jobs that consume the booking ledger."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, to_date, when, window

from tenantry.functions.measures import safe_divide, total
from tenantry.functions.months import month_start
from tenantry.operators.joins import filter_not_null
from tenantry.operators.ranking import first_per_group
from tenantry.plans.rollups import StreamingRollup
from tenantry.sales.goals import with_regional_goal
from tenantry.sales.netting import (
    MOVE_OUT,
    to_movements,
    net_by_account,
    get_attributed_bookings,
    aggregate_net_sales,
)
from tenantry.sources.merging import MergeOnReadTable
from tenantry.streaming.job import StatefulStreamJob, StreamJob

_LEDGER_TABLE = "desk_transactions"


def deduplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by transaction ID, with no time limit. The state holds one ID per transaction.

    Streaming deduplication has no map-side combine, so all copies of a heavily duplicated row would
    be shuffled to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["transaction_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return transactions_df.mapInArrow(
        deduplicate_batches, transactions_df.schema
    ).dropDuplicates(["transaction_id"])


class TransactionIngest(StatefulStreamJob):
    """Appends deduplicated transactions enriched with their region, and quarantines incomplete ones."""

    name = "transactions"
    dimensions = ("dim_location",)

    def stream(self) -> DataFrame:
        return deduplicate_transactions(self.arriving(_LEDGER_TABLE))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome = (
            when(col("date_reserved_local").isNull(), "no_date")
            .when(col("account_uuid").isNull(), "no_account")
            .when(col("known").isNull(), "no_location")
            .when(col("desks_changed").isNull(), "no_desks")
            .otherwise("ok")
        )
        regions_df = self.inputs.locations.select(
            "location_uuid", "region", lit(True).alias("known")
        )
        validated_df = batch_df.join(regions_df, "location_uuid", "left").select(
            *batch_df.columns,
            "region",
            month_start("date_reserved_local").alias("month"),
            outcome.alias("outcome"),
        )
        self.table(self.name, "month").append(
            validated_df.filter(col("outcome") == "ok"), batch_id
        )
        self.table(f"{self.name}_quarantine").append(
            validated_df.filter(col("outcome") != "ok"), batch_id
        )

    def result(self) -> DataFrame:
        transactions_df = (
            self.table(self.name)
            .read()
            .unionByName(self.table(f"{self.name}_quarantine").read())
        )
        return transactions_df.select(
            "transaction_id",
            "month",
            "account_uuid",
            "region",
            "desks_changed",
            "outcome",
        )


class AccountBalances(StatefulStreamJob):
    """Maintains each account's net desks and latest action, even when bookings arrive out of order."""

    name = "account_balances"
    output_mode = "update"

    @property
    def balances(self) -> MergeOnReadTable:
        """The latest record for each account, with the ``batch`` that last updated it."""
        path = f"{self.output}/{self.name}"
        return MergeOnReadTable(
            self.spark,
            path,
            lambda df: first_per_group(df, ["account_uuid"], [desc("batch")]),
        )

    def stream(self) -> DataFrame:
        latest_booking = F.max(
            struct(
                "date_reserved_local", "transaction_id", "account_name", "action_type"
            )
        )
        bookings_df = filter_not_null(
            self.arriving(_LEDGER_TABLE), "account_uuid", "date_reserved_local"
        )
        return (
            deduplicate_transactions(
                bookings_df.drop("location_uuid", "transfer_type", "loaded_at")
            )
            .groupBy("account_uuid")
            .agg(
                latest_booking["account_name"].alias("account_name"),
                latest_booking["action_type"].alias("last_action"),
                count("*").alias("transactions"),
                total("desks_changed").alias("net_desks"),
                F.min("date_reserved_local").alias("first_reserved"),
                latest_booking["date_reserved_local"].alias("last_reserved"),
            )
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.balances.merge(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint")).hint(
                "rebalance"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.balances.read().drop("batch")


@dataclass
class MoveOutAlerts(StatefulStreamJob):
    """Upserts an alert for each seven-day sliding window in which a location lost at least ``desks`` desks."""

    name = "move_out_alerts"
    output_mode = "update"

    desks: int = 20

    def stream(self) -> DataFrame:
        move_outs_df = filter_not_null(
            self.arriving(_LEDGER_TABLE), "location_uuid", "date_reserved_local"
        ).filter((col("action_type") == MOVE_OUT) & (col("desks_changed") < 0))
        windowed_df = (
            deduplicate_transactions(
                move_outs_df.select(
                    "transaction_id",
                    "location_uuid",
                    "date_reserved_local",
                    "desks_changed",
                )
            )
            .groupBy("location_uuid", window("date_reserved_local", "7 days", "1 day"))
            .agg(
                count("*").alias("move_outs"),
                (-F.sum("desks_changed")).alias("desks_lost"),
            )
            .select(
                "location_uuid",
                to_date("window.start").alias("window_start"),
                "move_outs",
                "desks_lost",
            )
        )
        # Losses increase monotonically, so an alert can be updated but is never retracted.
        return windowed_df.filter(col("desks_lost") >= self.desks)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = batch_df.withColumn("month", month_start("window_start"))
        self.table(self.name, "month").upsert(
            alerts_df, ["location_uuid", "window_start"], batch_id
        )

    def result(self) -> DataFrame:
        return self.table(self.name).read().drop("month")


class SalesVsGoal(StreamJob):
    """Tracks each region's monthly sales against its goal, updating them as late transactions arrive."""

    name = "sales_vs_goal"
    dimensions = ("dim_location", "desk_sales_goals")
    _keys = ("region", "month")

    def stream(self) -> DataFrame:
        return self.arriving(_LEDGER_TABLE)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = list(self._keys)
        rollup = StreamingRollup(
            self.spark,
            f"{self.output}/{self.name}",
            keys,
            lambda df: net_by_account(df, keys),
            self._against_goal,
        )
        rollup.absorb(
            to_movements(
                get_attributed_bookings(batch_df, self.inputs.locations), *self._keys
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table(self.name).read()

    def _against_goal(self, account_nets_df: DataFrame) -> DataFrame:
        sales_df = with_regional_goal(
            aggregate_net_sales(account_nets_df, self._keys), self.inputs.goals
        )
        return sales_df.withColumn(
            "sales_perc_to_goal", safe_divide("total_desk_sales", "sales_goal")
        ).drop("total_desk_sales")
