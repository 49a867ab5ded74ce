"""Streaming occupancy per location, computed from the two snapshot feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tenantry.functions.measures import safe_divide
from tenantry.operators.joins import filter_not_null
from tenantry.plans.rollups import StreamingRollup
from tenantry.streaming.job import StreamJob

_KEYS = ["month", "location_uuid"]


class LocationOccupancy(StreamJob):
    """Maintains each location's monthly occupancy from independent capacity and rental streams.

    The streams are unioned and aggregated rather than joined, so neither waits for the other.
    """

    name = "location_occupancy"

    def stream(self) -> DataFrame:
        capacity_df = self.arriving("snapshot_desks").select(
            *_KEYS, col("capacity").alias("desk_cap")
        )
        occupied_df = self.arriving("snapshot_occupied_desks").select(
            *_KEYS, "account_uuid", col("real_capacity").alias("desk_occ")
        )
        return filter_not_null(
            capacity_df.unionByName(occupied_df, allowMissingColumns=True), *_KEYS
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        StreamingRollup(
            self.spark,
            f"{self.output}/{self.name}",
            _KEYS,
            _aggregate_by_account,
            _aggregate_by_location,
        ).absorb(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table(self.name).read()


def _aggregate_by_account(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS, "account_uuid").agg(
        F.sum("desk_cap").alias("desk_cap"), F.sum("desk_occ").alias("desk_occ")
    )


def _aggregate_by_location(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy(*_KEYS).agg(
        F.sum("desk_cap").alias("desk_cap"),
        F.sum("desk_occ").alias("desk_occ"),
        safe_divide(F.sum("desk_occ"), F.sum("desk_cap")).alias("occ_perc"),
        count("account_uuid").alias("accounts_count"),
    )
