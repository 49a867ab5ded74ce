"""Incrementally update the monthly sales table from newly loaded transactions."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenantry.functions.months import utc_timestamp_ntz
from tenantry.plans.rollups import MonthlyRollup
from tenantry.sales.netting import (
    to_movements,
    net_by_account,
    get_attributed_bookings,
    aggregate_net_sales,
)
from tenantry.sources.storage import materialize_with_metrics, new_temp_path
from tenantry.sources.warehouse import Warehouse

# Load-time cutoffs that split the initial backfill into batches, so no single run processes all the data.
CATCH_UP_CUTOFFS = (datetime(2019, 1, 1, tzinfo=UTC), datetime(2019, 6, 1, tzinfo=UTC))

_INPUT_TABLES = ("desk_transactions", "dim_location")
_KEYS = ["month", "region"]


def merge_new_sales(
    spark: SparkSession, source: str, output: str, until: datetime | None = None
) -> DataFrame:
    """Merge the transactions loaded since the last run, and before ``until``, into ``monthly_sales``.

    Late-arriving rows update the month they were booked in. The load-time watermark is committed
    with the data, so an interrupted run is safe to retry. While the ledger is still loading,
    set ``until`` to a time before which it is complete. Returns the table.
    """
    return _merge(Warehouse(spark, source).verified(*_INPUT_TABLES), output, until)


def sales_incremental_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stops: Sequence[datetime] = CATCH_UP_CUTOFFS,
) -> DataFrame:
    """Update ``monthly_sales`` in batches: one per cutoff in ``stops``, then one for the remaining rows."""
    warehouse = Warehouse(spark, source).verified(*_INPUT_TABLES)
    output = output or new_temp_path(spark, "sales")
    for until in stops:
        _merge(warehouse, output, until)
    return _merge(warehouse, output, None)


def _merge(warehouse: Warehouse, output: str, until: datetime | None) -> DataFrame:
    rollup = MonthlyRollup(
        warehouse.spark, f"{output}/monthly_sales", _combine, _summarize
    )
    loaded_at = col("loaded_at")
    watermark = rollup.details.mark
    transactions = warehouse.transactions
    if watermark:
        transactions = transactions.filter(
            loaded_at > utc_timestamp_ntz(datetime.fromisoformat(watermark))
        )
    if until:
        transactions = transactions.filter(loaded_at < utc_timestamp_ntz(until))
    moves = to_movements(
        get_attributed_bookings(transactions, warehouse.locations), *_KEYS, loaded_at
    )
    increment, metrics = materialize_with_metrics(
        _combine(moves), latest=F.max(loaded_at).cast("string")
    )
    # With no new rows, the watermark is unchanged. The empty string sorts before any timestamp.
    rollup.absorb(increment, metrics["latest"] or watermark or "")
    return rollup.summary.read()


def _combine(moves: DataFrame) -> DataFrame:
    return net_by_account(moves, _KEYS, F.max("loaded_at").alias("loaded_at"))


def _summarize(nets: DataFrame) -> DataFrame:
    return aggregate_net_sales(nets, _KEYS, F.max("loaded_at").alias("last_loaded_at"))
