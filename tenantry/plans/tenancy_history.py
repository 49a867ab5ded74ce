"""Maintain the tenancy history (SCD Type 2) of each reservable in monthly increments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, collect_set, when

from tenantry.functions.months import shift_month
from tenantry.occupancy.facts import filter_to_month, filter_since_month
from tenantry.occupancy.reservables import (
    advance_tenancies,
    get_occupied_months,
    roll_back_tenancies,
    build_tenancies,
)
from tenantry.sources.storage import materialize_with_metrics, new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse


def tenancy_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge all unprocessed months into ``tenancy_history`` and return the table.

    The initial load scans the fact table once, backfills all months except the latest, then merges the latest.
    The table is partitioned by ``valid_to``, so merging a month rewrites only the open tenancies and adds the
    newly closed ones. Months already merged are skipped.
    """
    history = Table(
        spark,
        f"{output or new_temp_path(spark, 'tenancies')}/tenancy_history",
        "valid_to",
    )
    occupancy = Warehouse(spark, source).verified("bom_eom_occ_cap").occupancy
    watermark = history.mark
    if watermark:
        occupancy = filter_since_month(
            occupancy, shift_month(date.fromisoformat(watermark), 1)
        )
        months = sorted(
            month
            for (month,) in get_occupied_months(occupancy)
            .select("month")
            .distinct()
            .collect()
        )
        pending = {
            month: get_occupied_months(filter_to_month(occupancy, month))
            for month in months
        }
    else:
        pending = _backfill_earlier_months(history, occupancy)
    for month, occupied in pending.items():
        updated = advance_tenancies(history.read(partitions=[None]), occupied, month)
        history.replace_partitions(updated, month.isoformat(), rebalance=False)
    return history.read()


def _backfill_earlier_months(
    history: Table, occupancy: DataFrame
) -> dict[date, DataFrame]:
    """Backfill all months except the latest. Returns the latest month, if any, mapped to its occupied reservables."""
    # The second-latest month is either the last or the second-to-last month of some tenancy.
    max_penultimate_month = F.max(when(col("months") > 1, add_months("month", -1)))
    tenancies, metrics = materialize_with_metrics(
        build_tenancies(occupancy),
        ends=collect_set("month"),
        before_end=max_penultimate_month,
    )
    months = sorted({*metrics["ends"], metrics["before_end"]} - {None})
    cutoff_month = max(months[:-1], default=None)
    history.replace(
        roll_back_tenancies(tenancies, cutoff_month),
        cutoff_month.isoformat() if cutoff_month else None,
    )
    return {
        month: filter_to_month(tenancies, month).withColumn(
            "peak_desks", col("last_desks")
        )
        for month in months[-1:]
    }
