"""Global running totals computed without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, spark_partition_id

from tenantry.llm.staging import checkpoint_to_parquet


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **weights: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive running total, ordered by ``order_by``, for each named integer column in ``weights``.

    Also returns the grand totals. Rows are range-partitioned and checkpointed so that a retried task
    sees the same range. Only the per-partition sums are collected to the driver.
    """
    partitioned = checkpoint_to_parquet(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sum_rows = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .collect()
    )
    partition_sums = {row["_range"]: row for row in sum_rows}
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns, totals = {}, {}
    for name, weight in weights.items():
        subtotals = (
            partition_sums[index][name] if index in partition_sums else 0
            for index in range(max(partition_sums, default=0) + 1)
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        partition_offset = get(
            expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
        )
        columns[name] = partition_offset + F.sum(weight).over(running_window) - weight
    return partitioned.withColumns(columns).drop("_range"), totals
