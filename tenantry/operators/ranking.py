"""Ranking and row numbering without shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tenantry.sources.storage import materialize

# monotonically_increasing_id() stores a row's position within its partition in these low bits.
_POSITION_MASK = (1 << 33) - 1


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so even a very large group shuffles
    at most ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group sorted by ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1).drop("position")


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_col``. The order is arbitrary unless ``order_by`` is given.

    Rows are numbered within each partition and offset by the row count of the preceding partitions.
    The input is materialized first so that task retries assign the same numbers.
    """
    indexed = materialize(df.orderBy(*order_by) if order_by else df).withColumns(
        {
            "_partition": spark_partition_id(),
            output_col: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
        }
    )
    row_counts = dict(indexed.groupBy("_partition").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_partition"
    )
    return indexed.withColumn(output_col, partition_offset + col(output_col)).drop(
        "_partition"
    )
