"""Sharding by contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every column, so each shard, file and row group
covers a narrow range of each column, and a filter on any of them can skip most files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from tenantry.llm.expressions import let, stash_columns
from tenantry.llm.ordering import with_running_totals


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    size: str | None = None,
    tiebreak: str = "doc_id",
    bits: int = 6,
) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` (zero-based) and ``slot`` (zero-based row number within the shard).

    Each dimension is split into at most ``2 ** bits`` quantile buckets. Shard row counts differ by at
    most one. If ``size`` names an integer column, shards are balanced by its sum instead, and each
    deviates from an even split by at most the largest row's size.

    Null dimensions fall in the lowest bucket, and null sizes count as 0. Rows in the same cell are
    ordered by ``tiebreak`` and split like any others, so a skewed cell spans tasks and shards. Duplicate
    rows get distinct slots. Some shards are empty if there are fewer rows than shards. Existing
    ``curve``, ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 63:
        raise ValueError(
            "at least one shard and from 1 to 62 bits in all dimensions together are needed"
        )
    indexed_df, original_columns = stash_columns(
        df,
        hilbert_index(
            [_quantile_bucket(df, name, bits) for name in dimensions], bits
        ).alias("curve"),
        col(tiebreak).alias("tiebreak"),
        (greatest(col(size), lit(0)) if size else lit(1)).cast("long").alias("weight"),
    )
    sort_keys = ["curve", "tiebreak", "weight"]
    ranked_df, totals = with_running_totals(
        indexed_df, sort_keys, rank=lit(1), before=col("weight")
    )
    doubled_midpoint = "(2 * CAST(before AS DECIMAL(20)) + weight)"
    shard = expr(
        f"least({doubled_midpoint} * {shards} DIV {2 * max(totals['before'], 1)}, {shards - 1})"
    )
    sharded_df = ranked_df.withColumn("shard", shard.cast("int"))
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("rank").alias("first"))
    new_columns = {
        "curve": col("curve"),
        "shard": col("shard"),
        "slot": col("rank") - col("first"),
    }
    passthrough = [
        column
        for name, column in zip(df.columns, original_columns, strict=True)
        if name.lower() not in new_columns
    ]
    return sharded_df.join(broadcast(shard_offsets), "shard").select(
        *passthrough, *(value.alias(name) for name, value in new_columns.items())
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous range of slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min`` and ``max``, which readers use for pruning."""
    ranges = [
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *ranges)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a cell in a hypercube of side ``2 ** bits`` (Skilling, 2004)."""
    n_dims = len(coordinates)

    def rotate_axes(axes: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if this step's axis has its bit set; otherwise swap their lower bits."""
        axis = step % n_dims
        bit = call_function(
            "shiftleft", lit(1).cast("long"), bits - 1 - (step / n_dims).cast("int")
        )
        is_set = axes[axis].bitwiseAND(bit) != 0
        xor_mask = when(is_set, bit - 1).otherwise(
            axes[0].bitwiseXOR(axes[axis]).bitwiseAND(bit - 1)
        )

        def apply_mask(value: Column, index: Column) -> Column:
            return when(
                (index == 0) | ((index == axis) & ~is_set), value.bitwiseXOR(xor_mask)
            ).otherwise(value)

        return transform(axes, apply_mask)

    def interleave_bits(axes: Column) -> Column:
        return sum(
            shiftleft(
                shiftright(axes[axis], bit).bitwiseAND(1),
                bit * n_dims + n_dims - 1 - axis,
            )
            for bit in range(bits)
            for axis in range(n_dims)
        )

    cell = array(*(coordinate.cast("long") for coordinate in coordinates))
    gray_code = let(
        aggregate(sequence(lit(0), lit(bits * n_dims - 1)), cell, rotate_axes),
        interleave_bits,
    )
    shifts = lit([1, 2, 4, 8, 16, 32])
    return aggregate(
        shifts,
        gray_code,
        lambda acc, shift: acc.bitwiseXOR(call_function("shiftright", acc, shift)),
    )


def _quantile_bucket(df: DataFrame, col_name: str, bits: int) -> Column:
    """Return a column's order-preserving quantile bucket from exact counts. Collects one boundary per bucket."""
    counts = df.select(col(col_name).alias("value")).groupBy("value").count()
    ranked_df, totals = with_running_totals(counts, ["value"], before=col("count"))
    bucket = floor(
        (col("before") + col("count") / 2) / max(totals["before"], 1) * 2**bits
    ).alias("level")
    bounds = (
        ranked_df.filter(col("value").isNotNull())
        .groupBy(bucket)
        .agg(F.min("value"))
        .collect()
    )

    def binary_search(buckets: list[tuple]) -> Column:
        if len(buckets) == 1:
            return lit(buckets[0][0])
        mid = len(buckets) // 2
        return when(
            col(col_name) >= lit(buckets[mid][1]), binary_search(buckets[mid:])
        ).otherwise(binary_search(buckets[:mid]))

    return binary_search([(0, None), *sorted(bounds, key=lambda bound: bound.level)])
