"""Join helpers for specific null semantics and skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_not_in(df: DataFrame, column: str, other_df: DataFrame) -> DataFrame:
    """Apply SQL ``NOT IN`` against the same column of ``other_df``; any null there excludes every row.

    Intended for low-cardinality columns such as months. The distinct values are collected into an
    array and used in a filter, which, unlike an anti join, allows partition pruning.
    """
    excluded_values = (
        other_df.select(column)
        .distinct()
        .agg(collect_list(struct(column))[column])
        .scalar()
    )
    return df.filter(~array_contains(excluded_values, col(column)))


def skew_safe_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``df``, which may be skewed on ``key``, to ``lookup_df``, which must be unique on it.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from an
    exchange, which a lookup just grouped by the join key does not. Null-safe equality uses a different
    partitioning and forces that exchange. As a result, null keys match each other.
    """
    joined = df.join(
        lookup_df.withColumnRenamed(key, "_entry"),
        col(key).eqNullSafe(col("_entry")),
        "left",
    )
    return joined.drop("_entry")


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-group ``aggregates`` to each row. Unlike a window, this avoids shuffling a whole group to one task."""
    return skew_safe_lookup(df, df.groupBy(key).agg(*aggregates), key)


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: dict[str, str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row has a null-safe key match in ``other_df``.

    ``on`` maps columns of ``df`` to columns of ``other_df``. The right side's join keys are
    deduplicated first, so its duplicates cause neither fan-out nor skew.
    """
    keys = other_df.select(
        *(col(right_col).alias(left_col) for left_col, right_col in on.items())
    ).distinct()
    lookup_df = keys.select(struct(*on).alias("_key"), lit(True).alias(flag_col))
    return (
        skew_safe_lookup(df.withColumn("_key", struct(*on)), lookup_df, "_key")
        .drop("_key")
        .fillna({flag_col: False})
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id_col: str,
    preprocess: Callable[[DataFrame], DataFrame] = lambda matched_df: matched_df,
) -> DataFrame:
    """Left-join ``df`` to lookup rows that are wide, non-unique on ``key`` or expensive to preprocess.

    ``preprocess`` receives only matched lookup rows, once each, and must pass through extra columns.
    ``df`` is salted by ``row_id_col`` and each lookup row is replicated only to the salts that need it,
    spreading a hot key across all tasks. AQE would miss this skew because it measures the join's
    narrow input rows rather than its wide output rows.
    """
    salted = df.withColumn("_salt", salt_column(df, row_id_col))
    salts_by_key = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    replicated_lookup = preprocess(lookup_df.join(salts_by_key, key)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def salt_column(df: DataFrame, row_id_col: str) -> Column:
    """Return a deterministic, evenly distributed salt with as many buckets as there are shuffle partitions."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(row_id_col), lit(num_buckets))
