"""Helpers for building complex per-row expressions from built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    floor,
    inline_outer,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is reused or referenced in lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes. ``combine`` must be associative.

    This avoids appending element by element, which would copy the array each time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan_array(items: Column) -> Column:
        max_exponent = floor(log2(size(items) + 1)).cast("int")
        return aggregate(sequence(lit(0), max_exponent), items, scan_step)

    return let(values, scan_array)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` through a generator so that Spark cannot inline them into later filters or lambdas."""
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline_outer(array(struct(*fields))))


def stash_columns(
    df: DataFrame, *working_cols: Column | str
) -> tuple[DataFrame, list[Column]]:
    """Append ``working_cols`` and give the original columns temporary names to avoid collisions.

    Returns the new DataFrame and the aliased columns that restore the original names.
    """
    temp_names = [f"_column_{i}" for i in range(len(df.columns))]
    extended_df = df.select("*", *working_cols)
    restore_cols = [
        col(temp_name).alias(original_name)
        for temp_name, original_name in zip(temp_names, df.columns, strict=True)
    ]
    return (
        extended_df.toDF(*temp_names, *extended_df.columns[len(temp_names) :]),
        restore_cols,
    )


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression in ``text``."""
    return regexp_count(text, lit(pattern)).cast("long")
