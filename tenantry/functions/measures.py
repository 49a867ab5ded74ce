"""Sums and ratios with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

_MILLION = 1_000_000.0


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(numerator, denominator)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def positive_part(value: Column | str) -> Column:
    """Return ``value`` if it is positive, otherwise zero."""
    return greatest(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning zero if there are no non-null values."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return null_to_zero(F.sum(value))


def floored_sum(value: Column) -> Column:
    """Sum doubles after flooring each to six decimal places.

    Uses fixed-point arithmetic, so the result does not depend on row order.
    """
    return (
        total(floor(value * _MILLION).cast("decimal(38,0)")).cast("double") / _MILLION
    )


def deterministic_sum(column: str) -> Column:
    """Sum ``column`` as a double, returning null if there are no non-null values. Intended for small groups.

    Values are added in ascending order, so results are bitwise identical across runs.
    """
    return expr(
        f"reduce(sort_array(collect_list({column})), double(NULL), (so_far, x) -> nvl(so_far, 0) + x)"
    )
