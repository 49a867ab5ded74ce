"""Fuzzy string joins that avoid an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    xxhash64,
)


def join_within_one_edit(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Join rows whose keys have a Levenshtein distance of at most 1, adding a ``distance`` column.

    Such keys become equal after deleting at most one character from each, so candidates come from
    an equi-join on deletion variants. Keys are deduplicated first, and few distinct keys can share
    a variant: one per position and character. The candidate join shuffles only hashes; matches are
    then verified against the actual keys. Each side is scanned twice and must not share column
    names with the other.
    """
    candidate_pairs = (
        _generate_deletion_variants(left, left_key, "_left")
        .join(_generate_deletion_variants(right, right_key, "_right"), "_form")
        .select("_left", "_right")
        .distinct()
    )
    return (
        candidate_pairs.join(right, col("_right") == xxhash64(right_key))
        .join(left, col("_left") == xxhash64(left_key))
        .withColumn("distance", levenshtein(left_key, right_key, 1))
        .filter(col("distance") >= 0)
        .drop("_left", "_right")
    )


def _generate_deletion_variants(df: DataFrame, key: str, hash_col: str) -> DataFrame:
    """Return one hashed variant per distinct key and deletion position; deleting past the end keeps the key as is."""
    keys = (
        df.filter(col(key).isNotNull())
        .select(key)
        .distinct()
        .withColumn(hash_col, xxhash64(key))
    )
    positions = keys.withColumn("_position", explode(sequence(lit(1), length(key) + 1)))
    return positions.select(
        hash_col, xxhash64(overlay(key, lit(""), "_position", 1)).alias("_form")
    )
