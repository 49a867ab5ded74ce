"""Deduplication with occurrence counts, optimized for wide rows that are mostly unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tenantry.sources.storage import materialize

# Maximum number of 64-bit words in the Bloom filter of duplicate rows, regardless of table size.
_FILTER_WORDS = 2**18


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. Nulls compare equal. Scans ``df`` three times.

    The first pass shuffles only row hashes and builds a Bloom filter from the duplicated ones. Rows
    that miss the filter are guaranteed unique and skip the shuffle, preserving the clustering that helps
    compression. The rest are grouped by value, so hash collisions or a saturated filter cannot affect counts.
    """
    hashed = df.withColumn("_hash", xxhash64(*df.columns))
    word_index, bit_mask = _bloom_filter_position(col("_hash"))
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    bloom = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    probed = hashed.join(broadcast(bloom), word_index == col("_word"), "left")
    maybe_duplicate = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    counts = materialize(
        probed.filter(maybe_duplicate)
        .groupBy(df.columns)
        .agg(count("*").alias("copies"))
    )
    return counts.unionByName(
        probed.filter(~maybe_duplicate).select(*df.columns, lit(1).alias("copies"))
    )


def _bloom_filter_position(row_hash: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and the mask of its three bits in that word."""
    bit_indexes = (
        shiftright(row_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), index)
        for index in bit_indexes
    )
    return pmod(row_hash, lit(_FILTER_WORDS)), first.bitwiseOR(second).bitwiseOR(third)
