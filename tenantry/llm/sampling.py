"""Size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``key`` hashes, independent of partitioning.

    The hash threshold is computed from the key alone to avoid sorting wide rows that will not be sampled.
    """
    key_hash = xxhash64(key)
    threshold = (
        df.select(key_hash.alias("rank"))
        .orderBy("rank")
        .limit(max_rows)
        .agg(F.max("rank"))
        .first()[0]
    )
    return (
        df.filter(key_hash <= lit(threshold).cast("long"))
        .orderBy(key_hash)
        .limit(max_rows)
    )
