"""Checkpointing of a long job's intermediate results to shared cluster storage."""

from pyspark.sql import DataFrame

from tenantry.session import temporary_defaults
from tenantry.sources.storage import materialize_as_files

# A step's shuffle files are no longer needed once its result is checkpointed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Compute ``rows`` once into Parquet files under ``spark.checkpoint.dir``, which outlive any executor."""
    with temporary_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_files(df)
