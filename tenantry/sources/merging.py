"""Keyed merge-on-read tables that write only the changed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenantry.sources.tables import ProgressMarker, Table

Transform = Callable[[DataFrame], DataFrame]

# Compaction is not worthwhile below this number of writes, regardless of their size.
MIN_WRITES_TO_COMPACT = 4


class MergeOnReadTable:
    """A table that appends changes and applies ``combine`` on read to get the current row for each key.

    ``combine`` must preserve the columns and give the same result on partially combined input. The
    table is compacted only when the accumulated changes are as large as the base data, so the amortized
    cost of a batch is proportional to its size, regardless of key distribution.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Transform,
        partition_by: str | None = None,
    ):
        self.changes = Table(spark, path, partition_by)
        self.combine = combine

    def merge(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Append ``df``, compacting first if needed. Do nothing if the table has already reached ``mark``."""
        if self.changes.has_reached(mark):
            return
        sizes = self.changes.write_sizes()
        if len(sizes) >= MIN_WRITES_TO_COMPACT and sum(sizes) >= 2 * max(sizes):
            self.changes.replace(self.read())
        self.changes.append(df, mark)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.combine(self.changes.read())
