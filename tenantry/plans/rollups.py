"""Incrementally maintained monthly summary tables."""

from pyspark.sql import DataFrame, SparkSession

from tenantry.sources.merging import MergeOnReadTable, Transform
from tenantry.sources.tables import ProgressMarker, Table


class MonthlyRollup:
    """A ``summary`` table at ``path`` backed by an additive ``details`` table, both partitioned by month.

    Clamped sums and distinct counts cannot be updated from their previous values alone, so they are
    recomputed from the details. ``combine`` aggregates existing and new detail rows, and ``summarize``
    derives a month's summary rows from them. Only the partitions affected by an increment are read or written.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Transform, summarize: Transform
    ):
        self.summary = Table(spark, path, "month")
        self.details = Table(spark, f"{path}_details", "month")
        self._combine = combine
        self._summarize = summarize

    def absorb(self, increment: DataFrame, marker: ProgressMarker) -> None:
        """Merge ``increment`` into the details, unless they have already reached ``marker``, and refresh the summary."""
        # A previous call may have failed between the details write and the summary write.
        self._refresh_summary()
        self.details.merge(
            increment,
            lambda existing, incoming: self._combine(existing.unionByName(incoming)),
            marker,
        )
        self._refresh_summary()

    def _refresh_summary(self) -> None:
        marker = self.details.mark
        if marker is not None and not self.summary.has_reached(marker):
            self.summary.replace_partitions(
                self._summarize(self.details.read_last_write()), marker
            )


class StreamingRollup:
    """A variant of :class:`MonthlyRollup` for streaming micro-batches, with one summary row per value of ``keys``.

    Each batch appends only its own detail rows, and the summary rows for the affected keys are recomputed
    from the details. The summary has one row per month and place, so it is stored as a single small file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        combine: Transform,
        summarize: Transform,
    ):
        self.summary = Table(spark, path)
        self.details = MergeOnReadTable(spark, f"{path}_details", combine, "month")
        self._keys = keys
        self._summarize = summarize

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of detail rows. After a failure, the same batch must be replayed."""
        if self.summary.has_reached(batch_id):
            return
        self.details.merge(self.details.combine(batch), batch_id)
        affected_keys = (
            self.details.changes.read_last_write().select(self._keys).distinct()
        )
        details = self.details.changes.read_written_partitions().join(
            affected_keys, self._keys, "left_semi"
        )
        summary_rows = self._summarize(self.details.combine(details))
        if self.summary.exists():
            summary_rows = summary_rows.unionByName(
                self.summary.read().join(affected_keys, self._keys, "left_anti")
            )
        self.summary.replace(summary_rows.hint("rebalance"), batch_id)
