"""Base classes for streaming jobs: file sources, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenantry.session import ROCKSDB_STATE_STORE_CONF, temporary_defaults
from tenantry.sources.schemas import SCHEMAS
from tenantry.sources.storage import materialize
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse


@dataclass
class StreamJob(ABC):
    """Streams files from ``<arrivals>/<table>`` and maintains tables under ``output``.

    Dimensions are reloaded from the warehouse at ``source`` for every micro-batch. On restart,
    Spark replays the unfinished batch with the same batch ID; every write uses that ID as its
    progress marker, so tables that already committed the batch skip it. The checkpoint is stored
    alongside the tables, and the two must be retained or deleted together.
    """

    name: ClassVar[str]
    dimensions: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    spark: SparkSession
    source: str
    arrivals: str
    output: str
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        self.inputs = Warehouse(self.spark, self.source).verified(*self.dimensions)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`stream`, using ``batch_id`` as the progress marker."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, with a ``trigger_interval`` such as ``"1 minute"`` or until it has caught up.

        Uses the RocksDB state store unless the session configures another provider.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with temporary_defaults(self.spark, ROCKSDB_STATE_STORE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.output}/_checkpoints/{self.name}"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start().awaitTermination()
        return self.result()

    def arriving(self, table_name: str) -> DataFrame:
        """Read an input table's new files as a stream, using its declared schema."""
        # By default Spark ignores files over a week older than the newest, which could skip late-arriving files.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(SCHEMAS[table_name]).parquet(
            f"{self.arrivals}/{table_name}"
        )

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named output table of this job."""
        return Table(self.spark, f"{self.output}/{name}", partition_by)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.write(batch_df, batch_id)


class StatefulStreamJob(StreamJob):
    """A job whose stream deduplicates or aggregates in Spark's state store."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when a batch is fully evaluated, which must happen exactly once,
        # whether the writes read it several times or skip it.
        self.write(materialize(batch_df), batch_id)
