"""Hadoop file system access and helpers for materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tenantry.session import SKEW_JOIN_CONF, temporary_defaults

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self, name: str) -> str:
        """Return the fully qualified URI of a file or subdirectory, so other applications can resolve it."""
        return self._files.makeQualified(self._at(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tenantry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    with temporary_defaults(rows.sparkSession, SKEW_JOIN_CONF):
        return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return ``metrics`` aggregated over all rows in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_as_files(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but backed by Parquet files, for iterative algorithms.

    A checkpoint inherits its plan's size estimate, which every join multiplies; after a dozen
    iterations, computing the estimate dominates the runtime. Files report their actual size and
    allow partition pruning on the ``partition_by`` column.
    """
    path = new_temp_path(rows.sparkSession, "pass")
    with temporary_defaults(rows.sparkSession, SKEW_JOIN_CONF):
        rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
