"""Versioned output tables with atomic commits.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist, and
is not possible when the same job reads the table. Instead, every write goes to a new directory
and is committed by a small manifest file that lists the directories making up the table::

    <table>/write=<tier>-<id>/[<partition>=<value>/]part-*.parquet
    <table>/_versions/<number>.json

Files are never deleted. Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantry.session import SKEW_JOIN_CONF, temporary_defaults
from tenantry.sources.schemas import SchemaError
from tenantry.sources.storage import HadoopFolder

ProgressMarker = int | str
Partition = date | int | None
Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Once a tier has this many writes, they are compacted into a single write in the next tier.
WRITES_PER_TIER = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _file_name(version: int) -> str:
    return f"{version:012d}.json"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    mark: ProgressMarker | None = None

    @property
    def writes(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}

    def has_reached(self, mark: ProgressMarker | None) -> bool:
        if mark is None or self.mark is None:
            return False
        if mark < self.mark:
            raise ValueError(
                f"the table has been written up to {self.mark} and cannot go back to {mark}"
            )
        return mark == self.mark

    def folders_of(self, partitions: Iterable[Partition]) -> list[str]:
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder for folder in self.folders if folder.rpartition("=")[2] in values
        ]


class Table:
    """A Parquet table at ``path``, optionally partitioned by one date or integer column.

    A write may include a progress marker, ``mark``: a batch ID, a run timestamp or a month.
    The marker is committed atomically with the data, and a write with the same marker is
    skipped, which makes job retries idempotent. A write with an earlier marker is rejected.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._root = HadoopFolder(spark, path)
        self._versions = HadoopFolder(spark, f"{self._root.path}/_versions")
        version = self._current()
        self.partition_by = version.partition_by if version.number else partition_by
        if partition_by not in (None, self.partition_by):
            raise SchemaError(f"{path} is not partitioned by {partition_by}")

    @property
    def mark(self) -> ProgressMarker | None:
        """The most recently committed progress marker, if any."""
        return self._current().mark

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def has_reached(self, mark: ProgressMarker) -> bool:
        """Return whether the write with this progress marker has been committed."""
        return self._current().has_reached(mark)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes don't affect it."""
        version = self._current()
        return self._scan(
            version,
            version.folders if partitions is None else version.folders_of(partitions),
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        version = self._current()
        return self._scan(version, version.written)

    def read_written_partitions(self) -> DataFrame:
        """Read all rows in the partitions that the latest commit wrote to."""
        version = self._current()
        return self._scan(
            version,
            version.folders_of(folder.rpartition("=")[2] for folder in version.written),
        )

    def write_sizes(self) -> list[int]:
        """Return the size in bytes of each write in the current version."""
        return [self._root.size(write_dir) for write_dir in self._current().writes]

    def replace(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version = self._current()
        if not version.has_reached(mark):
            self._publish(version, df.schema, [], self._write(df), mark)

    def append(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Append ``df``, matching columns by name. Columns missing from either side read as null."""
        version = self._current()
        if not version.has_reached(mark):
            version = self._fold_writes(version)
            df = self._align(version, df)
            self._publish(version, df.schema, version.folders, self._write(df), mark)

    def replace_partitions(
        self,
        df: DataFrame,
        mark: ProgressMarker | None = None,
        also: Iterable[Partition] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``also``.

        If ``df`` covers only one or two partitions, ``rebalance`` can be disabled to skip the shuffle.
        """
        if self.partition_by is None:
            raise ValueError(f"{self._root.path} is not partitioned")
        version = self._current()
        if not version.has_reached(mark):
            df = self._align(version, df)
            written = self._write(df, rebalance)
            replaced = set(
                version.folders_of(
                    [*also, *(folder.rpartition("=")[2] for folder in written)]
                )
            )
            retained = [folder for folder in version.folders if folder not in replaced]
            self._publish(version, df.schema, retained, written, mark)

    def merge(
        self, df: DataFrame, merge_fn: Combine, mark: ProgressMarker | None = None
    ) -> None:
        """Rewrite the partitions present in ``df`` as ``merge_fn(existing_df, df)``.

        Other partitions are neither read nor written. ``df`` is evaluated twice.
        """
        version = self._current()
        if version.has_reached(mark):
            return
        if version.folders:
            affected_partitions = [
                value for (value,) in df.select(self.partition_by).distinct().collect()
            ]
            existing_df = self._scan(version, version.folders_of(affected_partitions))
        else:
            affected_partitions = []
            existing_df = self._empty(df.schema)
        self.replace_partitions(
            merge_fn(existing_df, df), mark, also=affected_partitions
        )

    def upsert(
        self, df: DataFrame, keys: list[str], mark: ProgressMarker | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows with the same ``keys``. The keys must determine the partition."""
        self.merge(
            df,
            lambda existing, updates: existing.join(
                updates, keys, "left_anti"
            ).unionByName(updates),
            mark,
        )

    def compact(self) -> None:
        """Compact the whole table into a single write."""
        df = self.read()
        self.replace(df if self.partition_by else df.hint("rebalance"))

    def expose_as(self, view: str) -> None:
        """Register the current snapshot as a catalog ``view``. A partitioned table must be a single write."""
        version = self._current()
        if (
            not version.folders
            or self.partition_by
            and version.folders != version.written
        ):
            raise ValueError(
                f"{self._root.path} is empty or needs compacting before a view can show it"
            )
        path_glob = self._root.address("{" + ",".join(sorted(version.writes)) + "}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path_glob}` WITH (mergeSchema = true)"
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, for a retention policy to clean up."""
        active_dirs = self._current().writes
        write_dirs = [name for name in self._root.names() if name.startswith("write=")]
        return [
            f"{self._root.path}/{name}"
            for name in write_dirs
            if name not in active_dirs
        ]

    def _current(self) -> _Version:
        """Load the latest version. Version numbers are contiguous, so exponential search finds it quickly."""
        number, step = 0, 1
        while step:
            if self._versions.has(_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return (
            _Version(**json.loads(self._versions.read_text(_file_name(number))))
            if number
            else _Version()
        )

    def _scan(self, version: _Version, folders: list[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self._root.path}")
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self._empty(schema)
        reader = self.spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(
            *(f"{self._root.path}/{folder}" for folder in folders)
        ).to(schema)

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).drop("id").to(schema.toNullable()).limit(0)

    def _align(self, version: _Version, df: DataFrame) -> DataFrame:
        empty_df = self._scan(version, []) if version.schema else self._empty(df.schema)
        stored_types = dict(empty_df.dtypes)
        mismatched_cols = [
            name for name, dtype in df.dtypes if stored_types.get(name, dtype) != dtype
        ]
        if mismatched_cols:
            raise SchemaError(
                f"{self._root.path} stores other types for: {', '.join(mismatched_cols)}"
            )
        return empty_df.unionByName(df, allowMissingColumns=True)

    def _fold_writes(self, version: _Version, tier: int = 0) -> _Version:
        """Run tiered compaction to limit the number of write directories, rewriting each row once per tier."""
        folders = [
            folder for folder in version.folders if folder.startswith(f"write={tier}-")
        ]
        if len({folder.partition("/")[0] for folder in folders}) < WRITES_PER_TIER:
            return version
        df = self._scan(version, folders)
        retained = [folder for folder in version.folders if folder not in folders]
        self._publish(
            version, df.schema, retained, self._write(df, tier=tier + 1), None
        )
        return self._fold_writes(self._current(), tier + 1)

    def _write(self, df: DataFrame, rebalance: bool = True, tier: int = 0) -> list[str]:
        name = f"write={tier}-{uuid.uuid4().hex}"
        if self.partition_by and rebalance:
            # Rebalancing avoids small files while still splitting a large partition across tasks.
            df = df.hint("rebalance", self.partition_by)
        with temporary_defaults(df.sparkSession, SKEW_JOIN_CONF):
            df.write.parquet(f"{self._root.path}/{name}", partitionBy=self.partition_by)
        return (
            [f"{name}/{entry}" for entry in self._root.names(name) if "=" in entry]
            if self.partition_by
            else [name]
        )

    def _publish(
        self,
        previous: _Version,
        schema: StructType,
        retained: list[str],
        written: list[str],
        mark: ProgressMarker | None,
    ) -> None:
        version = _Version(
            number=previous.number + 1,
            schema=schema.toNullable().jsonValue(),
            partition_by=self.partition_by,
            folders=retained + written,
            written=written,
            mark=previous.mark if mark is None else mark,
        )
        self._versions.create_text(
            _file_name(version.number), json.dumps(asdict(version))
        )
