"""Readers that load the input tables with their declared schemas."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tenantry.functions.months import to_utc, utc_timestamp_ntz
from tenantry.sources.schemas import CALENDAR_MONTH, SCHEMAS, require_columns
from tenantry.sources.storage import HadoopFolder
from tenantry.sources.tables import Table

CATALOG_PREFIX = "catalog:"

# Maximum on-disk size for broadcasting the location dimension.
BROADCAST_BYTES = 8 * 1024 * 1024


class Warehouse:
    """Reads the tables at ``source``: a directory of ``<table>.parquet``, or ``catalog:<database>``.

    A job's output table with the same name in that directory takes precedence over the Parquet
    file, which lets downstream jobs read upstream output.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self._folder = (
            None
            if self.source.startswith(CATALOG_PREFIX)
            else HadoopFolder(spark, self.source)
        )

    def verified(self, *table_names: str) -> Self:
        """Validate that the named tables have all their declared columns, and return this warehouse.

        Columns missing from Parquet files are silently read as null, so jobs call this before writing.
        """
        # Schema inference runs a small Spark job per table, so run them concurrently.
        with ThreadPoolExecutor() as pool:
            for name, raw_df in zip(
                table_names, pool.map(self._as_stored, table_names), strict=True
            ):
                require_columns(
                    name, [column.lower() for column in raw_df.columns], SCHEMAS[name]
                )
        return self

    def table(self, name: str, *optional_cols: str) -> DataFrame:
        """Read the declared columns of table ``name``, plus any ``optional_cols`` that a job has written to it."""
        schema = SCHEMAS[name]
        if self._is_plain_parquet(name):
            return self.spark.read.schema(schema).parquet(
                f"{self.source}/{name}.parquet"
            )
        raw_df = self._as_stored(name)
        columns = [col(field.name).cast(field.dataType) for field in schema]
        return raw_df.select(
            *columns, *(column for column in optional_cols if column in raw_df.columns)
        )

    def _is_plain_parquet(self, name: str) -> bool:
        if self._folder is None:
            return False
        return not (
            self._folder.has(name)
            and Table(self.spark, f"{self.source}/{name}").exists()
        )

    def _as_stored(self, name: str) -> DataFrame:
        if self._is_plain_parquet(name):
            return self.spark.read.parquet(f"{self.source}/{name}.parquet")
        if self._folder is None:
            return self.spark.table(
                f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}"
            )
        return Table(self.spark, f"{self.source}/{name}").read()

    @property
    def locations(self) -> DataFrame:
        """The location dimension: buildings with their region and joint-venture flag.

        Nearly every fact table joins to it, so it is broadcast when its files are known to be
        small. Otherwise Spark chooses the join strategy.
        """
        name = "dim_location"
        can_broadcast = (
            self._is_plain_parquet(name)
            and self._folder.size(f"{name}.parquet") <= BROADCAST_BYTES
        )
        return broadcast(self.table(name)) if can_broadcast else self.table(name)

    @property
    def accounts(self) -> DataFrame:
        """Each account's organization before manual overrides."""
        return self.table("dim_account")

    @property
    def occupancy(self) -> DataFrame:
        """The monthly fact table: every reservable at the beginning and the end of each month."""
        return self.table("bom_eom_occ_cap", CALENDAR_MONTH)

    @property
    def offered(self) -> DataFrame:
        """Snapshots of the reservables on offer at the start of a month."""
        return self.table("snapshot_desks")

    @property
    def occupied(self) -> DataFrame:
        """Snapshots of the reservables rented at the start of a month."""
        return self.table("snapshot_occupied_desks")

    @property
    def churn(self) -> DataFrame:
        """One row per churned reservable."""
        return self.table("monthly_churn")

    @property
    def transactions(self) -> DataFrame:
        """The booking ledger."""
        return self.table("desk_transactions")

    @property
    def targets(self) -> DataFrame:
        """Occupied desk targets per month and region."""
        return self.table("occupancy_targets")

    @property
    def goals(self) -> DataFrame:
        """Monthly desk sales goals at company, region, country or location level."""
        return self.table("desk_sales_goals")

    @property
    def sheet(self) -> DataFrame:
        """The manually maintained sheet that maps accounts to parent companies."""
        return self.table("override_sheet")

    @property
    def overrides(self) -> DataFrame:
        """The organization overrides applied so far."""
        return self.table("organization_overrides")

    @property
    def payloads(self) -> DataFrame:
        """The company lookup response for each domain, as a JSON string."""
        return self.table("company_payloads")

    @property
    def reviews(self) -> DataFrame:
        """Manual review results for override sheet rows."""
        return self.table("override_reviews")


class PointInTimeWarehouse(Warehouse):
    """A view of the warehouse at ``as_of``, excluding transactions loaded since and facts for later months."""

    _MONTHLY_FACTS = (
        "bom_eom_occ_cap",
        "snapshot_desks",
        "snapshot_occupied_desks",
        "monthly_churn",
    )

    def __init__(self, spark: SparkSession, source: str, as_of: datetime):
        super().__init__(spark, source)
        self.moment = as_of

    def table(self, name: str, *optional_cols: str) -> DataFrame:
        df = super().table(name, *optional_cols)
        if name == "desk_transactions":
            return df.filter(col("loaded_at") < utc_timestamp_ntz(self.moment))
        if name in self._MONTHLY_FACTS:
            return df.filter(
                col("month").isNull() | (col("month") <= to_utc(self.moment).date())
            )
        return df
