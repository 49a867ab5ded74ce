"""Load occupancy extracts into a validated fact table partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, least, lit, when

from tenantry.functions.measures import total
from tenantry.functions.months import month_start
from tenantry.occupancy.facts import BEGINNING_OF_MONTH, END_OF_MONTH
from tenantry.operators.copies import deduplicate_with_counts
from tenantry.session import temporary_defaults
from tenantry.sources.deliveries import read_csv
from tenantry.sources.schemas import SCHEMAS
from tenantry.sources.storage import materialize_as_files
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse

_DESK_COUNT_COLUMNS = (
    "capacity",
    "desk_occ",
    "non_hotdesk_capacity",
    "non_hotdesk_occ",
)

# Three long IDs dominate row size. They quickly overflow Parquet's 1 MiB dictionaries and compress poorly with Snappy.
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.dictionary.page.size": str(16 * 1024 * 1024),
}

# Each task writes one file of valid rows and one of invalid rows. Spark skips the sort below this many open writers.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def validate_extract(
    extract: DataFrame, locations: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Validate and deduplicate an extract, returning its distinct rows and the months it covers.

    Each row gets its ``calendar_month``, its occurrence count (``copies``) and its first validation
    error (``flaw``), if any. Duplicates are counted rather than ranked, so a row repeated millions of
    times causes no skew. The extract is scanned once and staged as Parquet in the shared directory, and
    its months are collected during that write. Valid rows are flagged ``is_sound`` and written to
    separate files, so valid and invalid rows can be read independently.
    """
    validation_error = (
        when(col("month").isNull(), "no_month")
        .when(
            ~coalesce(
                col("bom_or_eom").isin(BEGINNING_OF_MONTH, END_OF_MONTH), lit(False)
            ),
            "bad_side",
        )
        .when(col("known").isNull(), "no_location")
        .when(least(*_DESK_COUNT_COLUMNS) < 0, "negative")
    )
    joined = extract.join(
        locations.select("location_uuid", lit(True).alias("known")),
        "location_uuid",
        "left",
    )
    validated = joined.select(
        *extract.columns,
        validation_error.alias("flaw"),
        validation_error.isNull().alias("is_sound"),
    )
    observation = Observation()
    month = month_start("month")
    with temporary_defaults(extract.sparkSession, _CONCURRENT_WRITERS_CONF):
        staged = materialize_as_files(
            validated.observe(observation, collect_set(month).alias("months")),
            "is_sound",
        )
    deduplicated = deduplicate_with_counts(staged).select(
        *extract.columns, month.alias("calendar_month"), "copies", "flaw", "is_sound"
    )
    return deduplicated, observation.get["months"]


def load_occupancy(
    spark: SparkSession,
    source: str,
    delivery: str,
    output: str,
    line_breaks: bool = False,
) -> DataFrame:
    """Load the CSV extract at ``delivery`` into ``bom_eom_occ_cap`` and its quarantine table.

    Only the month partitions present in the extract are overwritten, in both tables. Rows with a
    null month overwrite nothing and are added to the quarantine table unless already present.
    Returns the stored row and desk counts per month and outcome.

    Large files are split across tasks unless ``line_breaks`` allows multiline fields.
    """
    fact = Table(spark, f"{output}/bom_eom_occ_cap", "calendar_month")
    quarantine = Table(spark, f"{output}/bom_eom_occ_cap_quarantine", "calendar_month")
    extract = read_csv(spark, delivery, SCHEMAS["bom_eom_occ_cap"], line_breaks)
    with temporary_defaults(spark, _PARQUET_COMPRESSION_CONF):
        validated, months = validate_extract(
            extract, Warehouse(spark, source).verified("dim_location").locations
        )
        is_valid = col("is_sound")
        rejection_columns = {
            "outcome": coalesce("flaw", lit("repeat")),
            "copies": col("copies") - is_valid.cast("int"),
        }
        rejected = (
            validated.withColumns(rejection_columns)
            .filter(col("copies") > 0)
            .drop("flaw", "is_sound")
        )
        if quarantine.exists():
            combined = rejected.unionByName(quarantine.read(partitions=[None]))
            rejected = combined.groupBy(combined.drop("copies").columns).agg(
                F.max("copies").alias("copies")
            )
        quarantine.replace_partitions(rejected, also=months)
        accepted = validated.filter(is_valid).drop("copies", "flaw", "is_sound")
        fact.replace_partitions(accepted, also=months, rebalance=len(months) > 1)
    return _summarize_outcomes(fact.read(), quarantine.read())


def _summarize_outcomes(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    combined = accepted.withColumns(
        {"outcome": lit("loaded"), "copies": lit(1)}
    ).unionByName(rejected)
    return combined.groupBy(col("calendar_month").alias("month"), "outcome").agg(
        F.sum("copies").alias("row_count"),
        total(col("desk_occ") * col("copies")).alias("desk_occ"),
    )
