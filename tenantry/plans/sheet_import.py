"""Import the override sheet from its CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenantry.overrides.sheet import normalize_sheet
from tenantry.sources.deliveries import read_csv
from tenantry.sources.schemas import SCHEMAS
from tenantry.sources.storage import cached
from tenantry.sources.tables import Table


def import_sheet(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Stage the valid rows of the CSV export at ``delivery`` and quarantine the invalid ones.

    Each export is a full snapshot of the sheet, so it overwrites both ``override_sheet`` and
    ``override_sheet_quarantine``. The quarantine table also retains the raw cell values. Returns
    all normalized rows with their status.
    """
    staging = Table(spark, f"{output}/override_sheet")
    quarantine = Table(spark, f"{output}/override_sheet_quarantine")
    is_valid = col("status") == "ok"
    with cached(
        normalize_sheet(read_csv(spark, delivery, SCHEMAS["override_sheet"]))
    ) as normalized:
        quarantine.replace(normalized.filter(~is_valid))
        staging.replace(normalized.filter(is_valid).drop("raw", "status"))
    return (
        staging.read()
        .withColumn("status", lit("ok"))
        .unionByName(quarantine.read().drop("raw"))
    )
