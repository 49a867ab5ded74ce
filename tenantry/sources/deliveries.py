"""I/O for external files: CSV exports and JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tenantry.sources.schemas import require_columns

# Corrupt record column, holding the raw text of a malformed JSON line.
UNREADABLE_LINE = "unreadable_line"

# Spreadsheet-style CSV: a header row, with embedded quotes escaped by doubling.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 500_000, gzip: bool = False
) -> None:
    """Write ``df`` to a new directory of CSV files, preserving whitespace in values.

    Multiline CSV files are not splittable and are read in one task, so each is capped at ``rows_per_file`` rows.
    The same applies to ``gzip`` files, which :func:`read_csv` decompresses transparently.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.options(
        **(_GZIP_OPTIONS if gzip else {}), maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read the columns in ``schema`` from CSV files, treating empty values as null.

    The files may have extra columns or a different column order, but must all share the same header.
    A missing column raises immediately, and a value that cannot be parsed as its type fails the scan.
    With ``multiline`` enabled, files are not splittable, so Spark reads each in a single task.
    """
    options = {**_CSV_OPTIONS, "multiLine": multiline}
    header = spark.read.options(**options).csv(path).columns
    require_columns(path, header, schema)
    read_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST").schema(
        read_schema
    )
    return reader.csv(path).select(schema.names)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from JSON Lines, capturing malformed records in ``unreadable_line``."""
    read_schema = StructType([*schema, StructField(UNREADABLE_LINE, StringType())])
    return (
        spark.read.schema(read_schema)
        .option("columnNameOfCorruptRecord", UNREADABLE_LINE)
        .json(path)
    )
