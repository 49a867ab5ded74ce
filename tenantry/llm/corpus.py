"""Schemas and a reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet`` and conform it to its declared schema. Missing columns are null."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet").to(
        StructType.fromDDL(SCHEMAS[name])
    )
