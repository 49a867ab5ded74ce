"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the previous stage's output and the corpus directory, which holds the auxiliary tables.
All stages except the last preserve their input columns, and an empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tenantry.llm.corpus import read_table
from tenantry.llm.decontamination import drop_contaminated
from tenantry.llm.near_duplicates import drop_near_duplicates
from tenantry.llm.pieces import PieceTokenizer, token_digests
from tenantry.llm.pii import default_pii_model, redact_personal_data
from tenantry.llm.quality import drop_low_quality_documents, learn_quality_rules
from tenantry.llm.staging import checkpoint_to_parquet
from tenantry.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from corpus labels, including null and blank text."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality_documents(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ``doc_id``. Rows with no words or no ID are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or blank text are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_personal_data(docs, default_pii_model(spark))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and hashes of the IDs and decoded text, treating null as empty."""
    return (
        PieceTokenizer(spark)
        .encode(docs, round_trip=True)
        .select("doc_id", *token_digests(), "ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
