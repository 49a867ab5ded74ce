"""Queries that run each operator with production parameters on a full table in the corpus directory ``source``.

Texts and token lists are reported as SHA-256 digests, which are cheap to store and to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    element_at,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tenantry.llm.corpus import read_table
from tenantry.llm.decontamination import find_benchmark_items
from tenantry.llm.extraction import extract_main_text, train_block_labeller
from tenantry.llm.language import identify_languages, train_language_identifier
from tenantry.llm.near_duplicates import group_near_duplicates
from tenantry.llm.pieces import PieceTokenizer, token_digests
from tenantry.llm.pii import default_pii_model, find_personal_data
from tenantry.llm.pii_candidates import KINDS
from tenantry.llm.quality import evaluate_quality, learn_quality_rules
from tenantry.llm.sharding import assign_hilbert_shards
from tenantry.llm.staging import checkpoint_to_parquet
from tenantry.llm.substrings import remove_repeated_passages


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, source, "pages")
    return extract_main_text(pages, train_block_labeller(pages))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, source, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality statistics and filter result, using rules learned from the ``labels`` table."""
    docs = read_table(spark, source, "documents")
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, source, "labels"))
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those identifiable by format alone."""
    pii_df = find_personal_data(
        read_table(spark, source, "documents"), default_pii_model(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then position."""

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(
            array_position(lit(list(KINDS)), span["kind"]),
            span["start"],
            span["end"],
            text,
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to eight shards, balanced by row count and clustered by language, source and size."""
    text = coalesce("text", lit(""))
    text_stats = (octet_length(text).cast("long") + 1).alias("size"), crc32(text).alias(
        "text_crc32"
    )
    metadata_df = checkpoint_to_parquet(
        read_table(spark, source, "documents").select(
            "doc_id", "lang", "source", *text_stats
        )
    )
    return assign_hilbert_shards(
        metadata_df, ["lang", "source", "size"], shards=8
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def piece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, digests of its token IDs and decoded text, and the bytes its tokens span."""
    encoded_df = PieceTokenizer(spark).encode(
        read_table(spark, source, "documents"), round_trip=True
    )
    spanned_bytes = element_at("ends", -1) - element_at("starts", 1)
    return encoded_df.select(
        "doc_id", *token_digests(), spanned_bytes.cast("long").alias("spanned_bytes")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing 13-word passages that occur in an earlier document."""
    deduplicated_df = remove_repeated_passages(read_table(spark, source, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        size("removed").cast("long").alias("n_passages"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment score."""
    docs = read_table(spark, source, "documents")
    matches = find_benchmark_items(docs, read_table(spark, source, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("containment").isNotNull().alias("contaminated"),
            coalesce(array_size("items"), lit(0)).cast("long").alias("n_items"),
            coalesce("containment", lit(0.0)).alias("containment"),
            concat_ws(",", col("items").cast("array<string>")).alias("items"),
        )
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return group_near_duplicates(read_table(spark, source, "documents"))
