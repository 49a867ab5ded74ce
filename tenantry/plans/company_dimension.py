"""Company dimension with one current profile per company, merged from lookup response files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tenantry.companies.profiles import (
    flatten_company_profiles,
    newest_profiles,
    with_profile,
)
from tenantry.operators.joins import filter_not_null
from tenantry.sources.deliveries import UNREADABLE_LINE, read_json_lines
from tenantry.sources.merging import MergeOnReadTable
from tenantry.sources.schemas import SCHEMAS
from tenantry.sources.storage import cached

_ATTRIBUTES = ("name", "domain", "indexed_at", "sector", "country_code", "employees")


def company_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table holding the latest profile of each company."""
    return MergeOnReadTable(spark, f"{output}/companies", newest_profiles)


def quarantine_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the quarantine table of deduplicated invalid responses."""
    return MergeOnReadTable(
        spark, f"{output}/companies_quarantine", lambda df: df.distinct()
    )


def merge_company_answers(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Merge the JSON Lines data at ``delivery`` into the ``companies`` table and return its contents.

    Each company's latest profile is kept regardless of arrival order, so deliveries may be out of order or
    replayed. Invalid responses are deduplicated and written to ``companies_quarantine`` with a rejection reason.
    """
    companies = company_table(spark, output)
    with cached(
        _validate_payloads(
            read_json_lines(spark, delivery, SCHEMAS["company_payloads"])
        )
    ) as responses:
        quarantine_table(spark, output).merge(
            filter_not_null(responses, "reason").drop("profile").distinct()
        )
        companies.merge(
            newest_profiles(
                flatten_company_profiles(responses.filter(col("reason").isNull()))
            )
        )
    return companies.read().select("company_id", "lookup_domain", *_ATTRIBUTES)


def _validate_payloads(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``profile`` and rejection ``reason``, setting ``payload`` to null if valid."""
    reason = coalesce(
        when(col(UNREADABLE_LINE).isNotNull(), "unreadable_line"),
        "reason",
        when(col("profile.company_id").isNull(), "no_id"),
    )
    validated = (
        with_profile(responses, "company_id", *_ATTRIBUTES)
        .drop("has_text_id")
        .withColumn("reason", reason)
    )
    return validated.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
