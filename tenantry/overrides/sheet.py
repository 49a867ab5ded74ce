"""Normalization of the override sheet and comparison against existing overrides."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tenantry.functions.text import (
    blank_to_null,
    is_domain,
    is_uuid,
    normalize_domain,
    normalize_id,
)
from tenantry.operators.joins import flag_matches, filter_not_null, salted_lookup


def normalize_sheet(sheet: DataFrame) -> DataFrame:
    """Normalize IDs and domains and add a validation ``status``. Original values are kept in the ``raw`` struct."""
    normalized = sheet.select(
        "row_no",
        normalize_id("uuid").alias("uuid"),
        blank_to_null("name").alias("name"),
        normalize_domain("parent_domain").alias("parent_domain"),
        blank_to_null("decided_by").alias("decided_by"),
        struct(*sheet.columns).alias("raw"),
    )
    status = when(~is_uuid(col("uuid")), "bad_uuid").when(
        ~is_domain(col("parent_domain")), "bad_domain"
    )
    return normalized.withColumn("status", status.otherwise("ok"))


def flag_existing_overrides(sheet: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add a ``known`` flag indicating whether the row's account has an existing override. ID matching is null-safe."""
    return flag_matches(sheet, overrides, {"uuid": "company_uuid"}, "known")


def filter_new_rows(sheet: DataFrame, overrides: DataFrame) -> DataFrame:
    """Keep sheet rows whose account has no existing override, including duplicates."""
    return flag_existing_overrides(sheet, overrides).filter(~col("known")).drop("known")


def join_existing_overrides(sheet: DataFrame, overrides: DataFrame) -> DataFrame:
    """Inner-join sheet rows to each distinct existing override for their account.

    The join is salted because an account with many rows on both sides causes a large fan-out.
    """
    sheet_rows = sheet.select(
        "row_no",
        "uuid",
        col("parent_domain").alias("sheet_domain"),
        col("decided_by").alias("sheet_decided_by"),
    )
    # Wrap the join key in a struct so that null IDs match each other.
    sheet_rows = sheet_rows.withColumn("account", struct("uuid"))
    existing_overrides = overrides.distinct().withColumns(
        {"account": struct(col("company_uuid").alias("uuid")), "is_stored": lit(True)}
    )
    joined = salted_lookup(sheet_rows, existing_overrides, "account", "row_no").filter(
        "is_stored"
    )
    return joined.select(
        "row_no",
        "uuid",
        "organization_uuid",
        "sheet_domain",
        col("parent_domain").alias("stored_domain"),
        "sheet_decided_by",
        col("decided_by").alias("stored_decided_by"),
    )


def sheet_drift(sheet: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return sheet edits that the daily run will never apply because the account already has an override."""
    domain_differs = ~col("sheet_domain").eqNullSafe(col("stored_domain"))
    author_differs = ~col("sheet_decided_by").eqNullSafe(col("stored_decided_by"))
    change_type = (
        when(~author_differs, "domain")
        .when(~domain_differs, "decided_by")
        .otherwise("both")
    )
    joined = join_existing_overrides(filter_not_null(sheet, "uuid"), overrides)
    return joined.filter(domain_differs | author_differs).withColumn(
        "changed", change_type
    )
