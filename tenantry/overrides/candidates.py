"""Override suggestions based on fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, max_by

from tenantry.companies.profiles import flatten_company_profiles, with_profile
from tenantry.functions.text import normalize_company_name
from tenantry.operators.joins import filter_not_null
from tenantry.operators.similarity import join_within_one_edit
from tenantry.sources.storage import materialize

# Shorter keys produce too many false positives at an edit distance of 1.
MIN_KEY_LENGTH = 6


def override_candidates(
    transactions: DataFrame,
    accounts: DataFrame,
    overrides: DataFrame,
    payloads: DataFrame,
) -> DataFrame:
    """Find accounts without an override whose latest name is within one edit of another company's name."""
    account_names = (
        filter_not_null(transactions, "account_uuid", "account_name")
        .groupBy("account_uuid")
        .agg(max_by("account_name", "transaction_id").alias("account_name"))
        .join(
            overrides.select(col("company_uuid").alias("account_uuid")).distinct(),
            "account_uuid",
            "left_anti",
        )
        .join(accounts, "account_uuid", "left")
        .withColumn("account_key", normalize_company_name("account_name"))
    )
    company_names = (
        flatten_company_profiles(with_profile(payloads, "company_id", "name"))
        .select("company_id", normalize_company_name("name").alias("company_key"))
        .distinct()
    )
    matches = join_within_one_edit(
        materialize(account_names).filter(length("account_key") >= MIN_KEY_LENGTH),
        "account_key",
        materialize(company_names).filter(length("company_key") >= MIN_KEY_LENGTH),
        "company_key",
    )
    return (
        matches.filter(~col("company_id").eqNullSafe(col("organization_uuid")))
        .groupBy("account_uuid", "company_id", "account_name")
        .agg(F.min("distance").alias("distance"))
    )
