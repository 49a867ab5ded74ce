"""Rank override sheet rows by the probability that their domain maps to the wrong company.

No manual labels are needed, because mismatches can be synthesized by pairing a row with another
company from the lookup. A classifier trained to separate synthetic mismatches from the original
rows learns how strongly each feature indicates a mistake. Once rows have been manually reviewed,
a model can be trained on the same features with the review verdicts as labels instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    substring_index,
    xxhash64,
)

from tenantry.companies.profiles import parse_valid_responses
from tenantry.functions.text import (
    normalize_company_name,
    overlap_coefficient,
    trigrams,
)
from tenantry.models.fitting import (
    to_feature_array,
    fit_logistic_regression,
    is_held_out,
    predict,
)
from tenantry.operators.joins import skew_safe_lookup, filter_not_null, salted_lookup
from tenantry.operators.ranking import with_row_number
from tenantry.overrides.checks import get_latest_verdicts
from tenantry.settings import ENTERPRISE_EMPLOYEES
from tenantry.sources.storage import materialize


def override_mistake_scores(
    sheet: DataFrame,
    payloads: DataFrame,
    accounts: DataFrame,
    occupied: DataFrame,
    mistake_rate: float = 0.05,
) -> DataFrame:
    """Return each valid sheet row with its match evidence and ``mistake_score``, highest score first.

    ``mistake_rate`` is the prior probability that a row is wrong; it affects the scores but not their order.
    """
    companies = with_row_number(
        materialize(_get_companies_by_domain(payloads)), "number", ["parent_domain"]
    )
    enriched_df = materialize(
        _enrich_sheet_rows(sheet, companies.drop("number"), accounts, occupied)
    )
    features = _mistake_features()
    train_df = materialize(
        _select_evidence(_with_synthetic_mismatches(enriched_df, companies))
    ).withColumn("features", to_feature_array(features))
    wrong_weight = mistake_rate * col("prediction")
    correct_weight = (1 - mistake_rate) * (1 - col("prediction"))
    return (
        predict(
            fit_logistic_regression(train_df, len(features)),
            train_df.filter(~col("label")),
        )
        .withColumn("mistake_score", wrong_weight / (wrong_weight + correct_weight))
        .drop("label", "features", "prediction")
        .orderBy(desc("mistake_score"), "row_no")
    )


def checked_mistake_scores(
    sheet: DataFrame,
    reviews: DataFrame,
    payloads: DataFrame,
    accounts: DataFrame,
    occupied: DataFrame,
) -> DataFrame:
    """Return each valid sheet row with the probability that a reviewer would mark it wrong, highest first.

    ``found_wrong`` is null for unreviewed rows. A quarter of the accounts are ``held_out`` from training.
    """
    enriched_df = _enrich_sheet_rows(
        sheet, materialize(_get_companies_by_domain(payloads)), accounts, occupied
    )
    verdicts = get_latest_verdicts(reviews).select(
        "row_no", col("found_wrong").alias("label")
    )
    features = _mistake_features()
    held_out = is_held_out(coalesce("uuid", lit("")))
    features_df = materialize(
        _select_evidence(enriched_df.join(verdicts, "row_no", "left"))
    ).withColumn("features", to_feature_array(features))
    model = fit_logistic_regression(
        filter_not_null(features_df, "label").filter(~held_out), len(features)
    )
    predictions = predict(model, features_df.withColumn("held_out", held_out)).drop(
        "features"
    )
    scores = predictions.withColumnsRenamed(
        {"label": "found_wrong", "prediction": "mistake_score"}
    )
    return scores.orderBy(desc("mistake_score"), "row_no")


def _enrich_sheet_rows(
    sheet: DataFrame, companies: DataFrame, accounts: DataFrame, occupied: DataFrame
) -> DataFrame:
    """Return the valid sheet rows joined to their ``company`` and account attributes."""
    account_details = accounts.withColumnRenamed("account_uuid", "uuid").join(
        _get_peak_desks(occupied), "uuid", "full"
    )
    enriched_df = salted_lookup(
        skew_safe_lookup(sheet, account_details, "uuid"),
        companies,
        "parent_domain",
        "row_no",
    )
    return filter_not_null(enriched_df, "company").withColumn(
        "trigrams", trigrams(normalize_company_name("name"))
    )


def _get_companies_by_domain(payloads: DataFrame) -> DataFrame:
    """Return a ``company`` struct per valid domain, with name and domain trigrams for fuzzy matching."""
    company = struct(
        "profile.*",
        trigrams(normalize_company_name("profile.name")).alias("name_trigrams"),
        trigrams(normalize_company_name(substring_index("domain", ".", 1))).alias(
            "domain_trigrams"
        ),
    )
    valid_responses = parse_valid_responses(payloads, "company_id", "name", "employees")
    return valid_responses.select(
        col("domain").alias("parent_domain"), company.alias("company")
    )


def _get_peak_desks(occupied: DataFrame) -> DataFrame:
    """Return the maximum number of desks each account rented in any month."""
    return (
        filter_not_null(occupied, "account_uuid", "month")
        .groupBy("account_uuid", "month")
        .agg(F.sum("real_capacity").alias("desks"))
        .groupBy(col("account_uuid").alias("uuid"))
        .agg(F.max("desks").alias("peak_desks"))
    )


def _with_synthetic_mismatches(
    enriched_df: DataFrame, companies: DataFrame
) -> DataFrame:
    """Emit each row with its own ``company`` (label false) and with a different, sampled one (label true).

    The mismatch is sampled from the numbered companies by hashing ``row_no``, so the result is deterministic.
    """
    sampled_number = pmod(xxhash64("row_no"), lit(max(companies.count(), 1))) + 1
    candidates = companies.select("number", col("company").alias("other"))
    return (
        salted_lookup(
            enriched_df.withColumn("number", sampled_number),
            candidates,
            "number",
            "row_no",
        )
        .withColumn("choices", array("company", "other"))
        .drop("company")
        .select("*", posexplode("choices").alias("position", "company"))
        .withColumn("label", col("position") == 1)
        .filter(
            ~col("label")
            | (col("company.company_id") != col("choices")[0]["company_id"])
        )
    )


def _select_evidence(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.select(
        "row_no",
        "uuid",
        "name",
        "parent_domain",
        "company.company_id",
        col("company.name").alias("company_name"),
        "company.employees",
        "peak_desks",
        (col("organization_uuid") == col("company.company_id"))
        .eqNullSafe(True)
        .alias("same_organization"),
        overlap_coefficient("trigrams", "company.name_trigrams").alias(
            "name_similarity"
        ),
        overlap_coefficient("trigrams", "company.domain_trigrams").alias(
            "domain_similarity"
        ),
        "label",
    )


def _mistake_features() -> list[Column]:
    employees = col("employees")
    similarity = greatest("name_similarity", "domain_similarity")
    return [
        # A missing name indicates neither a match nor a mismatch, so it gets its own indicator.
        similarity.isNull(),
        *(similarity >= threshold for threshold in (0.25, 0.5, 0.75)),
        col("same_organization"),
        employees.isNull(),
        *(employees >= ENTERPRISE_EMPLOYEES * factor for factor in (0.1, 1, 10)),
        employees < col("peak_desks"),
    ]
