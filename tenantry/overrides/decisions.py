"""Validation of sheet rows against company lookups, and the resulting override, history and alert records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    format_string,
    lit,
    map_from_arrays,
    when,
)

from tenantry.companies.profiles import parse_valid_responses, with_profile
from tenantry.functions.documents import pretty_print_json
from tenantry.functions.months import to_utc
from tenantry.operators.joins import flag_matches, filter_not_null, salted_lookup
from tenantry.operators.ranking import first_per_group
from tenantry.settings import ENTERPRISE_EMPLOYEES

_ALERT_TEMPLATE = (
    "Row %d of the override sheet, for the account %s (%s), was not applied: %s.\n"
    "Looking up the domain %s gave:\n%s\n"
    "Correct the domain in the sheet and the next run will try the row again."
)
_REJECTION_MESSAGES = {
    "no_payload": "the lookup has no answer for its domain",
    "not_an_object": "the lookup's answer is not a company profile",
    "no_metrics": "the company's profile has no metrics",
    "no_employees": "the company's metrics say nothing about employees",
}


def decide(sheet: DataFrame, payloads: DataFrame) -> DataFrame:
    """Accept or reject each sheet row based on the lookup response for its parent domain.

    Accepted rows get the company's flattened ``profile`` and a null ``reason``; rejected rows get
    the ``reason`` and the raw ``payload``. Only matched responses are parsed, once each.
    """

    def validate_responses(matched_responses: DataFrame) -> DataFrame:
        is_valid = col("reason").isNull()
        output_cols = {
            "profile": when(is_valid, col("profile")),
            "payload": when(~is_valid, col("payload")),
        }
        return (
            with_profile(matched_responses).withColumns(output_cols).drop("has_text_id")
        )

    responses = payloads.withColumnRenamed("domain", "parent_domain")
    decisions = salted_lookup(
        sheet, responses, "parent_domain", "row_no", validate_responses
    )
    return decisions.withColumn(
        "reason", when(col("profile").isNull(), coalesce("reason", lit("no_payload")))
    )


def _filter_accepted(decisions: DataFrame) -> DataFrame:
    return decisions.filter(col("profile").isNotNull())


def _run_timestamp(run_at: datetime | Column) -> Column:
    return lit(to_utc(run_at)) if isinstance(run_at, datetime) else run_at


def build_history_rows(decisions: DataFrame, run_at: datetime | Column) -> DataFrame:
    """Build one company history row per accepted decision, with the run timestamp."""
    return _filter_accepted(decisions).select(
        "profile.*",
        lit(None).cast("array<string>").alias("tech"),
        _run_timestamp(run_at).alias("_run_at"),
    )


def override_rows(decisions: DataFrame) -> DataFrame:
    """Build one override per accepted decision."""
    return _filter_accepted(decisions).select(
        col("uuid").alias("company_uuid"),
        col("profile.company_id").alias("organization_uuid"),
        "parent_domain",
        "decided_by",
    )


def build_alert_rows(decisions: DataFrame, run_at: datetime | Column) -> DataFrame:
    """Build one alert per rejected decision for the sheet's maintainers, including the lookup response."""
    reason_map = map_from_arrays(
        lit(list(_REJECTION_MESSAGES)), lit(list(_REJECTION_MESSAGES.values()))
    )
    name, uuid, domain = (
        coalesce(column, lit("left blank"))
        for column in ("name", "uuid", "parent_domain")
    )
    message = format_string(
        _ALERT_TEMPLATE,
        "row_no",
        name,
        uuid,
        reason_map[col("reason")],
        domain,
        "company_data",
    )
    return (
        filter_not_null(decisions, "reason")
        .withColumn("company_data", coalesce(pretty_print_json("payload"), lit("null")))
        .withColumns({"message": message, "_run_at": _run_timestamp(run_at)})
        .select(
            "row_no",
            "uuid",
            "name",
            "parent_domain",
            "reason",
            "company_data",
            "message",
            "_run_at",
        )
    )


def _get_valid_rows(sheet: DataFrame, payloads: DataFrame, *fields: str) -> DataFrame:
    """Return sheet rows with a valid lookup response, adding a ``profile`` struct of the given ``fields``."""
    responses = payloads.withColumnRenamed("domain", "parent_domain")

    def parse_profiles(matched_responses: DataFrame) -> DataFrame:
        return parse_valid_responses(matched_responses, *fields).drop(
            "payload", "has_text_id"
        )

    return filter_not_null(
        salted_lookup(sheet, responses, "parent_domain", "row_no", parse_profiles),
        "profile",
    )


def get_latest_decisions(
    sheet: DataFrame, overrides: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return the override from each account's latest valid sheet row, with ``outcome`` "replaced" or "inserted"."""
    valid_rows = _get_valid_rows(filter_not_null(sheet, "uuid"), payloads, "company_id")
    latest = first_per_group(valid_rows, ["uuid"], [desc("row_no")]).transform(
        override_rows
    )
    flagged = flag_matches(
        latest, overrides, {"company_uuid": "company_uuid"}, "stored"
    )
    return flagged.select(
        *latest.columns,
        when(col("stored"), "replaced").otherwise("inserted").alias("outcome"),
    )


def upsert_overrides(overrides: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``overrides`` with ``updates`` from :func:`get_latest_decisions` upserted by account."""
    unchanged = flag_matches(
        overrides, updates, {"company_uuid": "company_uuid"}, "replaced"
    ).filter(~col("replaced"))
    return unchanged.drop("replaced").unionByName(updates.drop("outcome"))


def small_company_review(
    sheet: DataFrame,
    overrides: DataFrame,
    payloads: DataFrame,
    enterprise_threshold: int = ENTERPRISE_EMPLOYEES,
) -> DataFrame:
    """Return valid sheet rows whose company's employee count is unknown or below ``enterprise_threshold``."""
    is_size_unknown = col("employees").isNull()
    review_rows = (
        _get_valid_rows(sheet, payloads, "company_id", "employees")
        .select("row_no", "uuid", "parent_domain", "decided_by", "profile.*")
        .filter(is_size_unknown | (col("employees") < enterprise_threshold))
        .withColumn(
            "reason",
            when(is_size_unknown, "unknown_size").otherwise(
                f"under_{enterprise_threshold}"
            ),
        )
    )
    return flag_matches(
        review_rows,
        overrides,
        {"uuid": "company_uuid", "parent_domain": "parent_domain"},
        "applied",
    )
