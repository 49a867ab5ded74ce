"""Accuracy metrics from manual reviews of the override sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from tenantry.functions.measures import safe_divide
from tenantry.functions.text import normalize_id
from tenantry.operators.joins import flag_matches, filter_not_null


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed ``row_no`` with its latest verdict (``found_wrong``) and whether reviewers ``disagreed``.

    Only "right" and "wrong" count, ignoring case and surrounding spaces. An inconclusive review
    never supersedes an earlier verdict.
    """
    verdict = normalize_id("verdict")
    conclusive = (
        filter_not_null(reviews, "row_no")
        .filter(verdict.isin("right", "wrong"))
        .withColumn("wrong", verdict == "wrong")
    )
    return conclusive.groupBy("row_no").agg(
        max_by("wrong", "review_id").alias("found_wrong"),
        (F.min("wrong") != F.max("wrong")).alias("disagreed"),
    )


def keeper_accuracy(
    sheet: DataFrame, reviews: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Count each sheet maintainer's entered, reviewed, disputed and wrong rows, plus wrong rows already applied."""
    join_keys = {"uuid": "company_uuid", "parent_domain": "parent_domain"}
    enriched = flag_matches(sheet, overrides, join_keys, "applied").join(
        get_latest_verdicts(reviews), "row_no", "left"
    )
    return enriched.groupBy("decided_by").agg(
        count("*").alias("entered"),
        count("found_wrong").alias("checked"),
        count_if("disagreed").alias("disputed"),
        count_if("found_wrong").alias("wrong"),
        count_if(col("found_wrong") & col("applied")).alias("wrong_and_applied"),
        safe_divide(count_if("found_wrong"), count("found_wrong")).alias("wrong_share"),
    )
