"""Impute missing headcount and sector values in company profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
)

from tenantry.companies.profiles import parse_valid_responses, with_profile
from tenantry.models.fitting import (
    to_feature_array,
    fit_linear_regression,
    is_held_out,
    predict,
)
from tenantry.operators.joins import skew_safe_lookup, filter_not_null
from tenantry.settings import ENTERPRISE_EMPLOYEES
from tenantry.sources.storage import materialize, materialize_as_files

# Profile columns that correlate with company size.
SIZE_FEATURES = (
    "annual_revenue",
    "raised",
    "market_cap",
    "twitter_followers",
    "alexa_global_rank",
    "alexa_us_rank",
)

# Cap the exponent so that exp() does not overflow a double.
_MAX_EXPONENT = 700.0

# Upper bound on the number of (word, sector) weights for frequent words, small enough to broadcast.
_COMMON_WEIGHTS = 100_000


def _get_profiles_with_id(parsed: DataFrame) -> DataFrame:
    """Return profiles that have an id. The holdout is by id, so a company's aliases stay in the same split."""
    return (
        parsed.filter("has_text_id")
        .select("domain", "profile.*")
        .withColumn("held_out", is_held_out("company_id"))
    )


def estimate_employee_counts(
    payloads: DataFrame, enterprise_threshold: int = ENTERPRISE_EMPLOYEES
) -> DataFrame:
    """Estimate each valid profile's headcount with a log-log regression on its size features.

    Revenue is by far the strongest predictor, so profiles with and without it get separate coefficients.
    """
    companies = materialize(
        _get_profiles_with_id(
            parse_valid_responses(payloads, "company_id", "employees", *SIZE_FEATURES)
        )
    )
    log_features = [log(name) for name in SIZE_FEATURES]
    has_revenue = log("annual_revenue").isNotNull()
    features = [
        when(condition, term)
        for condition in (has_revenue, ~has_revenue)
        for log_col in log_features
        for term in (log_col, log_col.isNotNull())
    ]
    companies = companies.withColumns(
        {
            "features": to_feature_array(features),
            "employees": when(col("employees") > 0, col("employees")),
        }
    )
    train_df = filter_not_null(companies.filter(~col("held_out")), "employees").select(
        "features", log("employees").alias("label"), lit(1.0).alias("weight")
    )
    estimate = greatest(exp(least("prediction", lit(_MAX_EXPONENT))), lit(1.0))
    return predict(fit_linear_regression(train_df, len(features)), companies).select(
        "domain",
        "employees",
        "held_out",
        estimate.alias("estimate"),
        (estimate >= enterprise_threshold).alias("likely_enterprise"),
    )


def predict_sectors(payloads: DataFrame) -> DataFrame:
    """Predict each company's sector from its description and tags using naive Bayes.

    The model is a table of counts joined to the tokens, so there is no limit on vocabulary size or the
    number of sectors. A company's candidate sectors are those that share at least one word with it;
    if there are none, the prediction falls back to the most frequent sector.
    """
    profiles = _get_profiles_with_id(
        with_profile(payloads, "company_id", "sector", "description", "tags")
    )
    words = regexp_extract_all(
        lower(concat_ws(" ", "description", "tags")), lit(r"[\p{L}\p{N}]+"), 0
    )
    companies = materialize(
        profiles.select("domain", "sector", "held_out", words.alias("words"))
    )
    train_df = filter_not_null(companies.filter(~col("held_out")), "sector")
    word_counts = materialize(
        train_df.select("sector", explode("words").alias("word"))
        .groupBy("word", "sector")
        .count()
    )
    sector_stats = materialize_as_files(
        train_df.groupBy("sector").agg(
            count("*").alias("size"), F.sum(size("words")).alias("all_words")
        )
    )
    vocab_size = word_counts.agg(count_distinct("word")).scalar()

    # With Laplace smoothing, a word unseen in a sector has a count of one and adds log(1) = 0 to the sum.
    tokens = companies.select(
        "domain", size("words").alias("n_words"), explode("words").alias("word")
    )
    weight_sums = (
        _join_word_weights(tokens, word_counts)
        .groupBy("domain", "n_words", "sector")
        .agg(F.sum("weight").alias("evidence"))
    )
    neg_log_score = (
        col("n_words") * _fixed_point_log(col("all_words") + vocab_size)
        - _fixed_point_log("size")
        - col("evidence")
    )
    candidate = when(col("sector").isNotNull(), struct(neg_log_score, "sector"))
    scored = skew_safe_lookup(weight_sums, sector_stats, "sector").select(
        "domain", candidate.alias("choice")
    )
    best_sectors = scored.groupBy("domain").agg(F.min("choice")["sector"].alias("best"))
    most_frequent_sector = sector_stats.agg(
        F.min(struct(-col("size"), "sector"))["sector"]
    ).scalar()
    predicted_sector = coalesce("best", most_frequent_sector).alias("predicted_sector")
    return companies.join(best_sectors, "domain", "left").select(
        "domain", "sector", "held_out", predicted_sector
    )


def _join_word_weights(tokens: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Join each token to its word's ``weight`` per ``sector``. Callers should ignore rows with a null sector.

    Tokens are skewed toward a few frequent words. Their weights are materialized separately so that Spark
    sees their small size and broadcasts them; only the remaining tokens are shuffled. Spark's size estimate
    does not account for the rows added by explode, so both joins prevent it from broadcasting the tokens.
    """
    weight = _fixed_point_log(col("count") + 1).alias("weight")
    counts_with_mean = word_counts.withColumn(
        "mean", avg("count").over(Window.partitionBy("word"))
    )
    is_common = (
        col("mean") * _COMMON_WEIGHTS >= word_counts.agg(F.sum("count")).scalar()
    )
    common_weights = materialize_as_files(
        counts_with_mean.filter(is_common)
        .select("word", "sector", weight)
        .hint("rebalance")
    )
    rare_tokens = tokens.join(common_weights, "word", "left_anti").join(
        word_counts.select("word", "sector", weight).hint("merge"), "word"
    )
    return tokens.join(common_weights, "word", "left").unionByName(rare_tokens)


def _fixed_point_log(value: Column | str) -> Column:
    """Return the log scaled by 1e6 as a bigint. Integer sums are order-independent, so equal texts score equally."""
    return F.round(log(value) * 1e6).cast("bigint")
