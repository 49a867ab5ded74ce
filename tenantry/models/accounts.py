"""Account churn prediction and segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    max_by,
    row_number,
    stddev_pop,
)

from tenantry.functions.measures import safe_divide
from tenantry.models.fitting import (
    to_feature_array,
    fit_logistic_regression,
    predict,
    with_feature_vector,
)
from tenantry.occupancy.facts import filter_to_month, filter_opening_rows
from tenantry.operators.timelines import (
    next_month_value,
    previous_month_value,
    with_month_bounds,
)
from tenantry.retention.activity import account_window, active_months
from tenantry.sources.storage import materialize, materialize_with_metrics

# Each k-means training row represents at most 1 / _PROFILE_ROWS of all accounts.
_PROFILE_ROWS = 5000


def score_account_churn(occupancy: DataFrame, model_path: str) -> DataFrame:
    """Return churn scores and actual outcomes for accounts active in the second-to-last month.

    The model is trained only on months whose outcome was known before the latest month. It is saved
    to ``model_path``, which must not already exist, and reloaded for scoring.
    """
    account_months = with_month_bounds(
        active_months(
            occupancy, F.sum("non_hotdesk_occ").alias("office_desks")
        ).withColumns(
            {
                "tenure": row_number().over(account_window()),
                "first_month": F.min("month").over(account_window()),
                "desks_before": previous_month_value("desks", ["account_uuid"]),
                "churned": next_month_value("desks", ["account_uuid"]).isNull(),
            }
        )
    )
    features = _churn_features()
    account_months = account_months.withColumn("features", to_feature_array(features))
    scoring_month = add_months("latest_month", -1)
    training_df = account_months.filter(col("month") < scoring_month).select(
        "features", col("churned").alias("label")
    )
    fit_logistic_regression(training_df, len(features)).save(model_path)
    scores = predict(
        GeneralizedLinearRegressionModel.load(model_path),
        account_months.filter(col("month") == scoring_month),
    )
    return scores.select(
        "account_uuid", "desks", "churned", col("prediction").alias("score")
    )


def _churn_features() -> list[Column]:
    """Return monthly account features covering size, desk type, month-over-month change and tenure."""
    desks = col("desks")
    previous_desks = col("desks_before")
    tenure = col("tenure")
    start_is_known = col("first_month") > col("earliest_month")
    return [
        *(desks >= threshold for threshold in (2, 4, 8, 16)),
        col("office_desks") == 0,
        desks < previous_desks,
        desks > previous_desks,
        previous_desks.isNull() & (tenure > 1),
        *(start_is_known & (tenure <= months) for months in (3, 12)),
        start_is_known & (tenure % 12 == 0),
    ]


def segment_accounts(
    occupancy: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster current accounts by their number of desks, locations and active months.

    K-means runs on the distinct profiles, weighted by account count, which gives the same
    objective as clustering every account with a fraction of the data.
    """
    features = [log("desks"), log1p("locations"), col("active_months")]
    current_accounts, metrics = materialize_with_metrics(
        _get_current_accounts(occupancy),
        accounts=count("*"),
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    if not metrics["accounts"]:
        return current_accounts.withColumn("segment", lit(0))
    feature_stats = zip(features, metrics["means"], metrics["spreads"], strict=True)
    scaled_features = to_feature_array(
        safe_divide(feature - mean, lit(stddev))
        for feature, mean, stddev in feature_stats
    )
    profiles = _build_weighted_profiles(
        current_accounts, metrics["accounts"]
    ).withColumn("features", scaled_features)
    model = KMeans(
        k=n_segments, seed=seed, weightCol="weight", predictionCol="segment"
    ).fit(with_feature_vector(profiles))
    return model.transform(
        with_feature_vector(current_accounts.withColumn("features", scaled_features))
    ).drop("features")


def _build_weighted_profiles(current_accounts: DataFrame, n_accounts: int) -> DataFrame:
    """Return the distinct profiles, splitting frequent ones into several rows that share their weight.

    MLlib ignores weights when initializing centroids. Without splitting, the many rare profiles
    would get most of the centroids, leaving just one for the majority of accounts.
    """
    profile_columns = ["desks", "locations", "active_months"]
    n_splits = ceil(col("count") * _PROFILE_ROWS / n_accounts).cast("int")
    weights = explode(array_repeat(col("count") / n_splits, n_splits))
    return materialize(
        current_accounts.groupBy(profile_columns)
        .count()
        .orderBy(profile_columns)
        .withColumn("weight", weights)
    )


def _get_current_accounts(occupancy: DataFrame) -> DataFrame:
    """Return accounts active in the latest month, with current desk and location counts and total active months."""
    accounts, metrics = materialize_with_metrics(
        active_months(occupancy)
        .groupBy("account_uuid")
        .agg(
            F.max("month").alias("month"),
            max_by("desks", "month").alias("desks"),
            count("*").alias("active_months"),
        ),
        latest=F.max("month"),
    )
    latest_month = metrics["latest"] or date(1970, 1, 1)
    location_counts = (
        filter_opening_rows(filter_to_month(occupancy, latest_month))
        .groupBy("account_uuid")
        .agg(count_distinct("location_uuid").alias("locations"))
    )
    current_accounts = accounts.filter(col("month") == latest_month).join(
        location_counts, "account_uuid"
    )
    return current_accounts.select(
        "account_uuid", "desks", "locations", "active_months"
    )
