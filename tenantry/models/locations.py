"""Forecast occupied desks per location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, col, least, lit, posexplode, when

from tenantry.functions.measures import null_to_zero, positive_part, safe_divide, total
from tenantry.models.fitting import to_feature_array, fit_linear_regression, predict
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators.timelines import value_at_month_offset, with_month_bounds


def forecast_location_occupancy(
    occupancy: DataFrame, months_ahead: int = 3, held_out_months: int = 3
) -> DataFrame:
    """Forecast occupancy for each open location from an origin ``held_out_months`` before the latest month.

    Occupancy is mean-reverting: empty buildings fill up and full ones lose a few members. One regression
    pooled over all locations predicts the change in occupancy rate from the vacancy rate at each horizon.
    The model uses no data after the origin. With no months held out, the forecast covers future months.
    """
    horizons = range(1, months_ahead + 1)
    monthly_occupancy = with_month_bounds(
        get_monthly_openings(occupancy, "location_uuid")
        .groupBy("location_uuid", "month")
        .agg(total("desk_occ").alias("last_desks"), total("capacity").alias("capacity"))
        .withColumn(
            "later",
            array(
                *(
                    null_to_zero(
                        value_at_month_offset("last_desks", ["location_uuid"], n)
                    )
                    for n in horizons
                )
            ),
        )
    )
    horizon = col("index") + 1
    desks = col("last_desks")
    capacity = col("capacity")
    vacancy_rate = least(positive_part(1 - safe_divide(desks, capacity)), lit(1.0))
    features = [
        term
        for n in horizons
        for term in (horizon == n, when(horizon == n, vacancy_rate))
    ]
    features_df = (
        monthly_occupancy.filter(capacity > 0)
        .select("*", posexplode("later").alias("index", "actual_desks"))
        .withColumns(
            {
                "features": to_feature_array(features),
                "target_month": add_months("month", horizon),
            }
        )
    )
    origin_month = add_months("latest_month", -held_out_months)
    train_df = features_df.filter(col("target_month") <= origin_month).select(
        "features",
        safe_divide(col("actual_desks") - desks, capacity).alias("label"),
        capacity.alias("weight"),
    )
    forecasts = predict(
        fit_linear_regression(train_df, len(features)),
        features_df.filter(col("month") == origin_month),
    )
    return forecasts.select(
        "location_uuid",
        col("target_month").alias("month"),
        "last_desks",
        "actual_desks",
        positive_part(desks + capacity * col("prediction")).alias("forecast_desks"),
    )
