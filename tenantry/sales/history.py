"""Point-in-time sales, as reported before late-arriving transactions were loaded."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    convert_timezone,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    make_dt_interval,
    sequence,
    to_date,
)

from tenantry.functions.measures import positive_part, total
from tenantry.functions.months import month_start, shift_month
from tenantry.sales.netting import (
    to_movements,
    net_by_account,
    get_wholly_owned_bookings,
    get_attributed_bookings,
    daily_sales_deltas,
)
from tenantry.settings import HEAD_OFFICE_ZONE, TRAILING_MONTHS

# The growth table is refreshed every day at this hour, UTC.
REFRESH_HOUR = 2


def _first_visible_refresh_date(loaded_at_column: str) -> Column:
    return date_add(
        to_date(col(loaded_at_column) - make_dt_interval(hours=lit(REFRESH_HOUR))), 1
    )


def _window_start(run_date_column: str, time_zone: str, months: int) -> Column:
    refresh_at = col(run_date_column).cast("timestamp_ntz") + make_dt_interval(
        hours=lit(REFRESH_HOUR)
    )
    return add_months(
        month_start(convert_timezone(lit("UTC"), lit(time_zone), refresh_at)),
        1 - months,
    )


def sales_restatements(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare sales first reported after month-end close with current sales, per month and region."""
    keys = ["month", "region"]
    late_flag = col("late")
    is_late = _first_visible_refresh_date("loaded_at") > add_months("month", 1)
    netted = net_by_account(
        to_movements(
            get_attributed_bookings(transactions, locations),
            *keys,
            is_late.alias("late"),
        ),
        keys,
        count_if(late_flag).alias("late_rows"),
        (
            total("moved_in", ~late_flag)
            + positive_part(total("transferred", ~late_flag))
        ).alias("sold_in_time"),
    )
    first_reported = F.sum("sold_in_time")
    final_sales = F.sum(col("moved_in") + positive_part("transferred"))
    return netted.groupBy(keys).agg(
        F.sum("late_rows").alias("late_rows"),
        first_reported.alias("first_reported"),
        final_sales.alias("final_sales"),
        (final_sales - first_reported).alias("restated"),
    )


def trailing_sales_replay(
    transactions: DataFrame,
    locations: DataFrame,
    first_run: date,
    last_run: date,
    time_zone: str = HEAD_OFFICE_ZONE,
    months: int = TRAILING_MONTHS,
) -> DataFrame:
    """Reconstruct trailing company-wide sales as of each daily refresh, using only the rows loaded by then.

    The ledger is scanned once regardless of the number of days replayed: each transaction is assigned
    to the first refresh that includes it, and running sums give the totals for later refreshes.
    """
    if last_run < first_run:
        raise ValueError(f"the last run, {last_run}, is before the first, {first_run}")
    # Use a plain range predicate to allow data skipping, padded to cover any time zone.
    in_scan_range = col("date_reserved_local").between(
        *(
            lit(day).cast("timestamp_ntz")
            for day in (shift_month(first_run, -months), shift_month(last_run, 2))
        )
    )
    bookings = (
        get_wholly_owned_bookings(transactions.filter(in_scan_range), locations)
        .withColumn(
            "seen", greatest(_first_visible_refresh_date("loaded_at"), lit(first_run))
        )
        .filter(col("seen") <= last_run)
    )
    month_window = Window.partitionBy("month").orderBy("seen")
    running_totals = daily_sales_deltas(bookings, ["month"], "seen").select(
        "month",
        F.sum("new_sales").over(month_window).alias("new_sales"),
        F.sum("upgrades").over(month_window).alias("upgrades"),
        sequence(
            "seen",
            coalesce(date_sub(lead("seen").over(month_window), 1), lit(last_run)),
        ).alias("runs"),
    )
    date_spine = transactions.sparkSession.range(1).select(
        sequence(lit(first_run), lit(last_run)).alias("runs")
    )
    in_window = col("month").between(
        col("window_start"), add_months("window_start", months - 1)
    )
    new_sales = total("new_sales", in_window)
    upgrades = total("upgrades", in_window)
    return (
        running_totals.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("run_date", explode("runs"))
        .withColumn("window_start", _window_start("run_date", time_zone, months))
        .groupBy("run_date", "window_start")
        .agg(
            new_sales.alias("new_sales"),
            upgrades.alias("upgrades"),
            (new_sales + upgrades).alias("total_desk_sales"),
        )
    )
