"""Daily occupancy between monthly counts, rolled forward using the booking ledger."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    last_day,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from tenantry.functions.measures import null_to_zero, safe_divide, total
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators.regions import join_regions


def daily_committed_occupancy(
    occupancy: DataFrame, transactions: DataFrame, locations: DataFrame, run_date: date
) -> DataFrame:
    """Return each location's opening desks plus month-to-date bookings for every day through ``run_date``.

    On a month's last day, ``unexplained_desks`` is the next month's opening desks minus the committed desks.
    Both fact tables are pre-aggregated, so window partitions hold at most one row per month or per day of a month.
    """
    month = col("month")
    report_date = col("report_date")
    location_window = Window.partitionBy("location_uuid").orderBy("month")
    has_next_month = lead(month).over(location_window) == add_months(month, 1)
    date_spine = (
        join_regions(get_monthly_openings(occupancy), locations)
        .groupBy("location_uuid", "region", "month")
        .agg(
            total("capacity").alias("desk_cap"),
            total("desk_occ").alias("opening_desks"),
        )
        .withColumn(
            "next_opening",
            when(has_next_month, lead("opening_desks").over(location_window)),
        )
        .filter(month <= run_date)
        .withColumn(
            "report_date",
            explode(sequence(month, least(last_day(month), lit(run_date)))),
        )
    )
    daily_bookings = (
        transactions.withColumn("report_date", to_date("date_reserved_local"))
        .select("transaction_id", "location_uuid", "report_date", "desks_changed")
        .distinct()
        .groupBy("location_uuid", "report_date")
        .agg(F.sum("desks_changed").alias("booked_desks"))
    )
    month_to_date_window = Window.partitionBy("location_uuid", "month").orderBy(
        report_date
    )
    committed_desks = col("opening_desks") + F.sum(null_to_zero("booked_desks")).over(
        month_to_date_window
    )
    return date_spine.join(
        daily_bookings, ["location_uuid", "report_date"], "left"
    ).select(
        "location_uuid",
        "region",
        "report_date",
        "desk_cap",
        "opening_desks",
        null_to_zero("booked_desks").alias("booked_desks"),
        committed_desks.alias("committed_desks"),
        safe_divide(committed_desks, "desk_cap").alias("committed_perc"),
        when(
            report_date == last_day(month), col("next_opening") - committed_desks
        ).alias("unexplained_desks"),
    )
