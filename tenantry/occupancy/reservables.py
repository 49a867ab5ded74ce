"""Reservable-level history: vacancies, tenancies and capacity changes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from tenantry.functions.measures import null_to_zero, total
from tenantry.functions.months import months_apart
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators.joins import filter_not_null
from tenantry.operators.regions import join_regions
from tenantry.operators.timelines import next_month_value, with_run_id

_TENANCY_KEYS = ["reservable_uuid", "account_uuid"]


def vacancy_spells(occupancy: DataFrame) -> DataFrame:
    """Return each reservable's periods of consecutive vacant months, with their lost desk-months and outcome."""
    openings = get_monthly_openings(occupancy, "reservable_uuid")
    reservable_window = Window.partitionBy("reservable_uuid").orderBy("month")
    vacant_months = (
        openings.groupBy("reservable_uuid", "month")
        .agg(
            F.max("capacity").alias("capacity"),
            (null_to_zero(F.max("desk_occ")) <= 0).alias("vacant"),
        )
        .withColumn("next_listed", lead("month").over(reservable_window))
        .filter("vacant")
    )
    vacancies = (
        with_run_id(vacant_months, ["reservable_uuid"])
        .groupBy("reservable_uuid", "run")
        .agg(
            F.min("month").alias("first_month"),
            count("*").cast("int").alias("months"),
            total("capacity").alias("lost_desk_months"),
            F.max("month").alias("last_month"),
            F.max("next_listed").alias("next_listed"),
        )
    )
    outcome = (
        when(col("next_listed") == add_months("last_month", 1), "let")
        .when(col("last_month") == openings.agg(F.max("month")).scalar(), "ongoing")
        .otherwise("withdrawn")
    )
    return vacancies.select(
        "reservable_uuid",
        "first_month",
        "months",
        "lost_desk_months",
        outcome.alias("ending"),
    )


def get_occupied_months(occupancy: DataFrame) -> DataFrame:
    """Return one row per reservable, account and month in which the account occupied the reservable."""
    occupied_df = get_monthly_openings(occupancy, *_TENANCY_KEYS).filter(
        col("desk_occ") > 0
    )
    return occupied_df.groupBy(*_TENANCY_KEYS, "month").agg(
        F.max("desk_occ").alias("peak_desks")
    )


def build_tenancies(occupancy: DataFrame, as_of: date | None = date.max) -> DataFrame:
    """Merge consecutive months from :func:`get_occupied_months` into tenancies, up to and including ``as_of``.

    Tenancies still open at ``as_of`` have a null ``valid_to``. Each tenancy also stores its last ``month``,
    that month's ``last_desks`` and the ``earlier_peak`` of the preceding months, so that the last month
    can be rolled back without rereading the fact table.
    """
    first_month = F.min("month")
    last_month = F.max("month")
    as_of = lit(as_of).cast("date")
    last_desks = F.max(when(col("is_last"), col("peak_desks")))
    earlier_peak = F.max(when(~col("is_last"), col("peak_desks")))
    return (
        with_run_id(
            get_occupied_months(occupancy).filter(col("month") <= as_of), _TENANCY_KEYS
        )
        .withColumn("is_last", next_month_value("month", _TENANCY_KEYS).isNull())
        .groupBy(*_TENANCY_KEYS, "run")
        .agg(
            first_month.alias("valid_from"),
            when(last_month < as_of, add_months(last_month, 1)).alias("valid_to"),
            (months_apart(first_month, last_month) + 1).alias("months"),
            greatest(earlier_peak, last_desks).alias("peak_desks"),
            last_month.alias("month"),
            last_desks.alias("last_desks"),
            earlier_peak.alias("earlier_peak"),
        )
        .drop("run")
    )


def roll_back_tenancies(tenancies: DataFrame, as_of: date | None) -> DataFrame:
    """Roll back the latest month of :func:`build_tenancies` output; ``as_of`` is the second-latest month, if any."""
    as_of = lit(as_of).cast("date")
    is_truncated = col("month") > as_of
    return tenancies.filter(col("valid_from") <= as_of).select(
        *_TENANCY_KEYS,
        "valid_from",
        when(col("month") < as_of, col("valid_to")).alias("valid_to"),
        (col("months") - is_truncated.cast("int")).alias("months"),
        when(is_truncated, col("earlier_peak"))
        .otherwise(col("peak_desks"))
        .alias("peak_desks"),
    )


def advance_tenancies(
    open_tenancies: DataFrame, occupied_df: DataFrame, month: date
) -> DataFrame:
    """Advance open tenancies to a later ``month``: extend or close each one, and open new ones.

    ``occupied_df`` is the :func:`get_occupied_months` output for that month only.
    """
    incoming_tenancies = occupied_df.select(
        *_TENANCY_KEYS,
        col("month").alias("valid_from"),
        lit(1).alias("months"),
        "peak_desks",
    )
    # Do not merge a tenancy that ended before this month with a new one for the same reservable and account.
    reaches_month = (add_months("valid_from", "months") >= month).alias("reaches_month")
    tenancies = (
        open_tenancies.drop("valid_to")
        .unionByName(incoming_tenancies)
        .groupBy(*_TENANCY_KEYS, reaches_month)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("months").cast("int").alias("months"),
            F.max("peak_desks").alias("peak_desks"),
        )
    )
    end_month = add_months("valid_from", "months")
    return tenancies.select(
        *_TENANCY_KEYS,
        "valid_from",
        when(end_month <= month, end_month).alias("valid_to"),
        "months",
        "peak_desks",
    )


def capacity_bridge(offered: DataFrame, locations: DataFrame) -> DataFrame:
    """Break down each region's capacity change since its previous snapshot into added, removed and resized desks."""
    reservable_window = Window.partitionBy("region", "reservable_uuid").orderBy("month")
    region_window = Window.partitionBy("region").orderBy(unix_date("month"))
    desks_by_last_seen = (
        join_regions(filter_not_null(offered, "month", "reservable_uuid"), locations)
        .groupBy("region", "month", "reservable_uuid")
        .agg(null_to_zero(F.max("capacity")).alias("desks"))
        .withColumns(
            {
                "last_seen": lag("month").over(reservable_window),
                "desks_then": lag("desks").over(reservable_window),
            }
        )
        .groupBy("region", "month", "last_seen")
        .agg(F.sum("desks").alias("desks"), F.sum("desks_then").alias("desks_then"))
        .withColumn(
            "previous_month",
            F.max("month").over(
                region_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    is_retained = col("last_seen") == col("previous_month")
    monthly_totals = (
        desks_by_last_seen.groupBy("region", "month", "previous_month")
        .agg(
            F.sum("desks").alias("closing_desks"),
            total("desks", is_retained).alias("stayed_now"),
            total("desks_then", is_retained).alias("stayed_then"),
        )
        .withColumn("opening_desks", lag("closing_desks").over(region_window))
    )
    return filter_not_null(monthly_totals, "previous_month").select(
        "region",
        "month",
        "previous_month",
        "opening_desks",
        (col("closing_desks") - col("stayed_now")).alias("added_desks"),
        (col("opening_desks") - col("stayed_then")).alias("removed_desks"),
        (col("stayed_now") - col("stayed_then")).alias("resized_desks"),
        "closing_desks",
    )
