"""Sales compared with goals.

Sales and goals are each aggregated to one row per selection and month before joining, to
avoid join fan-out.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_sub,
    dayofmonth,
    explode,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from tenantry.functions.measures import floored_sum, null_to_zero, safe_divide, total
from tenantry.functions.months import trailing_window
from tenantry.functions.text import hash_keys
from tenantry.operators.joins import filter_not_null
from tenantry.sales.netting import (
    ACCOUNT_KEYS,
    account_sales,
    get_wholly_owned_bookings,
    get_attributed_bookings,
    daily_sales_deltas,
    sales_totals,
)
from tenantry.settings import ALL, HEAD_OFFICE_ZONE, TRAILING_MONTHS

# Grouping levels at which goals are set. GLOBAL is also the only selection value at its level.
REGION = "Region"
GLOBAL = "Global"

SALES_COLUMNS = ["new_sales", "upgrades", "total_desk_sales"]


def goal_totals(goals: DataFrame) -> DataFrame:
    """Count and sum goals per grouping, selection and month, dropping null ids and duplicate rows."""
    return (
        filter_not_null(goals, "id")
        .distinct()
        .groupBy("select_grouping", "user_selection", "month")
        .agg(count("*").alias("goals"), floored_sum(col("goal")).alias("sales_goal"))
    )


def regional_goals(goals: DataFrame) -> DataFrame:
    """Return the region-level :func:`goal_totals` with a non-null region and month."""
    regional = filter_not_null(goal_totals(goals), "user_selection", "month").filter(
        col("select_grouping") == REGION
    )
    return regional.select(
        col("user_selection").alias("region"), "month", "goals", "sales_goal"
    )


def with_regional_goal(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Add the ``sales_goal`` for each row's region and month, defaulting to zero."""
    joined = sales.join(
        regional_goals(goals).drop("goals"), ["region", "month"], "left"
    )
    return joined.withColumn("sales_goal", null_to_zero("sales_goal"))


def regional_and_company_sales(
    bookings: DataFrame, goals: DataFrame, run_at: datetime, time_zone: str, months: int
) -> DataFrame:
    """Return monthly sales and goals per region, plus company-wide rows as in :func:`sales_vs_goal_global`.

    Bookings in the trailing window are exploded into a regional and a company-wide row, so one ledger scan
    serves both. Use ``is_company`` to distinguish them: a region or goal name may collide with the company label.
    """
    is_company = col("is_company")
    exploded = (
        bookings.withColumn("is_company", explode(lit([False, True])))
        .filter(~is_company | _in_trailing_window(run_at, time_zone, months))
        .withColumn("region", when(is_company, ALL).otherwise(col("region")))
    )
    targets = goal_totals(goals).filter(
        (col("select_grouping") == REGION) | _is_company_goal()
    )
    selection = when(_is_company_goal(), ALL).otherwise(col("user_selection"))
    targets = targets.select(
        "month",
        selection.alias("region"),
        _is_company_goal().alias("is_company"),
        "sales_goal",
    )
    keys = ["month", "region", "is_company"]
    sales = sales_totals(filter_not_null(exploded, "month", "region"), keys)
    return sales.join(targets, keys, "left").withColumn(
        "sales_goal", null_to_zero("sales_goal")
    )


def sales_vs_goal_by_region(
    transactions: DataFrame, locations: DataFrame, goals: DataFrame
) -> DataFrame:
    """Compare regional sales with goals using a full outer join.

    Sales with a null region or month keep their own rows. All unmatched goals are summed
    into the row where both region and month are null.
    """
    sales = sales_totals(
        get_wholly_owned_bookings(transactions, locations), ["region", "month"]
    )
    targets = goal_totals(goals).select(
        when(col("select_grouping") == REGION, col("user_selection")).alias(
            "goal_region"
        ),
        col("month").alias("goal_month"),
        col("sales_goal").cast("decimal(38,6)"),
    )
    join_condition = (col("region") == col("goal_region")) & (
        col("month") == col("goal_month")
    )
    return (
        sales.join(targets, join_condition, "full")
        .groupBy("region", "month")
        .agg(
            *(total(name).alias(name) for name in SALES_COLUMNS),
            total("sales_goal").cast("double").alias("sales_goal"),
        )
    )


def sales_vs_goal_global(
    transactions: DataFrame,
    locations: DataFrame,
    goals: DataFrame,
    run_at: datetime,
    time_zone: str = HEAD_OFFICE_ZONE,
    months: int = TRAILING_MONTHS,
) -> DataFrame:
    """Return company-wide sales and goals for the ``months`` ending with the month of ``run_at`` in ``time_zone``.

    Transfers are netted across regions, so a move between regions does not count as an upgrade.
    """
    recent_transactions = transactions.filter(
        _in_trailing_window(run_at, time_zone, months)
    )
    targets = goal_totals(goals).filter(_is_company_goal())
    return (
        sales_totals(
            get_wholly_owned_bookings(recent_transactions, locations), ["month"]
        )
        .join(targets, "month", "left")
        .select(
            lit(ALL).alias("region"),
            col("month").alias("report_month"),
            *SALES_COLUMNS,
            null_to_zero("sales_goal").alias("sales_goal"),
        )
    )


def _in_trailing_window(run_at: datetime, time_zone: str, months: int) -> Column:
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in trailing_window(run_at, time_zone, months)
    )
    return (col("date_reserved_local") >= start) & (col("date_reserved_local") < end)


def _is_company_goal() -> Column:
    return (col("select_grouping") == GLOBAL) & (col("user_selection") == GLOBAL)


def sales_goal_extract(
    transactions: DataFrame, locations: DataFrame, goals: DataFrame
) -> DataFrame:
    """Join each account's regional and company-wide sales to all matching goals, keeping unmatched goals.

    A goal repeats on every matching account row; ``hash_left`` and ``hash_right`` let a BI tool count it once.
    Spark cannot split skewed keys in a full outer join, so unmatched goals come from a separate anti join.
    """
    keys = ["select_grouping", "user_selection", "month"]
    selections = explode(
        create_map(lit(REGION), "region", lit(GLOBAL), lit(GLOBAL))
    ).alias(*keys[:2])
    bookings = get_wholly_owned_bookings(transactions, locations).select(
        "*", selections
    )
    hash_left, hash_right = hash_keys("id")
    targets = goals.distinct().select(
        *keys,
        col("id").alias("goal_id"),
        "goal",
        hash_left.alias("hash_left"),
        hash_right.alias("hash_right"),
    )
    sales = account_sales(bookings, keys).select(
        *keys, *ACCOUNT_KEYS, "new_sales", "upgrades"
    )
    unmatched_targets = targets.join(
        bookings.select(keys).distinct(), keys, "left_anti"
    )
    return sales.join(targets, keys, "left").unionByName(
        unmatched_targets, allowMissingColumns=True
    )


def goal_coverage(
    transactions: DataFrame, locations: DataFrame, goals: DataFrame
) -> DataFrame:
    """Label each region and month that has bookings or a goal as ``matched``, ``no_goal`` or ``no_sales``."""
    booking_counts = (
        get_attributed_bookings(transactions, locations)
        .groupBy("region", "month")
        .agg(count("*").alias("transactions"))
    )
    status = (
        when(col("goals") == 0, "no_goal")
        .when(col("transactions") == 0, "no_sales")
        .otherwise("matched")
    )
    return (
        booking_counts.join(regional_goals(goals), ["region", "month"], "full")
        .fillna(0)
        .withColumn("status", status)
    )


def sales_pacing(
    transactions: DataFrame, locations: DataFrame, goals: DataFrame
) -> DataFrame:
    """Compare each region's month-to-date sales with its prorated goal for every day of the month."""
    bookings = get_attributed_bookings(transactions, locations).withColumn(
        "day", to_date("date_reserved_local")
    )
    month_window = Window.partitionBy("region", "month").orderBy("day")
    # Forward-fill each booking day until the next one; the first range extends back to the start of the month.
    date_ranges = daily_sales_deltas(bookings, ["region", "month"], "day").withColumns(
        {
            "sold": F.sum(col("new_sales") + col("upgrades")).over(month_window),
            "since": when(row_number().over(month_window) == 1, col("month")).otherwise(
                col("day")
            ),
            "through": coalesce(
                date_sub(lead("day").over(month_window), 1), last_day("month")
            ),
        }
    )
    daily_sales = with_regional_goal(date_ranges, goals).withColumn(
        "report_date", explode(sequence("since", "through"))
    )
    mtd_sales = when(col("report_date") >= col("day"), col("sold")).otherwise(0)
    mtd_goal = (
        col("sales_goal") * dayofmonth("report_date") / dayofmonth(last_day("month"))
    )
    return daily_sales.select(
        "region",
        "report_date",
        mtd_sales.alias("sales_to_date"),
        "sales_goal",
        safe_divide(mtd_sales, mtd_goal).alias("pace"),
    )
