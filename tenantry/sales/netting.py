"""Sales definitions and netting rules.

New sales are move-in desks. Transfers are netted per account, and only a positive net counts as
an upgrade: one account's downgrade never offsets another's growth. This floor at zero makes
upgrades non-additive across regions and periods, so each grouping must be netted separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tenantry.functions.measures import positive_part, total
from tenantry.functions.months import month_start
from tenantry.operators.joins import filter_not_null
from tenantry.operators.regions import join_locations, filter_wholly_owned

MOVE_IN = "Move In"
MOVE_OUT = "Move Out"

# Each variant of an account's name is netted separately.
ACCOUNT_KEYS = ["account_uuid", "account_name"]


def get_wholly_owned_bookings(
    transactions: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return transactions excluding joint ventures, with nullable ``month`` and ``region`` columns."""
    return join_locations(transactions, filter_wholly_owned(locations)).withColumn(
        "month", month_start("date_reserved_local")
    )


def get_all_bookings(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return all transactions with ``month`` and ``region``; the region is null for unknown locations."""
    joined = transactions.join(
        locations.select("location_uuid", "region"), "location_uuid", "left"
    )
    return joined.withColumn("month", month_start("date_reserved_local"))


def get_attributed_bookings(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_wholly_owned_bookings` with a non-null month and region."""
    return filter_not_null(
        get_wholly_owned_bookings(transactions, locations),
        "date_reserved_local",
        "region",
    )


def _move_in_desks() -> Column:
    return when(col("action_type") == MOVE_IN, col("desks_changed")).otherwise(0)


def _is_transfer() -> Column:
    return col("transfer_type").isNotNull()


def account_sales(bookings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate upgrades and new sales by ``keys`` and account."""
    return bookings.groupBy(*keys, *ACCOUNT_KEYS).agg(
        positive_part(total("desks_changed", _is_transfer())).alias("upgrades"),
        F.sum(_move_in_desks()).alias("new_sales"),
    )


def to_movements(bookings: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Project bookings to the additive ``moved_in`` and ``transferred`` measures, plus ``passthrough_columns``.

    Account keys are null except on transfers, so partial aggregation combines the other rows before the shuffle.
    """
    return bookings.select(
        *passthrough_columns,
        *(when(_is_transfer(), col(name)).alias(name) for name in ACCOUNT_KEYS),
        _move_in_desks().cast("bigint").alias("moved_in"),
        when(_is_transfer(), col("desks_changed")).cast("bigint").alias("transferred"),
    )


def net_by_account(
    movements: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Sum :func:`to_movements` rows by ``keys`` and account. The result can be netted again at a coarser grain."""
    return movements.groupBy(*keys, *ACCOUNT_KEYS).agg(
        total("moved_in").alias("moved_in"),
        total("transferred").alias("transferred"),
        *measures,
    )


def aggregate_net_sales(
    netted: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate new sales, upgrades and total sales from rows already netted by the same ``keys``."""
    new_sales = F.sum("moved_in")
    upgrades = F.sum(positive_part("transferred"))
    return netted.groupBy(*keys).agg(
        new_sales.alias("new_sales"),
        upgrades.alias("upgrades"),
        (new_sales + upgrades).alias("total_desk_sales"),
        *measures,
    )


def sales_totals(bookings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate bookings into new sales, upgrades and total sales by ``keys``."""
    return aggregate_net_sales(
        net_by_account(to_movements(bookings, *keys), keys), keys
    )


def daily_sales_deltas(
    bookings: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return the change in ``new_sales`` and ``upgrades`` by ``keys`` and ``date_column``.

    Upgrades are non-additive but their deltas are additive, so running sums of the result give sales as
    of any day from a single ledger scan. Each account's window partition holds one row per day.
    """
    running_net = F.sum("transferred").over(
        Window.partitionBy(*keys, *ACCOUNT_KEYS).orderBy(date_column)
    )
    return (
        net_by_account(to_movements(bookings, *keys, date_column), [*keys, date_column])
        .withColumn(
            "upgraded",
            positive_part(running_net)
            - positive_part(running_net - col("transferred")),
        )
        .groupBy(*keys, date_column)
        .agg(F.sum("moved_in").alias("new_sales"), F.sum("upgraded").alias("upgrades"))
    )
