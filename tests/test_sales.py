from datetime import date, datetime

import pytest

from tenantry.definitions import load_sql
from tenantry.sales import breakdowns, history, queries
from tests.comparing import assert_matches_sql, assert_rows
from tests.warehouses import make_table_df

MAY = date(2019, 5, 1)


@pytest.fixture
def locations(spark):
    return make_table_df(
        spark,
        "dim_location",
        [(region, region, False) for region in ("East", "North", "West")],
    )


def make_transfers_df(spark, *rows):
    ledger = [
        (1, reserved_at, "a", "A", location, "Transfer In", "Resize", desks, loaded_at)
        for reserved_at, location, desks, loaded_at in rows
    ]
    return make_table_df(spark, "desk_transactions", ledger)


def test_global_account_sales_have_consecutive_ids(spark, source):
    sales = queries.account_sales_global(spark, source)
    assert_matches_sql(
        sales.drop("id"), load_sql("account_sales_across_regions"), source
    )
    ids = sorted(row.id for row in sales.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_net_sales_are_recomputed_for_each_period_grain(spark, locations):
    april = datetime(2019, 4, 2)
    may = datetime(2019, 5, 2)
    ledger = make_transfers_df(spark, (april, "East", 5, april), (may, "East", -3, may))
    report = breakdowns.sales_by_period(ledger, locations, periods=("Month", "Year"))
    upgrades = report.filter("include_jv AND select_grouping = 'Global'").select(
        "period_start", "upgrades"
    )
    assert_rows(upgrades, [(date(2019, 4, 1), 5), (MAY, 0), (date(2019, 1, 1), 2)])


def test_transfer_flows_are_capped_at_account_desk_losses(spark, locations):
    day = datetime(2019, 5, 2)
    ledger = make_transfers_df(
        spark, (day, "East", -4, day), (day, "North", 2, day), (day, "West", 6, day)
    )
    flows = breakdowns.transfer_flows(ledger, locations)
    assert_rows(flows, [(MAY, "East", "North", 1.0, 1), (MAY, "East", "West", 3.0, 1)])


def test_replay_includes_only_rows_loaded_before_each_run(spark, locations):
    reserved_at = datetime(2018, 6, 15)
    loaded_at_cutoff = datetime(2019, 5, 30, 2)
    loaded_before_cutoff = datetime(2019, 6, 1, 1, 59)
    ledger = make_transfers_df(
        spark,
        (reserved_at, "East", 5, loaded_at_cutoff),
        (reserved_at, "West", -3, loaded_before_cutoff),
    )
    replay = history.trailing_sales_replay(
        ledger, locations, date(2019, 5, 30), date(2019, 6, 2)
    )
    actual = [
        (row.window_start.month, row.upgrades) for row in sorted(replay.collect())
    ]
    assert actual == [(6, 0), (6, 5), (6, 2), (7, 0)]
    with pytest.raises(ValueError, match="before the first"):
        history.trailing_sales_replay(
            ledger, locations, date(2019, 6, 2), date(2019, 5, 30)
        )
