"""Test the growth table's business rules on datasets small enough to verify by hand."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenantry.growth.editions import Edition
from tenantry.occupancy import regional
from tenantry.plans.growth_refresh import (
    growth_editions_refresh,
    growth_table_changes,
    regional_growth_refresh,
)
from tenantry.retention.regional import next_month_retention
from tenantry.sales import goals
from tenantry.sales.queries import sales_vs_goal_global
from tenantry.settings import GROWTH_RUN_AT
from tenantry.sources.schemas import SchemaError
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.plan_checks import run_with_plans
from tests.stopping import stopped_at
from tests.warehouses import as_arrow, make_table_df, write_warehouse

MAY = date(2019, 5, 1)
JUNE = date(2019, 6, 1)
JULY = date(2019, 7, 1)
LOCATIONS = [
    ("e", "East", False),
    ("w", "West", False),
    ("i", "India", False),
    ("jv", "East", True),
    ("?", "East", None),
]


def occupancy_row(month, location, account, desks, capacity=10):
    return (
        month,
        location,
        account,
        f"{location}-{account}",
        capacity,
        desks,
        capacity,
        desks,
        "bom",
    )


def transaction_row(
    month, location, account, desks, action="Transfer In", transfer_type="Resize"
):
    timestamp = datetime(month.year, month.month, 1)
    return (
        1,
        timestamp,
        account,
        account,
        location,
        action,
        transfer_type,
        desks,
        timestamp,
    )


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("growth"),
        dim_location=LOCATIONS,
        dim_account=[("a", "org"), ("b", "org")],
        bom_eom_occ_cap=[
            occupancy_row(MAY, "e", "a", 8),
            occupancy_row(MAY, "e", "b", 2),
            occupancy_row(MAY, "w", "a", 9),
            occupancy_row(MAY, "i", "a", 5),
            occupancy_row(JUNE, "e", "a", 12),
            occupancy_row(JUNE, "w", "b", 1),
            occupancy_row(JULY, "e", "a", 3),
        ],
        snapshot_desks=[(JUNE, "e", "unit", 20)],
        monthly_churn=[(date(2019, 5, 31), "e", 2)],
        occupancy_targets=[(MAY, "East", 40.0), (MAY, "West", 0.0)],
        desk_transactions=[
            transaction_row(MAY, "e", "a", 4),
            transaction_row(MAY, "w", "a", -3),
            transaction_row(MAY, "i", "c", 7, "Move In", None),
            transaction_row(JULY, "e", "a", 1),
        ],
        desk_sales_goals=[
            (1, "Region", "East", MAY, 8.0),
            (2, "Global", "Global", MAY, 16.0),
        ],
    )


@pytest.fixture(scope="module")
def growth(spark, warehouse):
    return {
        (row.report_month, row.region): row
        for row in regional_growth_refresh(spark, warehouse).collect()
    }


def test_regional_row_includes_all_measures(growth):
    occupancy = (20, 10, 0.5, 1, 20, 10, 0.5)
    targets = (40, 0.25, 1000, 0)
    sales = (0, 4, 4, 8, 0.5)
    members = (2, 1)
    churn = (2, 0.2)
    retention = (1.2,)
    assert (
        growth[MAY, "East"][3:]
        == occupancy + targets + sales + members + churn + retention
    )


def test_single_snapshot_row_disables_fallback_for_all_regions_in_month(growth):
    assert (JUNE, "West") not in growth
    east = growth[JUNE, "East"]
    assert (
        east.desk_cap_bom,
        east.desk_occ_bom,
        east.accounts_count,
        east.nonhd_cap_bom,
    ) == (20, None, None, 0)


def test_company_rollup_sums_counts_and_averages_rates(growth):
    company = growth[MAY, "(All)"]
    assert (company.desk_cap_bom, company.accounts_count, company.orgs_count) == (
        30,
        3,
        2,
    )
    assert (
        company.desk_occ_perc_bom,
        company.nonhd_desk_occ_perc_bom,
    ) == pytest.approx((0.7, 1.4))
    assert (
        company.occ_perc_to_target,
        company.retention_perc,
        company.churn_target,
    ) == (0.25, 1.2, 1000)


def test_company_sales_are_netted_across_all_regions(growth):
    assert (MAY, "India") not in growth
    company = growth[MAY, "(All)"]
    assert (company.new_sales, company.upgrades, company.sales_perc_to_goal) == (
        7,
        1,
        0.5,
    )


def test_company_sales_exclude_new_month_when_run_early_on_first_day(growth):
    assert (growth[JULY, "East"].series_month, growth[JULY, "East"].upgrades) == (0, 1)
    assert growth[JULY, "(All)"].upgrades is None


def test_company_rollup_excludes_filler_rows(growth):
    filler = growth[date(2017, 10, 1), "Japan"]
    assert (filler.series_month, filler.desk_cap_bom, filler.retention_perc) == (
        21,
        None,
        0,
    )
    assert (date(2017, 10, 1), "(All)") not in growth


def test_regions_sales_and_filler_rows_are_computed_per_edition(spark, tmp_path):
    desks_by_location = {"e": 1, "i": 2, "jv": 4, "?": 8, "unknown": 16}
    source = write_warehouse(
        tmp_path,
        dim_location=[*LOCATIONS, ("nowhere", None, False)],
        bom_eom_occ_cap=[
            occupancy_row(JULY, "e", "a", 8),
            occupancy_row(JULY, "i", "a", 5),
            occupancy_row(JULY, "nowhere", "a", 1),
        ],
        desk_transactions=[
            transaction_row(JULY, location, "a", desks, "Move In", None)
            for location, desks in desks_by_location.items()
        ],
    )
    editions_df = growth_editions_refresh(spark, source)
    filler_rows = [
        ("group", date(2017, month, 1), "India", None, None) for month in range(1, 6)
    ]
    assert_rows(
        editions_df.select(
            "edition", "report_month", "region", "desk_occ_bom", "new_sales"
        ),
        [
            ("group", JULY, "East", 8.0, 13.0),
            ("group", JULY, "India", 5.0, 2.0),
            ("group", JULY, "(All)", 13.0, 31.0),
            *filler_rows,
            ("core", JULY, "East", 8.0, 1.0),
            ("core", JULY, "(All)", 8.0, None),
        ],
    )


def test_default_edition_matches_daily_table_regardless_of_other_editions(
    spark, warehouse, growth
):
    editions = [
        Edition("plain"),
        Edition("other", excluded_regions=["East"], joint_ventures=True),
    ]
    editions_df = growth_editions_refresh(spark, warehouse, editions=editions)
    assert_rows(
        editions_df.filter("edition = 'plain'").drop("edition"), growth.values()
    )
    with pytest.raises(ValueError, match="a name of its own"):
        growth_editions_refresh(spark, warehouse, editions=[Edition(), Edition()])


def test_late_arriving_transactions_are_reported_as_restatements(spark, tmp_path):
    def late_transaction_row(month, desks):
        return (*transaction_row(month, "e", "a", desks)[:-1], datetime(2019, 6, 1, 2))

    source = write_warehouse(
        tmp_path,
        dim_location=LOCATIONS,
        bom_eom_occ_cap=[
            occupancy_row(month, "e", "a", 8)
            for month in (date(2018, 6, 1), MAY, JUNE, JULY)
        ],
        desk_transactions=[
            *(
                transaction_row(month, "e", "a", 4)
                for month in (date(2018, 6, 1), MAY, JUNE)
            ),
            late_transaction_row(MAY, -1),
            late_transaction_row(JUNE, 2),
        ],
    )
    changes_df = growth_table_changes(spark, source).filter(
        "column_name IN ('upgrades', 'desk_occ_bom')"
    )
    assert_rows(
        changes_df,
        [
            (date(2018, 6, 1), "(All)", "all", "upgrades", 4.0, None, "removed"),
            (MAY, "East", "region", "upgrades", 4.0, 3.0, "restated"),
            (MAY, "(All)", "all", "upgrades", 4.0, 3.0, "restated"),
            (JUNE, "East", "region", "upgrades", 4.0, 6.0, "updated"),
            (JUNE, "(All)", "all", "upgrades", None, 6.0, "added"),
            (JULY, "East", "region", "desk_occ_bom", None, 8.0, "added"),
            (JULY, "(All)", "all", "desk_occ_bom", None, 8.0, "added"),
        ],
    )


def test_identical_run_timestamps_produce_no_changes(spark, messy):
    assert growth_table_changes(spark, messy, old_run_at=GROWTH_RUN_AT).isEmpty()


def test_compared_runs_share_fact_table_scans(as_if_large, messy):
    _, plans = run_with_plans(growth_table_changes, as_if_large, messy)
    plan_text = "".join(plans)
    assert [
        plan_text.count(f"/{name}.parquet")
        for name in ("bom_eom_occ_cap", "snapshot_occupied_desks")
    ] == [3, 1]


def test_old_run_at_can_be_later_than_run_at(spark, warehouse):
    changes_df = growth_table_changes(
        spark, warehouse, old_run_at=GROWTH_RUN_AT, run_at=datetime(2019, 6, 30)
    )
    assert_rows(
        changes_df.filter(
            "region = 'East' AND column_name IN ('desk_occ_bom', 'retention_perc')"
        ),
        [
            (JUNE, "East", "region", "retention_perc", 0.25, None, "removed"),
            (JULY, "East", "region", "desk_occ_bom", 3.0, None, "removed"),
        ],
    )


def test_interrupted_refresh_preserves_previous_table(
    spark, warehouse, empty, output, growth
):
    previous_rows = regional_growth_refresh(
        spark, empty, output, view="default.growth"
    ).collect()
    with stopped_at("regional_growth"):
        regional_growth_refresh(spark, warehouse, output, view="default.growth")
    assert_rows(Table(spark, f"{output}/regional_growth").read(), previous_rows)
    assert_rows(spark.table("default.growth"), previous_rows)
    rerun_df = regional_growth_refresh(spark, warehouse, output, view="default.growth")
    assert (
        set(rerun_df.collect())
        == set(spark.table("default.growth").collect())
        == set(growth.values())
    )


def test_missing_column_fails_refresh_before_writing(spark, tmp_path, output):
    source = write_warehouse(tmp_path / "source")
    pq.write_table(
        as_arrow("desk_sales_goals", []).drop_columns("goal"),
        f"{source}/desk_sales_goals.parquet",
    )
    with pytest.raises(SchemaError, match="goal"):
        regional_growth_refresh(spark, source, output)
    assert not Path(output).exists()


def test_null_snapshot_month_produces_empty_fallback(spark, warehouse):
    tables = Warehouse(spark, warehouse)
    snapshot_df = make_table_df(spark, "snapshot_desks", [(None, "unknown", "unit", 1)])
    assert regional.select_fallback_rows(
        tables.occupancy, snapshot_df, tables.locations
    ).isEmpty()


def test_desks_with_null_account_are_never_retained(spark):
    rows = [
        occupancy_row(month, "e", account, 5)
        for month in (MAY, JUNE, None)
        for account in ("a", None)
    ]
    retention_df = next_month_retention(
        make_table_df(spark, "bom_eom_occ_cap", rows),
        make_table_df(spark, "dim_location", LOCATIONS),
    )
    assert_rows(
        retention_df, [(MAY, "East", 0.5), (JUNE, "East", None), (None, "East", None)]
    )


def test_goals_are_deduplicated_by_id_and_do_not_fan_out_sales(spark):
    transactions = [
        transaction_row(MAY, "e", "a", 5, "Move In"),
        transaction_row(MAY, "e", "b", -9),
        transaction_row(MAY, "jv", "a", 100),
        transaction_row(MAY, "?", "a", 100),
    ]
    goal_rows = [(goal_id, "Region", "East", MAY, 10 / 3) for goal_id in (1, 1, 2)] + [
        (3, "Country", "East", MAY, 7.0)
    ]
    report_df = goals.sales_vs_goal_by_region(
        make_table_df(spark, "desk_transactions", transactions),
        make_table_df(spark, "dim_location", LOCATIONS),
        make_table_df(spark, "desk_sales_goals", goal_rows),
    )
    assert_rows(
        report_df, [("East", MAY, 5, 5, 10, 6.666666), (None, None, 0, 0, 0, 7.0)]
    )
