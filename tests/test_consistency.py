"""Reconciliation tests for metrics within a report and across independently computed reports."""

from collections import Counter

import pytest

from tenantry.catalog import QUERIES


@pytest.fixture
def rows_of(spark, messy):
    def run_query(name):
        rows = QUERIES[name](spark, messy).collect()
        assert rows
        return rows

    return run_query


def sum_by_keys(rows, measure, *keys):
    sums = Counter()
    for row in rows:
        sums[tuple(row[key] for key in keys)] += row[measure] or 0
    return sums


def test_snapshot_and_fallback_months_are_disjoint(rows_of):
    snapshot_months = {row.month for row in rows_of("snapshot_occupancy")}
    assert snapshot_months.isdisjoint(
        row.month for row in rows_of("fallback_occupancy")
    )


def test_netting_across_regions_never_increases_upgrades(rows_of):
    group_keys = ("month", "account_uuid", "account_name")
    regional_upgrades = sum_by_keys(
        rows_of("account_sales_by_region"), "upgrades", *group_keys
    )
    assert (
        sum_by_keys(rows_of("account_sales_global"), "upgrades", *group_keys)
        < regional_upgrades
    )


def test_monthly_totals_match_across_sales_reports(rows_of):
    regional_rows = [
        row for row in rows_of("sales_vs_goal_by_region") if row.region and row.month
    ]
    expected = {(row.region, row.month): row.total_desk_sales for row in regional_rows}
    assert {
        (row.region, row.month): row.final_sales
        for row in rows_of("sales_restatements")
    } == expected
    month_end_rows = {
        (row.region, row.report_date.replace(day=1)): row
        for row in sorted(rows_of("sales_pacing"))
    }
    assert {key: row.sales_to_date for key, row in month_end_rows.items()} == expected
    period_rows = [
        row
        for row in rows_of("sales_by_period")
        if row[:3] == ("Month", "Region", False)
    ]
    assert {
        row[3:5]: row.total_desk_sales
        for row in period_rows
        if row.user_selection != "(Unknown)"
    } == expected


def test_netting_at_coarser_grain_never_increases_upgrades(rows_of):
    rows = rows_of("upgrade_overstatement")
    assert all(
        row.reported_upgrades >= row.account_upgrades >= row.organization_upgrades
        for row in rows
    )


def test_bridges_reconcile_opening_and_closing_balances(rows_of):
    for row in rows_of("desk_movement_bridge"):
        gained_desks = row.new_desks + row.returned_desks + row.expansion_desks
        assert (
            row.opening_desks + gained_desks - row.contraction_desks - row.churned_desks
            == row.closing_desks
        )
    for row in rows_of("capacity_bridge"):
        assert (
            row.opening_desks + row.added_desks - row.removed_desks + row.resized_desks
            == row.closing_desks
        )
    for row in rows_of("net_absorption"):
        assert row.bom_desks + row.taken_desks - row.released_desks == row.eom_desks


def test_drilldown_sums_desks_and_counts_distinct_accounts(rows_of):
    rows = rows_of("occupancy_drilldown")
    rows_by_level = [
        [row for row in rows if row.level == level]
        for level in ("all", "region", "location")
    ]
    company, regions, locations = (
        sum_by_keys(level_rows, "desk_occ", "month") for level_rows in rows_by_level
    )
    assert company == regions == locations
    company, regions, locations = (
        sum_by_keys(level_rows, "accounts_count", "month")
        for level_rows in rows_by_level
    )
    assert company < regions < locations


def test_projection_preserves_total_account_count(rows_of):
    accounts_by_month = sum_by_keys(
        rows_of("size_band_projection"), "expected_accounts", "months_ahead"
    )
    assert list(accounts_by_month.values()) == pytest.approx(
        [accounts_by_month[(0,)]] * 13
    )
