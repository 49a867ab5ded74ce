"""Test that sketch estimates are within tolerance of exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tenantry.functions.months import shift_month
from tenantry.occupancy import queries, sketches
from tests.warehouses import make_table_df, read_rows


def regional_rows(source, table, excluded_regions=()):
    regions = {
        row["location_uuid"]: row["region"] for row in read_rows(source, "dim_location")
    }
    rows = [
        {**row, "region": regions.get(row["location_uuid"])}
        for row in read_rows(source, table)
    ]
    return [
        row
        for row in rows
        if row["month"] and row["region"] not in (None, *excluded_regions)
    ]


def near(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_member_counts(spark, source):
    groups = defaultdict(list)
    for row in regional_rows(source, "snapshot_occupied_desks", ["India"]):
        groups[row["month"], row["region"]].append(row)
        groups[row["month"], "(All)"].append(row)
    id_cols = ("reservable_uuid", "account_uuid", "organization_uuid")
    expected = {}
    for key, rows in groups.items():
        distinct_counts = [
            len({row[column] for row in rows} - {None}) for column in id_cols
        ]
        expected[key] = (
            sum(row["real_capacity"] or 0 for row in rows),
            *map(near, distinct_counts),
        )
    assert {
        row[:2]: row[2:]
        for row in queries.approx_member_counts(spark, source).collect()
    } == expected


def test_trailing_accounts(spark, source):
    active_accounts = defaultdict(set)
    for row in regional_rows(source, "bom_eom_occ_cap"):
        if (row["desk_occ"] or 0) > 0 and row["account_uuid"] is not None:
            for region in (row["region"], "(All)"):
                active_accounts[row["month"].replace(day=1), region].add(
                    row["account_uuid"]
                )
    expected = {}
    for month, region in active_accounts:
        window = [
            active_accounts[key]
            for lag in range(12)
            if (key := (shift_month(month, -lag), region)) in active_accounts
        ]
        expected[month, region] = (near(len(set().union(*window))), len(window))
    assert {
        row[:2]: row[2:]
        for row in queries.approx_trailing_accounts(spark, source).collect()
    } == expected


def test_account_size_quantiles(spark, source):
    desks, sizes = Counter(), defaultdict(list)
    for row in regional_rows(source, "bom_eom_occ_cap"):
        if row["bom_or_eom"] == "bom" and row["account_uuid"] is not None:
            desks[row["month"].replace(day=1), row["region"], row["account_uuid"]] += (
                row["desk_occ"] or 0
            )
    for key, size in sorted((+desks).items(), key=lambda item: item[1]):
        sizes[key[:2]].append(size)
    rows = queries.approx_account_size_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(sizes)
    for row in rows:
        group = sizes[row[:2]]
        assert (row.accounts, row.max_desks) == (len(group), group[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in group
            assert bisect_left(group, estimate) / len(group) <= quantile + 0.005
            assert bisect_right(group, estimate) / len(group) >= quantile - 0.005


def test_region_overlap(spark, source):
    accounts = defaultdict(set)
    for row in regional_rows(source, "snapshot_occupied_desks", ["India"]):
        if row["account_uuid"] is not None:
            accounts[row["month"], row["region"]].add(row["account_uuid"])
    # These sets are within the sketch's capacity, so the estimates are exact.
    expected = {
        (month, region_a, region_b): (
            len(accounts_a | accounts_b),
            len(accounts_a & accounts_b),
        )
        for (month, region_a), accounts_a in accounts.items()
        for (other_month, region_b), accounts_b in accounts.items()
        if month == other_month and region_a < region_b
    }
    assert {
        row[:3]: row[3:]
        for row in queries.approx_region_overlap(spark, source).collect()
    } == expected


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    def make_rentals_df(location, start, end):
        id_cols = dict.fromkeys(
            ("account_uuid", "reservable_uuid", "organization_uuid"),
            col("id").cast("string"),
        )
        constant_cols = {
            "month": lit(date(2019, 1, 1)),
            "location_uuid": lit(location),
            "real_capacity": lit(1),
        }
        return spark.range(start, end).withColumns(id_cols | constant_cols)

    occupied = make_rentals_df("e", 0, 505_000).union(
        make_rentals_df("w", 495_000, 1_000_000)
    )
    locations = make_table_df(spark, "dim_location", [("e", "East"), ("w", "West")])
    (overlap,) = sketches.approx_region_overlap(occupied, locations).collect()
    assert (overlap.either_accounts, overlap.shared_accounts) == (
        near(1_000_000),
        pytest.approx(10_000, rel=0.2),
    )
    counts = {
        row.region: row.accounts
        for row in sketches.approx_member_counts(occupied, locations).collect()
    }
    assert counts == {
        "East": near(505_000),
        "West": near(505_000),
        "(All)": near(1_000_000),
    }
