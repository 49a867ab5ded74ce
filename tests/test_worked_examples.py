"""Test reports on small inputs against hand-calculated results. Each case includes a null, a gap or a tie."""

from datetime import date, datetime

import pytest

from tenantry.catalog import QUERIES
from tests.comparing import assert_rows
from tests.warehouses import make_payload, write_warehouse

JAN, FEB, MAR, APR, MAY, JUNE, JULY = (date(2019, month, 1) for month in range(1, 8))
REGIONS = {"e": "East", "e2": "East", "w": "West", "i": "India", "x": None}
LOCATIONS = [(location, region, False) for location, region in REGIONS.items()]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a warehouse built from ``LOCATIONS`` and the given tables."""
    return lambda name, **tables: QUERIES[name](
        spark, write_warehouse(tmp_path, dim_location=LOCATIONS, **tables)
    )


def occupancy_row(month, account, desks, location="e", capacity=10, reservable="r"):
    return month, location, account, reservable, capacity, desks, None, None, "bom"


def rental_row(account, organization, desks, location="e", month=JAN, reservable="r"):
    return month, location, reservable, account, organization, desks


def transaction_row(
    day,
    desks,
    account="a",
    location="e",
    action="Move In",
    number=1,
    transfer_type=None,
):
    reserved_at = day and datetime(day.year, day.month, day.day, 23, 59)
    return (
        number,
        reserved_at,
        account,
        "name",
        location,
        action,
        transfer_type,
        desks,
        datetime(2019, 7, 1),
    )


def test_cohort_retention(run):
    fact_rows = [
        occupancy_row(JAN, "a", 2),
        occupancy_row(JAN, "b", 2),
        occupancy_row(MAR, "a", 6),
        occupancy_row(FEB, "b", None),
        occupancy_row(FEB, "c", 1),
    ]
    assert_rows(
        run(
            "cohort_retention",
            bom_eom_occ_cap=[*fact_rows, occupancy_row(APR, None, 9)],
        ),
        [
            (JAN, 0, 2, 4, 1.0, 1.0),
            (JAN, 1, 0, 0, 0.0, 0.0),
            (JAN, 2, 1, 6, 0.5, 1.5),
            (FEB, 0, 1, 1, 1.0, 1.0),
            (FEB, 1, 0, 0, 0.0, 0.0),
        ],
    )


def test_account_survival(run):
    active_months = {
        "founder": [JAN, FEB],
        "returner": [FEB, APR],
        "leaver": [FEB, MAR],
        "stayer": [FEB, MAR, APR],
    }
    fact_rows = [
        occupancy_row(month, account, 1)
        for account, months in active_months.items()
        for month in months
    ]
    fact_rows += [
        occupancy_row(APR, "newcomer", 1),
        occupancy_row(MAR, "large", 10),
        occupancy_row(APR, "large", None),
    ]
    expected = [("1", 1, 3, 1, 2 / 3), ("1", 2, 2, 1, 1 / 3), ("10+", 1, 1, 1, 0.0)]
    assert_rows(run("account_survival", bom_eom_occ_cap=fact_rows), expected)


def test_gross_and_logo_retention(run):
    fact_rows = [
        occupancy_row(JAN, "a", 2),
        occupancy_row(JAN, "b", 6),
        occupancy_row(FEB, "a", 12),
        occupancy_row(FEB, "b", 6, "w"),
        occupancy_row(APR, "a", None),
    ]
    assert_rows(
        run("gross_and_logo_retention", bom_eom_occ_cap=fact_rows),
        [
            (JAN, "East", 1, 2, 0.5, 0.25, 1.5),
            (JAN, "East", 3, 2, 0.0, 0.0, 0.0),
            (FEB, "East", 1, 1, 0.0, 0.0, 0.0),
            (FEB, "West", 1, 1, 0.0, 0.0, 0.0),
        ],
    )


def test_organization_retention(run):
    result = run(
        "organization_retention",
        bom_eom_occ_cap=[
            occupancy_row(JAN, "a", 4),
            occupancy_row(JAN, "alone", 4),
            occupancy_row(FEB, "sister", 6),
            occupancy_row(APR, "a", 1),
        ],
        dim_account=[("a", "org"), ("sister", "other"), ("alone", None)],
        organization_overrides=[
            ("sister", "org"),
            ("sister", "zeta"),
            ("sister", None),
        ],
    )
    assert_rows(result, [(JAN, 2, 1, 8, 0.5, 0.75), (FEB, 1, 1, 6, 0.0, 0.0)])


def test_churn_vs_trend(run):
    prior_year_month = date(2018, 1, 1)
    result = run(
        "churn_vs_trend",
        bom_eom_occ_cap=[
            occupancy_row(prior_year_month, "a", 10),
            occupancy_row(JAN, "a", 20),
            occupancy_row(MAR, "a", 40),
        ],
        monthly_churn=[
            (prior_year_month, "e", 5),
            (date(2019, 1, 31), "e", 2),
            (MAR, "e", None),
        ],
    )
    expected = [
        (prior_year_month, "East", 10, 5, None, None),
        (JAN, "East", 20, 2, 10.0, 0.2),
        (MAR, "East", 40, 0, 4.0, 0.0),
    ]
    assert_rows(result, expected)


def test_same_location_growth(run):
    prior_year_month = date(2018, 2, 1)
    fact_rows = [
        occupancy_row(prior_year_month, "a", 4),
        occupancy_row(JAN, "a", None),
        occupancy_row(FEB, "a", 6),
        occupancy_row(FEB, "a", 4, "e2"),
        occupancy_row(MAR, "a", 5),
    ]
    assert_rows(
        run("same_location_growth", bom_eom_occ_cap=fact_rows),
        [
            (prior_year_month, "East", 4, None, None, 0, None),
            (JAN, "East", 0, None, None, 0, None),
            (FEB, "East", 10, None, 1.5, 1, 0.5),
            (MAR, "East", 5, -0.5, None, 0, None),
        ],
    )


def test_location_ramp_up(run):
    fact_rows = [
        occupancy_row(JAN, "a", 9),
        occupancy_row(JAN, "a", 0, "x", capacity=0),
        occupancy_row(FEB, "a", None, "x"),
        occupancy_row(MAY, "a", 8, "x"),
    ]
    result = run(
        "location_ramp_up",
        bom_eom_occ_cap=[*fact_rows, occupancy_row(MAR, "a", 7, "w")],
    )
    assert_rows(
        result,
        [
            ("x", None, FEB, 0.8, None, None, 3),
            ("w", "West", MAR, None, None, None, None),
        ],
    )


def test_region_month_backfill(run):
    fact_rows = [
        occupancy_row(APR, "a", 3),
        occupancy_row(JUNE, "a", None),
        occupancy_row(MAY, "a", 1, "w"),
        occupancy_row(JULY, "a", 1, "i"),
    ]
    assert_rows(
        run("region_month_backfill", bom_eom_occ_cap=fact_rows),
        [
            (APR, "East", 3, "reported", 10, 3),
            (MAY, "East", 2, "gap", None, None),
            (JUNE, "East", 1, "reported", 10, None),
            (APR, "West", 3, "before_opening", None, None),
            (MAY, "West", 2, "reported", 10, 1),
            (JUNE, "West", 1, "after_closing", None, None),
        ],
    )


def test_vacancy_spells(run):
    fact_rows = [
        occupancy_row(JAN, None, 0, capacity=4),
        occupancy_row(JAN, None, None, capacity=6),
        occupancy_row(FEB, None, 0, capacity=None),
    ]
    fact_rows += [
        occupancy_row(MAR, "a", 2),
        occupancy_row(APR, None, -1),
        occupancy_row(JUNE, None, 0),
    ]
    expected = [
        ("r", JAN, 2, 6, "let"),
        ("r", APR, 1, 10, "withdrawn"),
        ("r", JUNE, 1, 10, "ongoing"),
    ]
    assert_rows(run("vacancy_spells", bom_eom_occ_cap=fact_rows), expected)


def test_goal_coverage(run):
    goals = [(1, "Region", "East", JAN, 2.5)] * 2 + [
        (2, "Region", "East", JAN, 2.5),
        (3, "Region", "West", JAN, None),
    ]
    transactions = [
        transaction_row(JAN, 1),
        transaction_row(JAN, 1),
        transaction_row(FEB, None),
        transaction_row(None, 1),
    ]
    assert_rows(
        run(
            "goal_coverage",
            desk_transactions=transactions,
            desk_sales_goals=[*goals, (4, "Country", "East", FEB, 1.0)],
        ),
        [
            ("East", JAN, 2, 2, 5.0, "matched"),
            ("East", FEB, 1, 0, 0.0, "no_goal"),
            ("West", JAN, 0, 1, 0.0, "no_sales"),
        ],
    )


def test_booking_conversion(run):
    transactions = [
        transaction_row(JAN, 2, "soon"),
        transaction_row(JAN, 3, "late"),
        transaction_row(JAN, 4, "too late"),
        transaction_row(JAN, None, "soon"),
    ]
    transactions += [
        transaction_row(JAN, 5, "cancelled"),
        transaction_row(JAN, -5, "cancelled"),
        transaction_row(FEB, 1, "soon", "w"),
    ]
    fact_rows = [
        occupancy_row(FEB, "soon", 2),
        occupancy_row(MAR, "soon", 2),
        occupancy_row(APR, "late", 3),
        occupancy_row(MAY, "too late", 4),
    ]
    result = run(
        "booking_conversion", desk_transactions=transactions, bom_eom_occ_cap=fact_rows
    )
    assert_rows(
        result, [(JAN, "East", 3, 2, 9, 4, 2.0), (FEB, "West", 1, 0, 1, 1, None)]
    )


SHEET_AND_OVERRIDES = {
    "override_sheet": [
        (1, "a", "A", "a.example", None),
        (2, None, "?", "n.example", "ana"),
        (3, "new", "N"),
    ],
    "organization_overrides": [
        *[("a", "org", "a.example", None)] * 2,
        ("a", "old", "A.example", "ben"),
        ("a", "older", "a.example", "ben"),
        (None, "nobody", None, "ana"),
    ],
}


def test_applied_override_rows(run):
    assert_rows(
        run("applied_override_rows", **SHEET_AND_OVERRIDES),
        [
            (1, "a", "org", "a.example", "a.example", None, None),
            (1, "a", "old", "a.example", "A.example", None, "ben"),
            (1, "a", "older", "a.example", "a.example", None, "ben"),
            (2, None, "nobody", "n.example", None, "ana", "ana"),
        ],
    )


def test_override_sheet_drift(run):
    assert_rows(
        run("override_sheet_drift", **SHEET_AND_OVERRIDES),
        [
            (1, "a", "old", "a.example", "A.example", None, "ben", "both"),
            (1, "a", "older", "a.example", "a.example", None, "ben", "decided_by"),
        ],
    )


def test_override_small_company_review(run):
    employees_by_domain = {"small": 499, "large": 500, "vague": "many"}
    result = run(
        "override_small_company_review",
        override_sheet=[
            (1, None, "", "small", "ana"),
            (2, "b", "", "large", "ana"),
            (3, "c", "", "vague", None),
        ],
        organization_overrides=[
            (None, "org", "small", "ben"),
            ("c", "org", "small", None),
        ],
        company_payloads=[
            (domain, make_payload(f"org-{domain}", employees))
            for domain, employees in employees_by_domain.items()
        ],
    )
    assert_rows(
        result,
        [
            (1, None, "small", "ana", "org-small", 499, "under_500", True),
            (3, "c", "vague", None, "org-vague", None, "unknown_size", False),
        ],
    )


def test_override_impact(run):
    rentals = [
        rental_row("a", "one", 2),
        rental_row("b", "two", 3),
        rental_row("c", None, 1),
        rental_row(None, "one", 2),
    ]
    result = run(
        "override_impact",
        snapshot_occupied_desks=[*rentals, rental_row("a", "one", None, "w")],
        organization_overrides=[
            ("b", "one"),
            ("b", "one"),
            ("c", "one"),
            (None, "stray"),
        ],
    )
    assert_rows(result, [(JAN, "East", 2, 1, 4, 0.5), (JAN, "West", 1, 1, 0, None)])


def test_account_hash_keys(run):
    # The MD5 digests of "abc" and the empty string come from the RFC 1321 test vectors.
    expected = [
        ("abc", 0x900150983CD24FB, 0x6963F7D28E17F72),
        ("", 0xD41D8CD98F00B20, 0x9800998ECF8427E),
    ]
    assert_rows(
        run("account_hash_keys", dim_account=[("abc", None), ("", "org")]), expected
    )


def test_top_organizations(run):
    tied_rentals = [rental_row(name, f"org-{name}", 1) for name in "abcdefghijk"]
    rentals = [
        *tied_rentals,
        rental_row("moved", "org-a", 3),
        rental_row(None, None, 6),
    ]
    result = run(
        "top_organizations",
        snapshot_occupied_desks=rentals,
        organization_overrides=[("moved", "org-k")] * 2,
    )
    expected_ties = [
        (JAN, "East", 2 + i, f"org-{name}", 1, 0.05, (5 + i) / 20)
        for i, name in enumerate("abcdefghi")
    ]
    assert_rows(result, [(JAN, "East", 1, "org-k", 4, 0.2, 0.2), *expected_ties])


def test_occupancy_by_sector(run):
    def make_profile(sector, employees, indexed_at):
        return make_payload(
            "org", employees, category={"sector": sector}, indexedAt=indexed_at
        )

    result = run(
        "occupancy_by_sector",
        snapshot_occupied_desks=[
            rental_row("a", "org", 6),
            rental_row("b", "unseen", 1),
            rental_row(None, None, 1),
        ],
        company_payloads=[
            ("a.example", make_profile("Mining", 5, None)),
            ("b.example", make_profile("Retail", 500, "2019")),
            ("c.example", make_profile("Energy", 5, "2019")),
        ],
    )
    assert_rows(
        result,
        [
            (JAN, "Retail", "enterprise", 6, 1, 0.75),
            (JAN, "(Unknown)", "unknown", 2, 1, 0.25),
        ],
    )


def test_snapshot_fact_reconciliation(run):
    capacity_rows = [
        (JAN, "e", "same", 10),
        (JAN, "e", "twice", 10),
        (JAN, "e", "twice", 10),
        (JAN, "e", "new", None),
    ]
    fact_rows = [
        occupancy_row(JAN, "a", 1, reservable=name)
        for name in ("same", "twice", "gone")
    ] + [occupancy_row(FEB, "a", 1)]
    assert_rows(
        run(
            "snapshot_fact_reconciliation",
            snapshot_desks=capacity_rows,
            bom_eom_occ_cap=fact_rows,
        ),
        [
            (JAN, "e", "twice", 20, 10, "capacity_differs"),
            (JAN, "e", "new", 0, None, "only_snapshot"),
            (JAN, "e", "gone", None, 10, "only_fact"),
        ],
    )


def test_churn_ledger_reconciliation(run):
    move_outs = [
        transaction_row(day, desks, action="Move Out")
        for day, desks in ((JAN, -2), (FEB, -1), (APR, -3), (None, -9))
    ]
    churn = [
        (date(2019, 1, 31), "e", 5),
        (FEB, "e", 1),
        (FEB, "e", None),
        (FEB, None, 7),
    ]
    result = run(
        "churn_ledger_reconciliation",
        monthly_churn=churn,
        desk_transactions=[*move_outs, transaction_row(JAN, 4)],
    )
    assert_rows(result, [(JAN, "e", 5, 2, 3, 3), (APR, "e", 0, 3, -3, 0)])


def test_overbooked_reservables(run):
    occupants_by_reservable = {
        "full": [("a", 4)],
        "over": [("a", 3)] * 2,
        "shared": [("a", 1), ("b", None)],
        "ghost": [(None, 1)],
    }
    rentals = [
        rental_row(account, None, desks, reservable=name)
        for name, rows in occupants_by_reservable.items()
        for account, desks in rows
    ]
    capacity_rows = [
        (JAN, "e", "full", 4),
        (JAN, "e", "over", 5),
        (JAN, "w", "over", 2),
        (JAN, "e", "shared", None),
    ]
    assert_rows(
        run(
            "overbooked_reservables",
            snapshot_occupied_desks=rentals,
            snapshot_desks=capacity_rows,
        ),
        [
            (JAN, "over", 6, 1, 5, "over_capacity"),
            (JAN, "shared", 1, 2, None, "several_accounts"),
            (JAN, "ghost", 1, 0, None, "not_offered"),
        ],
    )


def test_sales_goal_extract(run):
    goals = [(1, "Region", "East", JAN, 2.0)] * 2 + [(2, "Region", "East", JAN, None)]
    goals += [(3, "Country", "Peru", None, 7.0)]
    extract = run(
        "sales_goal_extract",
        desk_transactions=[transaction_row(JAN, 4)],
        desk_sales_goals=goals,
    )
    assert_rows(
        extract,
        [
            (
                "Region",
                "East",
                JAN,
                "a",
                "name",
                4,
                0,
                1,
                2.0,
                0xC4CA4238A0B9238,
                0xDCC509A6F75849B,
            ),
            (
                "Region",
                "East",
                JAN,
                "a",
                "name",
                4,
                0,
                2,
                None,
                0xC81E728D9D4C2F6,
                0xF067F89CC14862C,
            ),
            ("Global", "Global", JAN, "a", "name", 4, 0, None, None, None, None),
            (
                "Country",
                "Peru",
                None,
                None,
                None,
                None,
                None,
                3,
                7.0,
                0xECCBC87E4B5CE2F,
                0x8308FD9F2A7BAF3,
            ),
        ],
    )


def test_daily_committed_occupancy(run):
    second_day = date(2019, 6, 2)
    last_day = date(2019, 6, 30)
    transactions = [transaction_row(second_day, 3)] * 2 + [
        transaction_row(last_day, -1, action="Move Out", number=2),
        transaction_row(JULY, None, number=3),
    ]
    fact_rows = [occupancy_row(JUNE, "a", 5), occupancy_row(JULY, "a", 9, capacity=0)]
    result = run(
        "daily_committed_occupancy",
        bom_eom_occ_cap=fact_rows,
        desk_transactions=transactions,
    )
    no_activity_rows = [
        ("e", "East", date(2019, 6, day), 10, 5, 0, 8, 0.8, None)
        for day in range(3, 30)
    ]
    assert_rows(
        result,
        [
            ("e", "East", JUNE, 10, 5, 0, 5, 0.5, None),
            ("e", "East", second_day, 10, 5, 3, 8, 0.8, None),
            *no_activity_rows,
            ("e", "East", last_day, 10, 5, -1, 7, 0.7, 2),
            ("e", "East", JULY, 0, 9, 0, 9, None, None),
        ],
    )


def test_company_profile_changes(run):
    geo = {"lat": 1.5, "city": "Lima"}
    payloads = [
        (
            "old",
            make_payload(
                "org", 499, indexedAt="2017", name="Old", ticker="OLD", tags=["a", None]
            ),
        ),
        (
            "tie-1",
            make_payload(
                "org", 500, indexedAt="2018", name="New", tags=["a", None], geo=geo
            ),
        ),
        (
            "tie-2",
            make_payload(
                "org", None, indexedAt="2018", name="New", tags=[None, "a"], geo=geo
            ),
        ),
        ("undated", make_payload("org", 5)),
        ("other", make_payload("other", 5, indexedAt="2019")),
    ]
    assert_rows(
        run("company_profile_changes", company_payloads=payloads),
        [
            (
                "tie-1",
                "org",
                "2018",
                "2017",
                ["city", "latitude"],
                ["ticker"],
                ["employees", "name"],
                True,
            ),
            ("tie-2", "org", "2018", "2018", [], ["employees"], ["tags"], False),
        ],
    )


def test_sheet_keeper_accuracy(run):
    reviews = [
        (1, 1, "cy", "right"),
        (2, 1, "di", " Wrong"),
        (3, 1, "cy", "unsure"),
        (4, None, "cy", "wrong"),
    ]
    reviews += [(5, 3, None, "right")] * 2
    result = run(
        "sheet_keeper_accuracy", override_reviews=reviews, **SHEET_AND_OVERRIDES
    )
    assert_rows(result, [(None, 2, 2, 1, 1, 1, 0.5), ("ana", 1, 0, 0, 0, 0, None)])
