"""Helpers for building small test warehouses. All names, IDs and lookup payloads are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tenantry.functions.months import shift_month
from tenantry.sources.schemas import SCHEMAS


def as_arrow(table_name: str, rows: list[tuple | dict]) -> pa.Table:
    """Convert tuples or dicts to an Arrow table with the input table's schema. Omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: list[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the input table's schema."""
    return spark.createDataFrame(as_arrow(table_name, rows), SCHEMAS[table_name])


def write_warehouse(warehouse_dir: Path, **tables: list) -> str:
    """Write all input tables to ``warehouse_dir`` as Parquet. Omitted tables are written empty."""
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            as_arrow(table_name, tables.get(table_name, [])),
            warehouse_dir / f"{table_name}.parquet",
        )
    return str(warehouse_dir)


def read_rows(source: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def make_payload(
    company_id: str | None, employees: object = 100, **extra_fields: object
) -> str:
    """Build a valid JSON payload for a company lookup."""
    return json.dumps(
        {"id": company_id, "metrics": {"employees": employees}, **extra_fields}
    )


def parse_object(payload: str | None) -> dict | None:
    """Parse ``payload`` with Python's JSON parser, returning None unless it is a valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


# Synthetic lookup payloads that are deliberately malformed or unusable.
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>timed out</html>",
    '{"id": "org1", "metrics": {"employees": 7',
    '{"id": "org1", "metrics": {"employees": 7}} and more',
    '{"id": "org1", "metrics": {"employees": 7}}, {"id": "org2"}]',
    "{'id': 'org1', 'metrics': {'employees': 7}}",
    '[{"id": "org1", "metrics": {"employees": 7}}]',
    '{"id": "org2", "metrics": null}',
    '{"id": "org2", "metrics": [{"employees": 7}]}',
    '{"id": "org3", "metrics": "{\\"employees\\": 7}"}',
    '{"id": "org3", "employees": 7, "metrics": {"Employees": 7}}',
]

_LOCATIONS = [
    ("east1", "US East", False),
    ("east2", "US East", False),
    ("west", "US West", False),
    ("west-typo", "US West ", False),
    ("tokyo", "Japan", False),
    ("osaka", "Japan", True),
    ("delhi", "India", False),
    ("pune", "india", None),
    ("nowhere", None, False),
    ("", "América", False),
    ("late", "US West", False),
]
_ACCOUNTS = [f"acc{i}" for i in range(30)] + ["", "ACC1", "acç", "org1"]
_ORGANIZATIONS = [f"org{i}" for i in range(14)] + ["", "acc2", "Org1"]
_DOMAINS = [f"d{i}.example" for i in range(45)] + ["", "org4"]
_NAMES = [
    "Borealis Labs",
    "borealis labs, Inc.",
    "Boralis Labs LLC",
    "Borealis Lbas",
    "Kō 😀 Tradin",
    "Kō 😀 Trading K.K.",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate random tables with low-cardinality columns to cover edge-case combinations.

    Only the invariants the library relies on hold: dimension keys are unique and rows sharing an ID are identical.
    """
    rng = random.Random(seed)

    def choice_or_null(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def random_date(months, null_rate=0.02):
        month = choice_or_null(months, null_rate)
        if month is None or rng.random() < 0.8:
            return month
        return min(
            month + timedelta(rng.choice([1, 27, 28, 30])),
            shift_month(month, 1) - timedelta(1),
        )

    def generate_with_duplicates(count, row_factory):
        rows = [row_factory(i) for i in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def random_location():
        return choice_or_null(
            [location for location, _, _ in _LOCATIONS[:-1]]
            + ["east1", "east1", "unknown"]
        )

    def random_desk_count():
        return choice_or_null([-3, 0, 0, 1, 1, 1, 2, 4, 9, 10, 50])

    def random_rental(_):
        return (
            random_date(snapshot_months[1:]),
            random_location(),
            choice_or_null(reservables),
            choice_or_null(_ACCOUNTS),
            choice_or_null(_ORGANIZATIONS),
            random_desk_count(),
        )

    def random_transaction(transaction_id):
        day = random_date(months[-15:])
        reserved_at = day and datetime.combine(
            day, rng.choice([time.min, time(11), time.max])
        )
        month_close = datetime.combine(
            shift_month(day or months[0], rng.choice([0, 1, 1, 3])), time.min
        )
        loaded_at = month_close + timedelta(
            hours=2, microseconds=rng.choice([-1, 0, 1, 10**11])
        )
        action = choice_or_null(
            ["Move In", "Move In", "Move Out", "Move Out", "Transfer In", "move in"]
        )
        account = choice_or_null(_ACCOUNTS[-12:])
        name = choice_or_null(_NAMES[: rng.choice([1, 6])] + [""])
        desk_change = choice_or_null([-21, -9, -2, -1, 0, 1, 3, 12])
        return (
            transaction_id,
            reserved_at,
            account,
            name,
            random_location(),
            action,
            choice_or_null(["Upgrade", ""], 0.5),
            desk_change,
            loaded_at,
        )

    def random_profile():
        return make_payload(
            choice_or_null(_ORGANIZATIONS),
            choice_or_null([0, 3, 499, 500, 9000, "600", 600.5, True], 0.15),
            name=choice_or_null(_NAMES),
            domain=choice_or_null(_DOMAINS + ["gone.example"], 0.3),
            indexedAt=choice_or_null(
                ["2018-01-01T00:00:00.000Z", "2019-01-01T00:00:00.000Z"], 0.3
            ),
            category=choice_or_null(
                [{"sector": "Retail"}, {"sector": "Média"}, {"sector": None}, {}]
            ),
            description=choice_or_null(["shoes and shops", "films and music", ""]),
        )

    months = [shift_month(date(2017, 10, 1), n) for n in range(22) if n not in (6, 20)]
    snapshot_months = [
        date(2018, 12, 1),
        date(2019, 1, 1),
        date(2019, 3, 1),
        date(2019, 6, 1),
    ]
    reservables = [f"unit{i}" for i in range(25)] + [""]
    regions = sorted({region for _, region, _ in _LOCATIONS if region})
    raw_ids = (
        _ACCOUNTS
        + [
            " 0A1B2C3D-0000-4000-8000-00000000000F ",
            "0a1b2c3d-0000-4000-8000-00000000000f\n",
        ]
        * 4
    )
    raw_domains = _DOMAINS + [
        " HTTPS://www.D1.example/about ",
        "www.www.d2.example",
        "http://",
        "a..b",
        "É.example",
    ]
    raw_names = _NAMES + ["", " a, b ", 'say "hi"\\', "two\nlines", "back\r\nagain"]
    fact_rows = generate_with_duplicates(
        1500,
        lambda _: (
            random_date(months),
            random_location(),
            choice_or_null(_ACCOUNTS, 0.2),
            choice_or_null(reservables),
            *(random_desk_count() for _ in range(4)),
            choice_or_null(["bom"] * 6 + ["eom", "eom", "BOM", "eom ", ""]),
        ),
    )
    fact_rows += [
        (month, "late", "acc0", "suite", 10, 2 * min(n, 5), 10, 0, "bom")
        for n, month in enumerate(months[3:])
    ]
    return {
        "dim_location": _LOCATIONS,
        "dim_account": [
            (account, choice_or_null(_ORGANIZATIONS, 0.25))
            for account in _ACCOUNTS
            if account != "acc29"
        ],
        "bom_eom_occ_cap": fact_rows,
        "snapshot_desks": generate_with_duplicates(
            200,
            lambda _: (
                random_date(snapshot_months, 0),
                random_location(),
                choice_or_null(reservables),
                random_desk_count(),
            ),
        ),
        "snapshot_occupied_desks": generate_with_duplicates(400, random_rental),
        "monthly_churn": generate_with_duplicates(
            150, lambda _: (random_date(months), random_location(), random_desk_count())
        ),
        "desk_transactions": generate_with_duplicates(900, random_transaction),
        "occupancy_targets": [
            (month, region, choice_or_null([0.0, 12.5, 40.0]))
            for month in months[::2]
            for region in regions[1:]
        ],
        "desk_sales_goals": generate_with_duplicates(
            200,
            lambda goal_id: (
                goal_id,
                choice_or_null(["Region", "Region", "Global", "Country"]),
                choice_or_null(regions + ["Global", "Global"]),
                random_date(months),
                choice_or_null([0.0, 10.0, 20 / 3, 0.29, -1 / 7]),
            ),
        ),
        "override_sheet": [
            (
                3 * i,
                choice_or_null(raw_ids),
                choice_or_null(raw_names),
                choice_or_null(raw_domains),
                choice_or_null(["ana", "Ana", ""]),
            )
            for i in range(150)
        ],
        "organization_overrides": generate_with_duplicates(
            16,
            lambda _: (
                choice_or_null(_ACCOUNTS[::2]),
                choice_or_null(_ORGANIZATIONS, 0.2),
                choice_or_null(_DOMAINS),
                choice_or_null(["ana", ""]),
            ),
        ),
        "company_payloads": [
            (
                domain,
                INVALID_PAYLOADS[i] if i < len(INVALID_PAYLOADS) else random_profile(),
            )
            for i, domain in enumerate(_DOMAINS)
        ],
        "override_reviews": generate_with_duplicates(
            200,
            lambda review_id: (
                review_id,
                choice_or_null(range(0, 480, 3)),
                choice_or_null(["cy", "di"]),
                choice_or_null(
                    ["right", "right", "wrong", "unsure", "Wrong", "right ", ""]
                ),
            ),
        ),
    }
