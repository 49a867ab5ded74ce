"""Test company reports against pure Python reference implementations."""

import json
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from tenantry.companies.profiles import with_profile
from tenantry.companies.queries import corporate_families
from tenantry.overrides.queries import override_candidates
from tenantry.quality import audits
from tenantry.quality.queries import payload_field_coverage
from tests import brute_force
from tests.comparing import assert_rows
from tests.warehouses import (
    INVALID_PAYLOADS,
    make_payload,
    make_table_df,
    parse_object,
    read_rows,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def objects_by_domain(source):
    parsed = {
        row["domain"]: parse_object(row["payload"])
        for row in read_rows(source, "company_payloads")
    }
    return {domain: value for domain, value in parsed.items() if value is not None}


def test_with_profile_reports_first_matching_reason(spark):
    payloads = [
        *INVALID_PAYLOADS,
        make_payload("org", employees=None),
        make_payload(None, employees="many"),
    ]
    parsed_df = with_profile(
        make_table_df(
            spark, "company_payloads", [("d", payload) for payload in payloads]
        ),
        "employees",
    )
    assert [row.reason for row in parsed_df.collect()] == [
        "no_payload",
        *["not_an_object"] * 3,
        "no_metrics",
        *["not_an_object"] * 6,
        *["no_metrics"] * 3,
        "no_employees",
        None,
        None,
    ]


def test_corporate_families(spark, source):
    payloads = objects_by_domain(source)
    edges = [
        (("domain", domain), ("organization", payload.get("id")))
        for domain, payload in payloads.items()
    ]
    for row in read_rows(source, "dim_account") + read_rows(
        source, "organization_overrides"
    ):
        account = ("account", row.get("account_uuid", row.get("company_uuid")))
        neighbors = [
            account,
            ("organization", row["organization_uuid"]),
            ("domain", row.get("parent_domain")),
        ]
        edges += [(account, neighbor) for neighbor in neighbors]
    expected = []
    for (node_type, node_id), component in brute_force.find_components(
        (a, b) for a, b in edges if a[1] and b[1]
    ).items():
        if node_type == "account":
            family = [
                member_id
                for member_type, member_id in component
                if member_type == "account"
            ]
            expected.append((node_id, min(family), len(family)))
    assert_rows(corporate_families(spark, source), expected)


def test_override_candidates(spark, source):
    def normalize_name(name):
        cleaned = name.translate(str.maketrans(ascii_uppercase, ascii_lowercase, ".,"))
        words = [word for word in cleaned.split(" ") if word]
        return "".join(
            words[:-1]
            if words[-1:] in (["inc"], ["llc"], ["ltd"], ["gmbh"], ["sa"], ["kk"])
            else words
        )

    transactions = sorted(
        read_rows(source, "desk_transactions"), key=lambda row: row["transaction_id"]
    )
    names = {
        row["account_uuid"]: row["account_name"]
        for row in transactions
        if row["account_name"] is not None
    }
    excluded_accounts = {None} | {
        row["company_uuid"] for row in read_rows(source, "organization_overrides")
    }
    assigned_pairs = {tuple(row.values()) for row in read_rows(source, "dim_account")}
    companies = {
        (obj.get("id"), normalize_name(obj.get("name") or ""))
        for obj in objects_by_domain(source).values()
    }
    min_distances = {}
    for account in names.keys() - excluded_accounts:
        account_key = normalize_name(names[account])
        for company, company_key in companies:
            meets_min_length = min(len(account_key), len(company_key)) >= 6
            if (
                company is not None
                and meets_min_length
                and (account, company) not in assigned_pairs
            ):
                distance = brute_force.bounded_edit_distance(account_key, company_key)
                if distance is not None:
                    min_distances[account, company] = min(
                        distance, min_distances.get((account, company), 1)
                    )
    expected = [
        (account, company, names[account], distance)
        for (account, company), distance in min_distances.items()
    ]
    assert_rows(override_candidates(spark, source), expected)


def expected_coverage(payloads):
    counts = Counter()
    for payload in payloads:
        fields = list(payload.items())
        for key, outer_value in payload.items():
            if isinstance(outer_value, dict):
                fields += [
                    (f"{key}.{nested_key}", value)
                    for nested_key, value in outer_value.items()
                ]
        counts.update(
            {(path, JSON_TYPES.get(type(value), "null")) for path, value in fields}
        )
    return [(*field, count, count / len(payloads)) for field, count in counts.items()]


def test_payload_field_coverage(spark, source):
    assert_rows(
        payload_field_coverage(spark, source),
        expected_coverage(objects_by_domain(source).values()),
    )


def test_field_coverage_handles_duplicate_escaped_and_dotted_keys(spark):
    payloads = [
        '{"a": {"gone": 1}, "\\u0061": {"b": "x", "b": 1e999, "deep": {"c": 1}}, "a.b": 2}',
        '{"": {"": null}, "two words": "{\\"a\\": 1}", "list": [{"a": 1}], "A": false}',
        "{}",
    ]
    payloads *= 2
    rows = [(f"d{i}.example", payload) for i, payload in enumerate(payloads)]
    coverage_df = audits.payload_field_coverage(
        make_table_df(spark, "company_payloads", rows)
    )
    assert_rows(
        coverage_df, expected_coverage([json.loads(payload) for payload in payloads])
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
