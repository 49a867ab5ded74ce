"""Test that Spark and Python's JSON parser agree on thousands of synthetic, corrupted lookup payloads."""

import json
import random

import pytest
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from tenantry.companies.profiles import PROFILE_SCHEMA, with_profile
from tests.warehouses import make_table_df, parse_object

VALID_VALUES_BY_TYPE = {
    StringType(): 'é "x" \\ 😀',
    ArrayType(StringType()): ["a", "b"],
    IntegerType(): 1999,
    LongType(): 2**40,
    DoubleType(): -5.5,
    BooleanType(): True,
    VariantType(): 7,
}
EDGE_CASE_VALUES = [
    None,
    "",
    "12",
    "NaN",
    "[1]",
    3,
    2.5,
    2**70,
    False,
    [],
    [None, "a", 1, ["b"]],
    {},
    {"id": {"name": [1]}},
]


def generate_document(schema, rng):
    document = {}
    for field in schema:
        if rng.random() < 0.08:
            document[field.name] = rng.choice(EDGE_CASE_VALUES)
        elif rng.random() < 0.95:
            is_struct = isinstance(field.dataType, StructType)
            document[field.name] = (
                generate_document(field.dataType, rng)
                if is_struct
                else VALID_VALUES_BY_TYPE[field.dataType]
            )
    return document


def corrupt_text(text, rng):
    pos = rng.choice([0, len(text), rng.randrange(len(text)), rng.randrange(len(text))])
    extra_char = rng.choice("{}[],:\"'\\ 0e\n")
    return rng.choice(
        [
            text,
            text[:pos],
            text[pos:],
            text[:pos] + text[pos + 1 :],
            text[:pos] + extra_char + text[pos:],
        ]
    )


def coerce_to_type(value, field_name, data_type):
    if field_name == "id" and data_type == VariantType():
        if value is None or type(value) in (list, dict):
            return None
        return value if type(value) is str else json.dumps(value)
    if data_type == DoubleType():
        return float(value) if type(value) in (int, float) else None
    if type(value) is not type(VALID_VALUES_BY_TYPE[data_type]):
        return None
    if type(value) is int:
        return (
            value
            if abs(value) < 2 ** (31 if data_type == IntegerType() else 63)
            else None
        )
    return (
        None
        if type(value) is list
        and any(item is not None and type(item) is not str for item in value)
        else value
    )


def flatten_values(document, schema):
    for field in schema:
        value = document.get(field.name) if isinstance(document, dict) else None
        if isinstance(field.dataType, StructType):
            yield from flatten_values(value, field.dataType)
        else:
            yield coerce_to_type(value, field.name, field.dataType)


def expected_rejection_reason(document):
    if document is None:
        return "not_an_object"
    if not isinstance(document.get("metrics"), dict):
        return "no_metrics"
    return None if "employees" in document["metrics"] else "no_employees"


def test_corruption_nulls_only_affected_fields(spark):
    rng = random.Random(1)
    texts = [
        json.dumps(generate_document(PROFILE_SCHEMA, rng), ensure_ascii=False)
        for _ in range(4000)
    ]
    payloads = make_table_df(
        spark, "company_payloads", [("d", corrupt_text(text, rng)) for text in texts]
    )
    for row in with_profile(payloads).toArrow().to_pylist():
        document = parse_object(row["payload"])
        assert row["reason"] == expected_rejection_reason(document), row["payload"]
        assert list(row["profile"].values()) == list(
            flatten_values(document, PROFILE_SCHEMA)
        ), row["payload"]


@pytest.mark.parametrize(
    ("payload", "reason", "company_id", "tags"),
    [
        (
            '{"id":"a","tags":["x",1,{"k":2}],"metrics":{"employees":1}}',
            None,
            "a",
            None,
        ),
        (
            '{"id":{"k":1},"tags":["x",null],"metrics":{"employees":1}}',
            None,
            None,
            ["x", None],
        ),
        (
            '{"id":"a","digest":true,"_end_of_text":true,"metrics":{"employees":1}}',
            None,
            "a",
            None,
        ),
        ('{"id":"a","metrics":{"employees":{"k":1,"k":2}}}', None, "a", None),
        (
            '{"id":"a","metrics":{"employees":1}},{"_end_of_text":true,"digest":""}] junk',
            "not_an_object",
            None,
            None,
        ),
    ],
)
def test_parses_edge_case_payloads(spark, payload, reason, company_id, tags):
    row = with_profile(
        make_table_df(spark, "company_payloads", [("d", payload)]), "company_id", "tags"
    ).first()
    assert (row.reason, *row.profile) == (reason, company_id, tags)
