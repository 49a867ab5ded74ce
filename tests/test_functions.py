import json
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tenantry.functions import documents, measures, months, text
from tests.warehouses import INVALID_PAYLOADS, parse_object


def evaluate(spark, expression, values):
    return [
        value
        for (value,) in spark.createDataFrame(pa.table({"x": values}))
        .select(expression)
        .collect()
    ]


def test_months_apart_counts_month_boundaries(spark):
    dates = [
        date(2019, 1, 31),
        date(2019, 2, 28),
        date(2017, 12, 1),
        date(2019, 3, 1),
        None,
    ]
    assert evaluate(spark, months.months_apart("x", lit(date(2019, 2, 1))), dates) == [
        1,
        0,
        14,
        -1,
        None,
    ]


@pytest.mark.parametrize(
    ("run_at", "window"),
    [
        (datetime(2019, 7, 1, 2, tzinfo=UTC), (date(2018, 7, 1), date(2019, 7, 1))),
        (datetime(2019, 7, 1, 4), (date(2018, 8, 1), date(2019, 8, 1))),
        (datetime(2019, 1, 1, 4, 59, tzinfo=UTC), (date(2018, 1, 1), date(2019, 1, 1))),
        (
            datetime(2019, 1, 1, 14, tzinfo=timezone(timedelta(hours=9))),
            (date(2018, 2, 1), date(2019, 2, 1)),
        ),
    ],
)
def test_trailing_window_uses_given_time_zone(run_at, window):
    assert months.trailing_window(run_at, "America/New_York", 12) == window


def test_safe_divide_returns_null_for_zero_divisor_and_keeps_double_precision(spark):
    assert evaluate(
        spark, measures.safe_divide(lit(16_777_217), "x"), [0, None, 1]
    ) == [None, None, 16_777_217.0]


def test_floored_sum_floors_each_value(spark):
    assert evaluate(
        spark, measures.floored_sum(col("x")), [2 / 3, 2 / 3, -1 / 3, None]
    ) == [0.999998]


def test_normalize_domain_strips_each_prefix_once(spark):
    raw_domains = [
        " HTTPS://WWW.Ab.example/x/ ",
        "www.www.ab.example",
        "www.http://ab.example",
        "http://",
        "É.example",
        None,
    ]
    expected = ["ab.example", "www.ab.example", "http:", None, "É.example", None]
    assert evaluate(spark, text.normalize_domain("x"), raw_domains) == expected


def test_is_domain_rejects_trailing_newline_and_malformed_domains(spark):
    domains = [
        "a-1.example",
        "a.example\n",
        "example",
        "a..example",
        ".a.example",
        None,
    ]
    assert evaluate(spark, text.is_domain(col("x")), domains) == [True] + [False] * 5


def test_normalize_company_name_strips_one_legal_suffix(spark):
    names = [
        "Ab  Cd, Inc. ",
        "Ab Ltd LLC",
        "Visa",
        "S.A.",
        "Inc Ab",
        "ÄB K.K.",
        "Ab\tInc",
    ]
    assert evaluate(spark, text.normalize_company_name("x"), names) == [
        "abcd",
        "abltd",
        "visa",
        "",
        "incab",
        "Äb",
        "ab\tinc",
    ]


def test_fingerprint_distinguishes_values_shifted_between_columns(spark):
    columns = {
        "a": [None, "1", "", "1", "12", "1"],
        "b": ["1", None, "1", "23", "3", None],
    }
    df = spark.createDataFrame(pa.table(columns))
    assert df.select(*text.fingerprint("a", "b")).distinct().count() == 5


def test_is_json_object_matches_strict_parser(spark):
    # Synthetic inputs that are intentionally not valid JSON objects.
    invalid_json = [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "tab\there"}',
        '{"a": tru, "b": 1}',
    ]
    invalid_json += ["{} }", "{}{}", "5", '""']
    payloads = (
        INVALID_PAYLOADS
        + invalid_json
        + [' {"a": 1, "a": {"b": 1, "b": 2}}\n', '{"a": 1e999}']
    )
    assert evaluate(spark, documents.is_json_object("x"), payloads) == [
        parse_object(payload) is not None for payload in payloads
    ]


def test_parse_json_object_nulls_only_fields_with_type_mismatch(spark):
    schema = StructType.fromDDL(
        "n int, t string, o struct<b boolean, d double>, l array<string>, last string"
    )
    objects = [
        {
            "n": 1,
            "t": '{"a": 1}',
            "o": {"b": True, "d": 2},
            "l": ["é", None],
            "last": "z",
        },
        {
            "n": "1",
            "t": {"a": 1},
            "o": {"b": "true", "d": "NaN"},
            "l": "a",
            "last": "z",
        },
        {"n": 2**31, "t": ["a"], "o": [{"b": True}], "l": {"last": "y"}, "last": "z"},
        {
            "n": 1.5,
            "t": None,
            "o": {"b": {"d": 1}, "d": 0.5},
            "l": [["a"], "b"],
            "last": "z",
        },
    ]
    assert evaluate(
        spark,
        documents.parse_json_object("x", schema),
        [json.dumps(obj) for obj in objects],
    ) == [
        (1, '{"a": 1}', (True, 2.0), ["é", None], "z"),
        (None, None, (None, None), None, "z"),
        (None, None, None, None, "z"),
        (None, None, (None, 0.5), None, "z"),
    ]


def test_pretty_print_json_sorts_keys_and_preserves_values(spark):
    nested = {"b": [{"z": 1, "y": {}}, [], "é\n"], "a": None, "B": True}
    high_precision_json = '{"n": [0.1234567890123456789012, 1e999]}'
    pretty_nested, pretty_numbers, *passthrough = evaluate(
        spark,
        documents.pretty_print_json("x"),
        [json.dumps(nested), high_precision_json, "NaN", "{", None],
    )
    assert pretty_nested == json.dumps(nested, indent=4, sort_keys=True)
    assert json.loads(pretty_numbers, parse_float=Decimal) == json.loads(
        high_precision_json, parse_float=Decimal
    )
    assert passthrough == ["NaN", "{", None]
