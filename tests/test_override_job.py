import json
from datetime import timedelta

import pytest

from tenantry.definitions import load_sql
from tenantry.overrides.queries import applied_override_rows, new_override_rows
from tenantry.plans.override_run import (
    OverrideJob,
    company_history_append,
    override_reject_alerts,
)
from tenantry.settings import OVERRIDE_RUN_AT
from tests.comparing import assert_rows, to_tuples, run_sql
from tests.stopping import stopped_at
from tests.warehouses import make_payload, parse_object, read_rows, write_warehouse

TODAY = OVERRIDE_RUN_AT
TOMORROW = OVERRIDE_RUN_AT + timedelta(days=1)

STORED_OVERRIDES = [("old", "org-old", "old.example", "ana")] * 2
SHEET = [
    (1, "old", "Old", "big.example", "ben"),
    (2, "twice", "Twice", "big.example", "ana"),
    (3, "twice", "Twice", "unsized.example", "ben"),
    (4, "typo", "Typo", "bgi.example", "ana"),
]
PAYLOADS = [
    ("big.example", make_payload("org-big", 900)),
    ("unsized.example", make_payload("org-unsized", None)),
]
EXPECTED_NEW_OVERRIDES = [
    ("twice", "org-big", "big.example", "ana"),
    ("twice", "org-unsized", "unsized.example", "ben"),
]


def warehouse(path, sheet=SHEET):
    return write_warehouse(
        path,
        override_sheet=sheet,
        organization_overrides=STORED_OVERRIDES,
        company_payloads=PAYLOADS,
    )


def expected_profile(document, dtypes):
    """Extract each history column's value from the document, based on the column's name and position."""
    section_starts = {
        "sector": "category",
        "tags": None,
        "street_number": "geo",
        "logo": None,
        "alexa_us_rank": "metrics",
    }
    source_names = {
        "company_id": "id",
        "latitude": "lat",
        "longitude": "lng",
        "employee_range": "employees_range",
    }
    python_types = {
        "string": str,
        "int": int,
        "bigint": int,
        "double": float,
        "boolean": bool,
        "array<string>": list,
    }
    section, values = None, []
    for name, dtype in dtypes:
        section = section_starts.get(name, section)
        words, parent_key = source_names.get(name, name).split("_"), section
        if words[0] in ("site", "twitter", "facebook", "linkedin", "crunchbase"):
            parent_key = words.pop(0)
        parent_object = (document.get(parent_key) or {}) if parent_key else document
        value = parent_object.get(
            words[0] + "".join(word.title() for word in words[1:])
        )
        value = float(value) if dtype == "double" and type(value) is int else value
        values.append(value if type(value) is python_types[dtype] else None)
    return values


def test_history_contains_flattened_profile_for_each_accepted_row(spark, source):
    history = company_history_append(spark, source)
    assert len(history.columns) == 58
    accepted = [
        row
        for row in run_sql(load_sql("new_rows_with_answers"), source).to_pylist()
        if row["is_valid"]
    ]
    expected = [
        (
            *expected_profile(json.loads(row["payload"]), history.dtypes[:-2]),
            None,
            TODAY,
        )
        for row in accepted
    ]
    assert_rows(to_tuples(history.toArrow()), expected)


def test_each_rejected_row_gets_alert_with_lookup_payload(spark, source):
    new_rows = run_sql(load_sql("new_rows_with_answers"), source).to_pylist()
    rejected = {row["row_no"]: row for row in new_rows if not row["is_valid"]}
    alerts = override_reject_alerts(spark, source).collect()
    assert sorted(alert.row_no for alert in alerts) == sorted(rejected)
    for alert in alerts:
        row = rejected[alert.row_no]
        document = parse_object(row["payload"])
        assert alert[1:4] == (row["uuid"], row["name"], row["parent_domain"])
        if row["payload"] is None:
            assert (alert.reason, alert.company_data) == ("no_payload", "null")
        elif document is None:
            assert alert.reason == "not_an_object"
            assert "".join(alert.company_data.split()) == "".join(
                row["payload"].split()
            )
        else:
            assert alert.reason == (
                "no_employees"
                if isinstance(document.get("metrics"), dict)
                else "no_metrics"
            )
            assert alert.company_data == json.dumps(document, indent=4, sort_keys=True)
        assert all(
            (part or "") in alert.message
            for part in (alert.company_data, alert.name, alert.uuid)
        )


def test_rejected_row_is_retried_after_correction(spark, tmp_path, output):
    OverrideJob(spark, warehouse(tmp_path / "today"), output).run(TODAY)
    corrected = [*SHEET[:3], (4, "typo", "Typo", "big.example", "ana")]
    job = OverrideJob(spark, warehouse(tmp_path / "tomorrow", corrected), output)
    job.run(TOMORROW)
    assert_rows(
        job.overrides.read(),
        [
            *STORED_OVERRIDES,
            *EXPECTED_NEW_OVERRIDES,
            ("typo", "org-big", "big.example", "ana"),
        ],
    )
    history = to_tuples(job.history.read().select("company_id", "_run_at").toArrow())
    assert_rows(
        history, [("org-big", TODAY), ("org-unsized", TODAY), ("org-big", TOMORROW)]
    )
    assert job.rejects.read().count() == 1
    with pytest.raises(ValueError, match="cannot go back"):
        job.run(TODAY)


@pytest.mark.parametrize(
    ("table", "after"),
    [("company_history", 0), ("override_rejects", 0), ("organization_overrides", 1)],
)
@pytest.mark.parametrize("restart_at", [TODAY, TOMORROW])
def test_interrupted_run_recovers_even_if_sheet_changed(
    spark, tmp_path, output, table, after, restart_at
):
    with stopped_at(table, after):
        OverrideJob(spark, warehouse(tmp_path / "before"), output).run(TODAY)
    job = OverrideJob(spark, warehouse(tmp_path / "after", sheet=[]), output)
    job.run(restart_at)
    assert_rows(job.overrides.read(), STORED_OVERRIDES + EXPECTED_NEW_OVERRIDES)
    assert_rows(
        job.history.read().select("company_id"), [("org-big",), ("org-unsized",)]
    )
    assert_rows(job.rejects.read().select("row_no", "reason"), [(4, "no_payload")])


def test_apply_corrections_is_idempotent_except_for_reported_outcome(
    spark, tmp_path, output
):
    job = OverrideJob(spark, warehouse(tmp_path / "source"), output)
    corrected = ("old", "org-big", "big.example", "ben")
    assert_rows(
        job.apply_corrections(),
        [(*corrected, "replaced"), (*EXPECTED_NEW_OVERRIDES[1], "inserted")],
    )
    job.run(TODAY)
    assert_rows(job.overrides.read(), [corrected, EXPECTED_NEW_OVERRIDES[1]])
    assert_rows(
        job.apply_corrections(),
        [(*corrected, "replaced"), (*EXPECTED_NEW_OVERRIDES[1], "replaced")],
    )


def test_every_sheet_row_is_either_new_or_applied(spark, source):
    new = {row.row_no for row in new_override_rows(spark, source).collect()}
    applied = {row.row_no for row in applied_override_rows(spark, source).collect()}
    assert not new & applied
    assert new | applied == {
        row["row_no"] for row in read_rows(source, "override_sheet")
    }


def test_sql_views_expose_rows_from_all_completed_runs(spark, tmp_path, output):
    def count_view_rows():
        return [spark.sql(f"SELECT count(*) FROM {view}").first()[0] for view in views]

    views = ["default.overrides", "default.history", "default.rejects"]
    source = warehouse(
        tmp_path / "source",
        [*SHEET[:3], (4, "url", "Url", "https://www.Big.example/", "ana")],
    )
    job = OverrideJob(spark, source, output, views)
    job.run(TODAY)
    with stopped_at("organization_overrides"):
        job.run(TOMORROW, tidy_domains=True)
    assert count_view_rows() == [4, 2, 1]
    job.run(TOMORROW, tidy_domains=True)
    assert count_view_rows() == [5, 3, 1]
    assert [len(spark.table(view).columns) for view in views[:2]] == [4, 58]
