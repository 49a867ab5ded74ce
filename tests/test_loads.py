"""Tests for file ingestion and incremental load jobs."""

import json
import logging
import re
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock
from uuid import NAMESPACE_OID, uuid5

import pytest

from tenantry.companies.queries import account_organization_resolved
from tenantry.definitions import load_sql
from tenantry.occupancy.queries import fallback_occupancy
from tenantry.plans.company_dimension import merge_company_answers, quarantine_table
from tenantry.plans.fact_load import load_occupancy
from tenantry.plans.monthly_sales import merge_new_sales
from tenantry.plans.override_run import override_enrichment_run
from tenantry.plans.sheet_import import import_sheet
from tenantry.plans.tenancy_history import tenancy_history
from tenantry.quality.queries import growth_input_audit
from tenantry.sources.schemas import SCHEMAS
from tenantry.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_rows
from tests.plan_checks import run_with_plans
from tests.stopping import stopped_at
from tests.warehouses import make_payload, read_rows, write_warehouse

JAN, FEB, MAR, APR = (date(2019, month, 1) for month in range(1, 5))


def write_input_file(directory, filename, *lines):
    (directory / filename).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(directory / filename)


def test_sheet_import_stages_normalized_rows_and_quarantines_raw_invalid_rows(
    spark, tmp_path, output
):
    uuid = "0a1b2c3d-0000-4000-8000-00000000000f"
    input_path = write_input_file(
        tmp_path,
        "sheet.csv",
        "row_no,uuid,name,parent_domain,decided_by",
        f'1, {uuid.upper()} ," A, ""B""\nC",https://www.Ab.example/about,ana',
        "2, Not-An-Id,,ab.example,",
        f"3,{uuid},D,localhost,ben",
    )
    assert_rows(
        import_sheet(spark, input_path, output),
        [
            (1, uuid, ' A, "B"\nC', "ab.example", "ana", "ok"),
            (2, "not-an-id", None, "ab.example", None, "bad_uuid"),
            (3, uuid, "D", "localhost", "ben", "bad_domain"),
        ],
    )
    quarantine_df = Table(spark, f"{output}/override_sheet_quarantine").read()
    assert_rows(quarantine_df.select("raw.uuid"), [(" Not-An-Id",), (uuid,)])


def test_downstream_jobs_read_upstream_output_from_warehouse(spark, tmp_path):
    uuid = "0a1b2c3d-0000-4000-8000-00000000000f"
    source = write_warehouse(
        tmp_path / "source", company_payloads=[("ab.example", make_payload("org"))]
    )
    header = ",".join(SCHEMAS["override_sheet"].names)
    import_sheet(
        spark,
        write_input_file(
            tmp_path, "sheet.csv", header, f"1,{uuid},A,www.AB.example,ana"
        ),
        source,
    )
    override_enrichment_run(spark, source, source)
    assert_rows(
        account_organization_resolved(spark, source),
        [(uuid, "org", None, "override", 1)],
    )


@pytest.mark.parametrize("order", [("old", "new", "old"), ("new", "old")])
def test_company_upsert_keeps_latest_profile(spark, tmp_path, output, order):
    def to_json_line(domain, payload):
        return json.dumps({"domain": domain, "payload": payload})

    batches = {
        # The last line is intentionally truncated.
        "old": [
            to_json_line("a.example", make_payload("org", 5, indexedAt="2018")),
            to_json_line("x.example", make_payload(None)),
            '{"domain": ',
        ],
        "new": [
            to_json_line(domain, make_payload("org", 9, indexedAt="2019"))
            for domain in ("c.example", "b.example")
        ],
    }
    for batch_name in order:
        companies_df = merge_company_answers(
            spark, write_input_file(tmp_path, batch_name, *batches[batch_name]), output
        )
    assert_rows(
        companies_df.select("company_id", "lookup_domain", "employees"),
        [("org", "b.example", 9)],
    )
    quarantine_df = quarantine_table(spark, output).read()
    assert_rows(quarantine_df.select("reason"), [("no_id",), ("unreadable_line",)])


def test_reload_overwrites_only_affected_months(spark, tmp_path, output):
    source = write_warehouse(tmp_path / "source", dim_location=[("e", "East", False)])
    header = ",".join(SCHEMAS["bom_eom_occ_cap"].names)
    null_month_line = ",e,a,r,9,1,9,1,bom"
    initial_lines = ["2019-01-01,e,a,r,9,2,9,2,bom"] * 3
    initial_lines += [
        "2019-02-01,e,a,r,9,3,9,-3,bom",
        "2019-02-28,e,a,r,9,4,9,4,eom",
        null_month_line,
    ]
    unchanged_rows = [
        (JAN, "loaded", 1, 2),
        (JAN, "repeat", 2, 4),
        (None, "no_month", 1, 1),
    ]
    assert_rows(
        load_occupancy(
            spark,
            source,
            write_input_file(tmp_path, "first.csv", header, *initial_lines),
            output,
        ),
        [*unchanged_rows, (FEB, "negative", 1, 3), (FEB, "loaded", 1, 4)],
    )
    reload_path = write_input_file(
        tmp_path,
        "again.csv",
        header,
        "2019-02-01,gone,a,r,9,5,9,5,bom",
        null_month_line,
    )
    with stopped_at("bom_eom_occ_cap"):
        load_occupancy(spark, source, reload_path, output)
    assert_rows(
        load_occupancy(spark, source, reload_path, output),
        [*unchanged_rows, (FEB, "no_location", 1, 5)],
    )


def test_load_groups_only_duplicate_rows_and_stores_ids_compactly(
    spark, tmp_path, output
):
    source = write_warehouse(tmp_path / "source", dim_location=[("e", "East", False)])
    id_pairs = [
        f"{uuid5(NAMESPACE_OID, f'a{i}')},{uuid5(NAMESPACE_OID, f'r{i}')}"
        for i in range(40_000)
    ]
    lines = [
        f"{month},e,{pair},9,1,9,1,{boundary}"
        for month in (JAN, FEB)
        for pair in id_pairs
        for boundary in ("bom", "eom")
    ]
    input_path = write_input_file(
        tmp_path,
        "all.csv",
        ",".join(SCHEMAS["bom_eom_occ_cap"].names),
        *lines,
        lines[0],
    )
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as mock_checkpoint:
        summary_df = load_occupancy(spark, source, input_path, output)
    assert_rows(
        summary_df,
        [
            (JAN, "loaded", 80_000, 80_000),
            (JAN, "repeat", 1, 1),
            (FEB, "loaded", 80_000, 80_000),
        ],
    )
    assert [
        df.count()
        for (df,), _ in mock_checkpoint.call_args_list
        if "copies" in df.columns
    ] == [1]
    assert (
        sum(Table(spark, f"{output}/bom_eom_occ_cap").write_sizes())
        < Path(input_path).stat().st_size / 4
    )


def test_load_finds_months_and_rejected_rows_without_rescanning_input(
    as_if_large, tmp_path, output
):
    source = write_warehouse(tmp_path / "source", dim_location=[("e", "East", False)])
    lines = ["2019-01-01,e,a,r,9,2,9,2,bom"] * 2 + [
        "2019-01-01,gone,a,r,9,3,9,3,bom",
        "2019-02-01,e,a,r,9,4,9,4,bom",
    ]
    input_path = write_input_file(
        tmp_path, "all.csv", ",".join(SCHEMAS["bom_eom_occ_cap"].names), *lines
    )
    df_class = type(as_if_large.range(0))
    with mock.patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as mock_collect:
        summary_df, plans = run_with_plans(
            lambda *args: load_occupancy(*args, input_path, output), as_if_large, source
        )
    assert_rows(
        summary_df,
        [
            (JAN, "loaded", 1, 2),
            (JAN, "repeat", 1, 2),
            (JAN, "no_location", 1, 3),
            (FEB, "loaded", 1, 4),
        ],
    )
    *_, quarantine_plan, fact_plan, _ = plans
    for plan in (quarantine_plan, fact_plan):
        assert re.search(r"PartitionFilters: \[[^\]]*is_sound", plan), plan
    mock_collect.assert_not_called()


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_reload_counts_handle_duplicates_null_months_and_empty_files(
    as_if_large, tmp_path, output, broadcast_bytes
):
    def load_csv(filename, *lines):
        input_path = write_input_file(
            tmp_path, filename, ",".join(SCHEMAS["bom_eom_occ_cap"].names), *lines
        )
        with mock.patch("tenantry.sources.warehouse.BROADCAST_BYTES", broadcast_bytes):
            return load_occupancy(as_if_large, source, input_path, output)

    source = write_warehouse(tmp_path / "source", dim_location=[("e", "East", False)])
    all_null_line = ",,,,,,,,"
    null_location_line = "2019-01-31,,a,r,9,3,9,3,bom"
    vacant_line = "2019-02-01,e,,,,,,,eom"
    january_summary = (JAN, "no_location", 2, 6)
    assert_rows(load_csv("none.csv"), [])
    initial_summary = [
        (None, "no_month", 2, 0),
        january_summary,
        (FEB, "loaded", 1, 0),
        (FEB, "repeat", 1, 0),
    ]
    assert_rows(
        load_csv("first.csv", *[all_null_line, null_location_line, vacant_line] * 2),
        initial_summary,
    )
    assert_rows(load_csv("none.csv"), initial_summary)
    assert_rows(
        load_csv("again.csv", *[all_null_line] * 3, vacant_line),
        [(None, "no_month", 3, 0), january_summary, (FEB, "loaded", 1, 0)],
    )


def test_fact_table_reads_prune_month_partitions(spark, tmp_path, output):
    source = write_warehouse(
        tmp_path / "source",
        dim_location=[("e", "East", False)],
        snapshot_desks=[(JAN, "e", "r", 9)],
    )
    header = ",".join(SCHEMAS["bom_eom_occ_cap"].names)
    load_occupancy(
        spark,
        source,
        write_input_file(tmp_path, "jan.csv", header, "2019-01-01,e,a,r,9,2,9,2,bom"),
        source,
    )
    tenancy_history(spark, source, output)
    load_occupancy(
        spark,
        source,
        write_input_file(tmp_path, "feb.csv", header, "2019-02-02,e,a,r,9,3,9,3,bom"),
        source,
    )
    (january_partition,) = Path(source, "bom_eom_occ_cap").glob(
        "*/calendar_month=2019-01-01"
    )
    # Add a corrupt file so the test fails if this partition is scanned.
    (january_partition / "broken.parquet").write_text("not Parquet")
    assert_rows(
        fallback_occupancy(spark, source).select("month", "desk_occ_bom"), [(FEB, 3)]
    )
    assert_rows(
        tenancy_history(spark, source, output).select(
            "valid_from", "valid_to", "months"
        ),
        [(JAN, None, 2)],
    )


def test_late_arriving_downgrade_rewrites_only_affected_partition(
    spark, tmp_path, output
):
    def transfer_row(transaction_id, month, desks, load_month):
        reserved_at = datetime(2019, month, 9)
        loaded_at = datetime(2019, load_month, 9)
        return (
            transaction_id,
            reserved_at,
            "a",
            "A",
            "e",
            "Transfer In",
            "Resize",
            desks,
            loaded_at,
        )

    transactions = [
        transfer_row(1, 1, 5, load_month=1),
        transfer_row(2, 2, 3, load_month=2),
        transfer_row(3, 1, -4, load_month=4),
    ]
    source = write_warehouse(
        tmp_path / "source",
        dim_location=[("e", "East", False)],
        desk_transactions=transactions,
    )
    sales_table = Table(spark, f"{output}/monthly_sales")
    initial_df = merge_new_sales(
        spark, source, output, until=datetime(2019, 3, 1, tzinfo=UTC)
    )
    assert_rows(initial_df.select("month", "upgrades"), [(JAN, 5), (FEB, 3)])
    february_files = sales_table.read(partitions=[FEB]).inputFiles()
    for _ in range(2):
        assert_rows(
            merge_new_sales(spark, source, output).select("month", "upgrades"),
            [(JAN, 1), (FEB, 3)],
        )
    assert sales_table.read(partitions=[FEB]).inputFiles() == february_files


@pytest.mark.parametrize("table", ["monthly_sales_details", "monthly_sales"])
def test_interrupted_sales_merge_does_not_double_count(spark, messy, output, table):
    merge_new_sales(spark, messy, output, until=datetime(2018, 9, 1, 2, tzinfo=UTC))
    with stopped_at(table):
        merge_new_sales(spark, messy, output, until=datetime(2019, 6, 1, 2, tzinfo=UTC))
    assert_matches_sql(
        merge_new_sales(spark, messy, output),
        load_sql("sales_incremental_merge"),
        messy,
    )


def test_incremental_tenancy_history_matches_full_rebuild(
    spark, messy, tmp_path, output
):
    earlier_rows = [
        row
        for row in read_rows(messy, "bom_eom_occ_cap")
        if row["month"] and row["month"] < date(2019, 4, 1)
    ]
    tenancy_history(
        spark,
        write_warehouse(tmp_path / "earlier", bom_eom_occ_cap=earlier_rows),
        output,
    )
    with stopped_at("tenancy_history", after=1):
        tenancy_history(spark, messy, output)
    for _ in range(2):
        assert_matches_sql(
            tenancy_history(spark, messy, output), load_sql("tenancy_history"), messy
        )


def test_initial_tenancy_history_load_scans_fact_table_once(as_if_large, messy):
    df_class = type(as_if_large.range(0))
    with mock.patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as mock_collect:
        _, plans = run_with_plans(tenancy_history, as_if_large, messy)
    mock_collect.assert_not_called()
    assert "".join(plans).count("/bom_eom_occ_cap.parquet") == 1


@pytest.mark.parametrize(
    ("desks", "earlier", "merged"),
    [
        ({JAN: 2}, [], [(JAN, None, 1, 2)]),
        ({JAN: 3, FEB: 2, MAR: 7}, [(JAN, None, 2, 3)], [(JAN, None, 3, 7)]),
        (
            {JAN: 3, FEB: 7, APR: 2},
            [(JAN, None, 2, 7)],
            [(JAN, MAR, 2, 7), (APR, None, 1, 2)],
        ),
        (
            {JAN: 3, MAR: 7, APR: 2},
            [(JAN, FEB, 1, 3), (MAR, None, 1, 7)],
            [(JAN, FEB, 1, 3), (MAR, None, 2, 7)],
        ),
    ],
)
def test_tenancy_history_commits_earlier_months_before_merging_latest(
    spark, tmp_path, desks, earlier, merged
):
    def bom_row(day, occupied, account="a", reservable="r"):
        return day, "e", account, reservable, 9, occupied, 9, occupied, "bom"

    occupied_rows = [
        bom_row(month.replace(day=day), count - day + 1)
        for month, count in desks.items()
        for day in (1, 1, 2)
    ]
    ignored_rows = [
        bom_row(None, 9),
        bom_row(APR, 0),
        bom_row(APR, None),
        bom_row(APR, 9, None),
        bom_row(APR, 9, "a", None),
    ]
    source = write_warehouse(
        tmp_path / "source", bom_eom_occ_cap=occupied_rows + ignored_rows
    )
    with stopped_at("tenancy_history", after=1):
        tenancy_history(spark, source, f"{tmp_path}/stopped")
    history_table = Table(spark, f"{tmp_path}/stopped/tenancy_history")
    assert_rows(history_table.read(), [("r", "a", *tenancy) for tenancy in earlier])
    assert history_table.mark == max(
        (month.isoformat() for month in desks if month < max(desks)), default=None
    )
    assert_rows(
        tenancy_history(spark, source), [("r", "a", *tenancy) for tenancy in merged]
    )


@pytest.mark.parametrize("month", [JAN, None])
def test_audit_warns_on_null_snapshot_month(spark, tmp_path, caplog, month):
    with caplog.at_level(logging.WARNING, "tenantry"):
        growth_input_audit(
            spark, write_warehouse(tmp_path, snapshot_desks=[(month, "e", "unit", 1)])
        )
    assert ("without a month" in caplog.text) == (month is None)
