"""Test streaming jobs with handcrafted input, including recovery from mid-batch failures."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenantry.session import ROCKSDB_STATE_STORE_CONF, temporary_settings
from tenantry.streaming.ledger import (
    AccountBalances,
    MoveOutAlerts,
    SalesVsGoal,
    TransactionIngest,
)
from tenantry.streaming.overrides import OverrideEnrichment
from tenantry.streaming.snapshots import LocationOccupancy
from tests.comparing import assert_rows
from tests.stopping import stopped_at
from tests.warehouses import make_payload, as_arrow, write_warehouse

JAN, JUNE = date(2019, 1, 1), date(2019, 6, 1)
EARLY = datetime(2019, 1, 3, 23, 59)
LATE = datetime(2019, 6, 20)


@pytest.fixture
def make(spark, tmp_path, output):
    source = write_warehouse(
        tmp_path / "source",
        dim_location=[("e", "East", False)],
        desk_sales_goals=[(1, "Region", "East", JAN, 4.0)],
        organization_overrides=[("old", "org-old", "old.example", "ana")],
        company_payloads=[("big.example", make_payload("org-big"))],
    )
    return lambda job_cls, **options: job_cls(
        spark, source, str(tmp_path / "arrivals"), output, **options
    )


def write_input_batch(job, *rows, table="desk_transactions"):
    input_dir = Path(job.arrivals) / table
    input_dir.mkdir(parents=True, exist_ok=True)
    path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(as_arrow(table, list(rows)), path)
    return path


def transaction_row(
    number,
    reserved_at,
    desks,
    action="Move In",
    transfer_type=None,
    name="A",
    location="e",
):
    return number, reserved_at, "a", name, location, action, transfer_type, desks, LATE


@pytest.mark.parametrize("table", ["transactions", "transactions_quarantine"])
def test_ingest_writes_each_transaction_exactly_once(make, table):
    job = make(TransactionIngest)
    write_input_batch(
        job,
        transaction_row(1, LATE, 2),
        transaction_row(1, LATE, 2),
        transaction_row(2, None, 3),
    )
    job.catch_up()
    write_input_batch(
        job,
        transaction_row(1, LATE, 2),
        transaction_row(3, EARLY, 4),
        transaction_row(4, EARLY, 5, location="unknown"),
    )
    with stopped_at(table):
        job.catch_up()
    write_input_batch(job, transaction_row(3, EARLY, 4), transaction_row(2, None, 3))
    assert_rows(
        make(TransactionIngest).catch_up(),
        [
            (1, JUNE, "a", "East", 2, "ok"),
            (2, None, "a", "East", 3, "no_date"),
            (3, JAN, "a", "East", 4, "ok"),
            (4, JAN, "a", None, 5, "no_location"),
        ],
    )


def test_out_of_order_transaction_does_not_overwrite_latest_action(make):
    job = make(AccountBalances)
    write_input_batch(job, transaction_row(5, LATE, -3, "Move Out", name=None))
    job.catch_up()
    write_input_batch(
        job,
        transaction_row(9, EARLY, 10),
        transaction_row(4, LATE, None, "Renewal"),
        transaction_row(5, LATE, -3, "Move Out", name=None),
    )
    with stopped_at("account_balances"):
        job.catch_up()
    assert_rows(
        make(AccountBalances).catch_up(), [("a", None, "Move Out", 3, 7, EARLY, LATE)]
    )


def test_late_move_outs_raise_and_update_alerts(make):
    def move_out_row(transaction_id, day, desks):
        return transaction_row(
            transaction_id, datetime(2019, 1, day, 23, 59), -desks, "Move Out"
        )

    job = make(MoveOutAlerts, desks=10)
    write_input_batch(
        job, move_out_row(1, 6, 6), transaction_row(2, LATE, -1, "Move Out")
    )
    assert job.catch_up().isEmpty()
    write_input_batch(job, move_out_row(3, 1, 4), move_out_row(1, 6, 6))
    with stopped_at("move_out_alerts"):
        job.catch_up()
    write_input_batch(job, move_out_row(4, 7, 1))
    assert_rows(job.catch_up(), [("e", date(2018, 12, 31), 2, 10), ("e", JAN, 3, 11)])


@pytest.mark.parametrize("table", ["sales_vs_goal_details", "sales_vs_goal"])
def test_upgrades_are_netted_across_batches(make, table):
    job = make(SalesVsGoal)
    write_input_batch(
        job,
        transaction_row(1, EARLY, 5, "Transfer In", "Resize"),
        transaction_row(2, LATE, 1),
    )
    assert_rows(
        job.catch_up(),
        [("East", JAN, 0, 5, 4.0, 1.25), ("East", JUNE, 1, 0, 0.0, None)],
    )
    write_input_batch(job, transaction_row(3, EARLY, -3, "Transfer Out", "Resize"))
    with stopped_at(table):
        job.catch_up()
    assert_rows(
        job.catch_up(), [("East", JAN, 0, 2, 4.0, 0.5), ("East", JUNE, 1, 0, 0.0, None)]
    )


@pytest.mark.parametrize(
    ("kind", "most_rows"), [(AccountBalances, 1), (SalesVsGoal, 2)]
)
def test_late_row_has_bounded_write_amplification(make, output, kind, most_rows):
    def transfer_row(transaction_id, account):
        return (
            transaction_id,
            EARLY,
            f"account {account}",
            "A",
            "e",
            "Transfer In",
            "Resize",
            1,
            LATE,
        )

    def count_rows_written():
        return sum(
            pq.read_metadata(path).num_rows for path in Path(output).rglob("*.parquet")
        )

    job = make(kind)
    write_input_batch(job, *(transfer_row(i, i) for i in range(5000)))
    job.catch_up()
    initial_row_count = count_rows_written()
    write_input_batch(job, transfer_row(5000, 7))
    (total,) = (
        job.catch_up()
        .groupBy()
        .sum("net_desks" if kind is AccountBalances else "upgrades")
        .first()
    )
    assert (total, count_rows_written() - initial_row_count) == (5001, most_rows)


def test_state_store_defaults_to_rocksdb(spark, make):
    job = make(TransactionIngest)
    write_input_batch(job, transaction_row(1, LATE, 1))
    with temporary_settings(spark, ROCKSDB_STATE_STORE_CONF):
        for conf_key in ROCKSDB_STATE_STORE_CONF:
            spark.conf.unset(conf_key)
        query = job.start()
        query.awaitTermination()
        assert all(
            spark.conf.get(conf_key, None) is None
            for conf_key in ROCKSDB_STATE_STORE_CONF
        )
    assert (
        "rocksdbPutCount"
        in query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    )


def test_file_with_old_modification_time_is_ingested(make):
    job = make(SalesVsGoal)
    write_input_batch(job, transaction_row(1, LATE, 1))
    job.catch_up()
    os.utime(
        write_input_batch(job, transaction_row(2, LATE, 2)),
        (LATE.timestamp(), LATE.timestamp()),
    )
    assert_rows(job.catch_up().select("new_sales"), [(3,)])


def test_bulk_duplicates_are_reduced_before_shuffle(make):
    job = make(TransactionIngest)
    write_input_batch(
        job, *[transaction_row(1, LATE, 1)] * 30_000, transaction_row(2, LATE, 1)
    )
    query = job.start()
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0]["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 10
    assert_rows(job.result().select("transaction_id"), [(1,), (2,)])


def test_snapshot_streams_can_arrive_in_either_order(make):
    job = make(LocationOccupancy)
    write_input_batch(job, (JUNE, "e", "r1", 7), table="snapshot_desks")
    write_input_batch(
        job, (JAN, "e", "r1", "a", None, 2), table="snapshot_occupied_desks"
    )
    assert_rows(
        job.catch_up(), [(JAN, "e", None, 2, None, 1), (JUNE, "e", 7, None, None, 0)]
    )
    write_input_batch(job, (JAN, "e", "r1", 10), table="snapshot_desks")
    write_input_batch(
        job,
        (JAN, "e", "r2", "a", None, 3),
        (JAN, None, "r3", "b", None, 9),
        table="snapshot_occupied_desks",
    )
    with stopped_at("location_occupancy"):
        job.catch_up()
    assert_rows(
        job.catch_up(), [(JAN, "e", 10, 5, 0.5, 1), (JUNE, "e", 7, None, None, 0)]
    )


def test_sheet_rows_are_classified_independently_across_batches(make):
    job = make(OverrideEnrichment)
    write_input_batch(
        job,
        (1, "new", "N", "big.example", "ana"),
        (2, "old", "O", "big.example", "ana"),
        table="override_sheet",
    )
    job.catch_up()
    write_input_batch(
        job,
        (3, "new", "N", "big.example", "ben"),
        (4, "typo", "T", "bgi.example", "ben"),
        table="override_sheet",
    )
    with stopped_at("organization_overrides"):
        job.catch_up()
    outcomes = (
        make(OverrideEnrichment)
        .catch_up()
        .select("row_no", "outcome", "organization_uuid")
    )
    assert_rows(
        outcomes,
        [
            (1, "added", "org-big"),
            (2, "known", None),
            (3, "added", "org-big"),
            (4, "rejected", None),
        ],
    )
    overrides = (
        job.table("organization_overrides").read().select("company_uuid", "decided_by")
    )
    assert_rows(overrides, [("old", "ana"), ("new", "ana"), ("new", "ben")])
    assert_rows(
        job.table("company_history").read().select("company_id"), [("org-big",)] * 2
    )
    assert_rows(job.table("override_rejects").read().select("row_no"), [(4,)])


def test_resumed_batch_uses_same_run_timestamp_for_profiles_and_rejects(make):
    job = make(OverrideEnrichment)
    write_input_batch(
        job,
        (1, "new", "N", "big.example", "ana"),
        (2, "typo", "T", "bgi.example", "ben"),
        table="override_sheet",
    )
    with stopped_at("override_rejects"):
        job.catch_up()
    job.catch_up()
    profile_row, rejected_row = (
        job.table(name).read().first()
        for name in ("company_history", "override_rejects")
    )
    assert profile_row["_run_at"] == rejected_row["_run_at"]
