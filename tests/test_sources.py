from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenantry.sources import deliveries, tables
from tenantry.sources.merging import MergeOnReadTable
from tenantry.sources.schemas import SCHEMAS, SchemaError
from tenantry.sources.storage import HadoopFolder, new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.stopping import stopped_at
from tests.warehouses import as_arrow, make_table_df

JAN = date(2019, 1, 1)
FEB = date(2019, 2, 1)
MAR = date(2019, 3, 1)


def churn(spark, *rows):
    return make_table_df(spark, "monthly_churn", list(rows))


def test_replace_accepts_dataframe_derived_from_same_table(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.select(col("id") + 10))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(original_df, [(0,), (1,)])


def test_interrupted_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(1), mark=1)
    with stopped_at("output"):
        table.replace(spark.range(5), mark=2)
    assert_rows(table.read(), [(0,)])
    assert table.mark == 1
    assert len(table.unused_folders()) == 1


def test_append_skips_repeated_mark_and_rejects_older_mark(spark, output):
    table = Table(spark, output)
    for mark in (0, 0, 1):
        table.append(spark.range(mark, mark + 1), mark)
    table.compact()
    table.append(spark.range(1), mark=1)
    with pytest.raises(ValueError, match="cannot go back to 0"):
        table.append(spark.range(1), mark=0)
    assert_rows(table.read(), [(0,), (1,)])
    assert len(table.read().inputFiles()) == 1


def test_appends_trigger_tiered_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_TIER", 2)
    table = Table(spark, output, "month")
    rows = [(JAN if i else FEB, "a", i) for i in range(5)]
    for i, row in enumerate(rows):
        table.append(churn(spark, row), mark=i)
    assert_rows(table.read(), rows)
    assert len(table.read(partitions=[JAN]).inputFiles()) == 2
    assert table.mark == 4


def test_append_matches_columns_by_name(spark, output):
    table = Table(spark, output)
    table.append(spark.sql("SELECT 1 AS a, 'x' AS b"))
    table.append(spark.sql("SELECT true AS c, 2 AS a"))
    assert_rows(table.read(), [(1, "x", None), (2, None, True)])
    with pytest.raises(SchemaError, match="other types for: a"):
        table.append(spark.sql("SELECT 'three' AS a"))


def test_replace_partitions_does_not_rewrite_other_partitions(spark, output):
    table = Table(spark, output, "month")
    table.replace(
        churn(spark, (JAN, "a", 1), (FEB, "a", 2), (MAR, "a", 3), (None, "a", 4))
    )
    january_files = table.read(partitions=[JAN]).inputFiles()
    table.replace_partitions(churn(spark, (FEB, "b", 5), (None, "b", 6)), also=[MAR])
    assert_rows(table.read(), [(JAN, "a", 1), (FEB, "b", 5), (None, "b", 6)])
    assert table.read(partitions=[JAN]).inputFiles() == january_files


def test_table_persists_partition_column(spark, output):
    Table(spark, output, "month").replace(churn(spark, (JAN, "a", 1), (FEB, "a", 2)))
    Table(spark, output).compact()
    assert_rows(Table(spark, output).read(partitions=[FEB]), [(FEB, "a", 2)])
    with pytest.raises(SchemaError, match="not partitioned by real_capacity"):
        Table(spark, output, "real_capacity")


def test_upsert_replaces_by_key(spark, output):
    table = Table(spark, output, "month")
    table.upsert(
        churn(spark, (JAN, "a", 1), (JAN, "b", 2), (FEB, "a", 3)),
        ["month", "location_uuid"],
    )
    table.upsert(churn(spark, (JAN, "b", 4), (MAR, "b", 5)), ["month", "location_uuid"])
    table.upsert(churn(spark), ["month", "location_uuid"])
    assert_rows(
        table.read(), [(JAN, "a", 1), (JAN, "b", 4), (FEB, "a", 3), (MAR, "b", 5)]
    )


def test_view_is_pinned_to_exposed_version(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(1))
    table.expose_as("default.numbers")
    table.append(spark.range(1, 2))
    assert_rows(spark.table("default.numbers"), [(0,)])
    table.expose_as("default.numbers")
    assert_rows(spark.table("default.numbers"), [(0,), (1,)])


def test_view_of_partitioned_table_requires_compaction(spark, output):
    table = Table(spark, output, "month")
    for month in (JAN, FEB):
        table.append(churn(spark, (month, "a", 1)))
    with pytest.raises(ValueError, match="needs compacting"):
        table.expose_as("default.losses")
    table.compact()
    table.expose_as("default.losses")
    assert_rows(spark.table("default.losses"), [("a", 1, JAN), ("a", 1, FEB)])


def make_sum_table(spark, path):
    return MergeOnReadTable(
        spark, path, lambda df: df.groupBy("id").agg(F.sum("desks").alias("desks"))
    )


def test_merging_one_row_into_large_table_writes_one_row(spark, output):
    table = make_sum_table(spark, output)
    table.merge(spark.range(100_000).withColumn("desks", col("id")), mark=0)
    for mark in (1, 2, 3, 4, 5, 5):
        table.merge(spark.sql("SELECT 7L AS id, 1L AS desks"), mark)
    assert (
        sum(pq.read_metadata(path).num_rows for path in Path(output).rglob("*.parquet"))
        == 100_005
    )
    assert_rows(table.read().filter("id IN (7, 8)"), [(7, 12), (8, 8)])


def test_changes_are_compacted_when_they_reach_table_size(spark, output):
    table = make_sum_table(spark, output)
    for mark in range(4):
        table.merge(spark.sql("SELECT 7L AS id, 1L AS desks"), mark)
    with stopped_at("output", after=1):
        table.merge(spark.sql("SELECT 7L AS id, 1L AS desks"), mark=4)
    table.merge(spark.sql("SELECT 7L AS id, 1L AS desks"), mark=4)
    assert_rows(table.changes.read(), [(7, 4), (7, 1)])
    assert_rows(table.read(), [(7, 5)])


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_create_text_does_not_overwrite_existing_version(spark, output):
    folder = HadoopFolder(spark, output)
    folder.create_text("version", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("version", "second")
    assert folder.read_text("version") == "first é"


def test_temp_path_on_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert new_temp_path(cluster_session, "job").startswith("hdfs:///shared/job-")

    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(cluster_session, "job")


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    local_session = mock.Mock()
    local_session.sparkContext.master = "local[2]"
    local_session.conf.get.return_value = (
        local_session.sparkContext.getCheckpointDir.return_value
    ) = None
    checkpoint_dir = Path(new_temp_path(local_session, "job")).parent
    assert checkpoint_dir.is_dir()
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(checkpoint_dir)
    )


def test_warehouse_schema_validation_reports_missing_column(spark, tmp_path):
    pq.write_table(
        as_arrow("monthly_churn", []).drop_columns("real_capacity"),
        tmp_path / "monthly_churn.parquet",
    )
    with pytest.raises(
        SchemaError, match="monthly_churn lacks the columns: real_capacity"
    ):
        Warehouse(spark, tmp_path).verified("monthly_churn")


def test_warehouse_reads_from_catalog_database(spark):
    source_df = spark.sql(
        "SELECT 'x' AS location_uuid, 2L AS real_capacity, DATE '2019-01-01' AS month, 1 AS spare"
    )
    source_df.write.saveAsTable("default.monthly_churn")
    churn_df = Warehouse(spark, "catalog:default").churn
    assert churn_df.dtypes == churn(spark).dtypes
    assert_rows(churn_df, [(JAN, "x", 2)])


def test_csv_round_trip_preserves_special_characters(spark, output):
    values = [
        " a, b ",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "\r",
    ]
    values += ["#1", "null", "Kō 😀", " ", None]
    rows = [(i, value, value, value, value) for i, value in enumerate(values)]
    deliveries.write_csv(make_table_df(spark, "override_sheet", rows), output)
    assert_rows(deliveries.read_csv(spark, output, SCHEMAS["override_sheet"]), rows)


def test_gzip_csv_round_trip(spark, output):
    rows = [
        (i, value, value, value, value)
        for i, value in enumerate([' a, "b" ', "cr\r\nlf", "Kō 😀", None])
    ]
    deliveries.write_csv(
        make_table_df(spark, "override_sheet", rows), output, gzip=True
    )
    assert {path.suffix for path in Path(output).glob("part-*")} == {".gz"}
    assert_rows(deliveries.read_csv(spark, output, SCHEMAS["override_sheet"]), rows)


def test_read_csv_matches_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"note,real_capacity,location_uuid,month\r\nhello,3,,2019-01-01\r\n"
    )
    assert_rows(
        deliveries.read_csv(spark, str(tmp_path), SCHEMAS["monthly_churn"]),
        [(JAN, None, 3)],
    )


@pytest.mark.parametrize(
    "files",
    [
        ["month,location_uuid\n2019-01-01,a\n"],
        ["month,location_uuid,real_capacity\n2019-01-01,a,many\n"],
        [
            "month,location_uuid,real_capacity\n2019-01-01,a,1\n",
            "month,location_uuid,desks\n2019-01-01,a,1\n",
        ],
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, files):
    for i, content in enumerate(files):
        Path(tmp_path / f"{i}.csv").write_text(content)
    with pytest.raises(Exception, match="lacks the columns|FAILED_READ_FILE"):
        deliveries.read_csv(spark, str(tmp_path), SCHEMAS["monthly_churn"]).collect()
