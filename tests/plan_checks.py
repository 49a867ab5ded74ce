"""Helpers for capturing and checking a query's physical plans."""

import contextlib
import io
import re
from collections.abc import Callable
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from tenantry.sources.tables import Table


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_with_plans(
    query: Callable, spark: SparkSession, source: str
) -> tuple[DataFrame, list[str]]:
    """Return a query's result along with the physical plans of its checkpoints, table writes and final output."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = Table._write

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    with (
        mock.patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ),
        mock.patch.object(
            Table,
            "_write",
            lambda table, df, *args: original_write(table, record_plan(df), *args),
        ),
    ):
        return record_plan(query(spark, source)), plans


def assert_scalable_plan(plan: str) -> None:
    """Reject all-pairs joins, row-at-a-time Python UDFs, unpartitioned windows and broadcasts not keyed on location or month."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*SinglePartition", plan), plan
    assert set(re.findall(r"BroadcastHashJoin \[.*?\], \[(\w+)", plan)) <= {
        "location_uuid",
        "month",
    }, plan
