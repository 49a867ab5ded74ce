"""Test query plan properties that determine scalability on large, skewed tables."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tenantry.catalog import QUERIES
from tenantry.companies.organizations import sum_desks_by_organization
from tenantry.models import mistakes
from tenantry.occupancy.facts import get_monthly_openings
from tenantry.operators import joins
from tenantry.overrides.sheet import join_existing_overrides, filter_new_rows
from tests.comparing import assert_rows
from tests.plan_checks import get_physical_plan, run_with_plans
from tests.warehouses import make_payload, make_table_df


@pytest.fixture
def skewed(as_if_large):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return as_if_large.range(60_000, numPartitions=8).select(
        col("id").alias("row_no"), key.alias("uuid")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(as_if_large, messy):
    sales_plan = get_physical_plan(QUERIES["sales_vs_goal_global"](as_if_large, messy))
    assert "GreaterThanOrEqual(date_reserved_local,2018-07-01T00:00)" in sales_plan
    assert "loaded_at" not in sales_plan
    retention_plan = get_physical_plan(
        QUERIES["next_month_retention"](as_if_large, messy)
    )
    assert retention_plan.count("EqualTo(bom_or_eom,bom)") == 1
    assert "reservable_uuid" not in retention_plan


def test_growth_refresh_scans_fact_table_twice_and_ledger_once(as_if_large, messy):
    _, plans = run_with_plans(QUERIES["regional_growth_refresh"], as_if_large, messy)
    scan_counts = Counter(re.findall(r"FileScan .*/(\w+)\.parquet", "".join(plans)))
    assert (
        scan_counts["bom_eom_occ_cap"],
        scan_counts["desk_transactions"],
        scan_counts["snapshot_occupied_desks"],
    ) == (2, 1, 1)


def test_top_organizations_applies_partial_limit_before_shuffle(as_if_large, messy):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        get_physical_plan(QUERIES["top_organizations"](as_if_large, messy)),
    )


def test_top_organizations_and_region_totals_share_one_scan(as_if_large, messy):
    plan = get_physical_plan(QUERIES["top_organizations"](as_if_large, messy))
    assert len(re.findall(r"FileScan .*/snapshot_occupied_desks\.parquet", plan)) == 1


def test_fact_partitions_are_pruned_for_months_with_snapshots(spark, tmp_path):
    months = [{"month": date(2019, month, 1), "bom_or_eom": "bom"} for month in (1, 2)]
    fact = make_table_df(spark, "bom_eom_occ_cap", months)
    fact.write.partitionBy("month").parquet(str(tmp_path / "fact"))
    # Write a corrupt file so the test fails if this partition is read.
    (tmp_path / "fact" / "month=2019-02-01" / "broken.parquet").write_text(
        "not Parquet"
    )
    openings = get_monthly_openings(
        spark.read.schema(fact.schema).parquet(str(tmp_path / "fact"))
    )
    assert (
        joins.filter_not_in(
            openings, "month", make_table_df(spark, "snapshot_desks", months[1:])
        ).count()
        == 1
    )


def test_joins_with_aggregates_use_skew_join_optimization(skewed):
    overrides = skewed.select(
        col("uuid").alias("company_uuid"), lit("org").alias("organization_uuid")
    )
    rentals = skewed.selectExpr(
        "uuid AS account_uuid",
        "md5(string(row_no)) AS organization_uuid",
        "1 AS real_capacity",
    )
    for df in (
        filter_new_rows(skewed, overrides),
        joins.with_group_aggregates(skewed, "uuid", F.min("row_no")),
        sum_desks_by_organization(rentals, overrides, []),
    ):
        df.toArrow()
        assert "skew=true" in get_physical_plan(df)


def test_salted_lookup_distributes_hot_key_across_partitions(skewed):
    joined = joins.salted_lookup(
        skewed, skewed.select("uuid").distinct(), "uuid", "row_no", lambda df: df
    )
    partition_counts = (
        joined.groupBy(spark_partition_id())
        .agg(count_if(col("uuid") == "hot"))
        .collect()
    )
    assert max(count for _, count in partition_counts) < 20_000 / 2


def test_override_join_distributes_hot_account_across_partitions(skewed):
    constant_cols = {"parent_domain": lit("a.example"), "decided_by": lit("ana")}
    overrides = skewed.filter("row_no < 30").selectExpr(
        "uuid AS company_uuid", "string(row_no) AS organization_uuid"
    )
    joined = join_existing_overrides(
        skewed.withColumns(constant_cols), overrides.withColumns(constant_cols)
    )
    partition_counts = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 20_000 * 10 + 20
    assert max(partition_counts) < sum(partition_counts) / 2


def test_company_join_distributes_hot_domain_across_partitions(spark, skewed):
    sheet = skewed.selectExpr(
        "row_no", "string(row_no) AS uuid", "'A' AS name", "uuid AS parent_domain"
    )
    companies = mistakes._get_companies_by_domain(
        make_table_df(spark, "company_payloads", [("hot", make_payload("org"))])
    )
    member_dfs = (
        make_table_df(spark, name, [])
        for name in ("dim_account", "snapshot_occupied_desks")
    )
    enriched = mistakes._enrich_sheet_rows(sheet, companies, *member_dfs)
    partition_counts = [
        count for _, count in enriched.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 20_000
    assert max(partition_counts) < sum(partition_counts) / 2


@pytest.mark.parametrize(
    "name", ["account_sales_global", "cohort_retention", "corporate_families"]
)
def test_result_is_unchanged_after_executor_loss(spark, messy, name):
    result = QUERIES[name](spark, messy)
    expected = result.collect()
    spark_env = spark._jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)
    assert_rows(result, expected)
