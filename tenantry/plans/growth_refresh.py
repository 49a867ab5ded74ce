"""Daily full refresh of the growth table and its editions, and a diff between two runs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.months import to_utc
from tenantry.growth.changes import diff_growth_tables
from tenantry.growth.editions import DAILY, EDITIONS, Edition
from tenantry.growth.model import INPUTS, GrowthModel, growth_editions
from tenantry.settings import EARLIER_GROWTH_RUN_AT, GROWTH_RUN_AT
from tenantry.sources.storage import materialize, new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import PointInTimeWarehouse, Warehouse


def regional_growth_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = GROWTH_RUN_AT,
    view: str | None = None,
    excluded_regions: Sequence[str] = DAILY.excluded_regions,
    joint_ventures: bool = DAILY.joint_ventures,
    zone: str = DAILY.zone,
    window_months: int = DAILY.window_months,
    filler_region: str = DAILY.filler_region,
    filler_months: Sequence[date] = DAILY.filler_months,
) -> DataFrame:
    """Overwrite the ``regional_growth`` table under ``output`` with the metrics as of ``run_at``.

    A missing input column fails the job before it writes, and the previous table stays readable
    until the new one is complete. Dashboards can read it through a catalog ``view``, which is
    repointed last. The remaining parameters configure the edition. Returns the stored rows.
    """
    edition = Edition(
        DAILY.name,
        excluded_regions,
        joint_ventures,
        zone,
        window_months,
        filler_region,
        filler_months,
    )
    growth = GrowthModel(
        Warehouse(spark, source).verified(*INPUTS), run_at, edition
    ).table()
    return _publish(growth, output, "regional_growth", view)


def growth_editions_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = GROWTH_RUN_AT,
    view: str | None = None,
    editions: Sequence[Edition] = EDITIONS,
) -> DataFrame:
    """Overwrite the ``growth_editions`` table, which contains one edition of the growth table per audience.

    All editions are published atomically. Returns the stored rows.
    """
    growth = growth_editions(
        Warehouse(spark, source).verified(*INPUTS), run_at, editions
    )
    return _publish(growth, output, "growth_editions", view)


def growth_table_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    old_run_at: datetime = EARLIER_GROWTH_RUN_AT,
    run_at: datetime = GROWTH_RUN_AT,
) -> DataFrame:
    """Return the cells of the growth table that differ between two run times.

    Each run reads a point-in-time view of the facts. The results are written to ``growth_before`` and
    ``growth_after``, and the stored tables are compared. Desk measures shared by both runs are
    computed once.
    """

    def build_model(as_of: datetime) -> GrowthModel:
        warehouse = PointInTimeWarehouse(spark, source, as_of).verified(*INPUTS)
        return GrowthModel(warehouse, as_of)

    old_model = build_model(old_run_at)
    new_model = build_model(run_at)
    latest_model = new_model if to_utc(run_at) >= to_utc(old_run_at) else old_model
    shared_measures = materialize(latest_model.desk_measures())

    def publish_table(model: GrowthModel, name: str) -> DataFrame:
        measures = (
            shared_measures
            if model is latest_model
            else model.desk_measures_reusing(shared_measures)
        )
        return _publish(model.rows_by_kind(measures), output, name)

    return diff_growth_tables(
        publish_table(old_model, "growth_before"),
        publish_table(new_model, "growth_after"),
        old_run_at,
    )


def _publish(
    df: DataFrame, output: str | None, name: str, view: str | None = None
) -> DataFrame:
    table = Table(
        df.sparkSession, f"{output or new_temp_path(df.sparkSession, 'growth')}/{name}"
    )
    # At month-by-region grain, the table fits in one small file that readers can broadcast.
    table.replace(df.hint("rebalance"))
    if view:
        table.expose_as(view)
    return table.read()
