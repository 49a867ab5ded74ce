"""Daily override job: apply new sheet rows, store their company profiles and alert on rejected rows."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tenantry.functions.measures import total
from tenantry.functions.months import to_utc
from tenantry.functions.text import normalize_domain
from tenantry.operators.joins import skew_safe_lookup
from tenantry.overrides import decisions
from tenantry.overrides.sheet import filter_new_rows
from tenantry.settings import OVERRIDE_RUN_AT
from tenantry.sources.storage import new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse


def _format_progress_marker(run_at: datetime) -> str:
    return to_utc(run_at).isoformat(timespec="microseconds")


class OverrideJob:
    """Maintains the override, company history and alert tables under ``output``.

    The override table is seeded from the warehouse. Each run first persists its decisions, then
    derives all other writes from them, using its run time as the progress marker. If a run is
    interrupted at any point, the next call resumes from the persisted decisions, even if the sheet
    has since changed. ``views`` names the catalog views that expose the three tables to SQL clients
    as of the last completed run.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        views: Sequence[str] = (),
    ):
        if len(views) not in (0, 3):
            raise ValueError(
                "name a view each for the overrides, the history and the alerts, or none"
            )
        output = output or new_temp_path(spark, "overrides")
        self.views = views
        self.inputs = Warehouse(spark, source).verified(
            "override_sheet", "organization_overrides", "company_payloads"
        )
        self.decisions = Table(spark, f"{output}/override_decisions")
        self.overrides = Table(spark, f"{output}/organization_overrides")
        self.history = Table(spark, f"{output}/company_history")
        self.rejects = Table(spark, f"{output}/override_rejects")
        self.corrections = Table(spark, f"{output}/override_corrections")

    def run(self, run_at: datetime, tidy_domains: bool = False) -> None:
        """Run or resume the job for ``run_at``."""
        self.decide(run_at, tidy_domains)
        self.complete()

    def decide(self, run_at: datetime, tidy_domains: bool = False) -> None:
        """Persist the decisions for all new sheet rows, unless this run has already done so.

        ``tidy_domains`` first normalizes manually entered addresses to bare domains.
        """
        marker = _format_progress_marker(run_at)
        if not self.decisions.has_reached(marker):
            pending = filter_new_rows(self.inputs.sheet, self._settled_overrides())
            if tidy_domains:
                pending = pending.withColumn(
                    "parent_domain", normalize_domain("parent_domain")
                )
            self.decisions.replace(
                decisions.decide(pending, self.inputs.payloads), marker
            )

    def complete(self) -> None:
        """Apply any pending writes for the persisted decisions."""
        marker = self.decisions.mark
        if marker is not None and not self.overrides.has_reached(marker):
            self.append_profiles()
            self.append_alerts()
            # The new table version references both existing and appended files, so no data is rewritten.
            self.overrides.append(
                decisions.override_rows(self.decisions.read()), marker
            )
        if marker is not None:
            for table, view in zip(
                (self.overrides, self.history, self.rejects), self.views, strict=False
            ):
                table.expose_as(view)

    def append_profiles(self) -> None:
        """Append a profile for each accepted row to the company history, once per run."""
        marker = self.decisions.mark
        self.history.append(
            decisions.build_history_rows(
                self.decisions.read(), datetime.fromisoformat(marker)
            ),
            marker,
        )

    def append_alerts(self) -> None:
        """Append an alert for each rejected row, once per run. Rejected rows stay pending and are retried."""
        marker = self.decisions.mark
        self.rejects.append(
            decisions.build_alert_rows(
                self.decisions.read(), datetime.fromisoformat(marker)
            ),
            marker,
        )

    def apply_corrections(self) -> DataFrame:
        """Upsert each account's latest valid sheet row into the override table.

        Returns the table with each row's ``outcome``, which is stored separately to preserve the table's schema.
        """
        existing = self._settled_overrides()
        self.corrections.replace(
            decisions.get_latest_decisions(
                self.inputs.sheet, existing, self.inputs.payloads
            )
        )
        latest_decisions = self.corrections.read()
        self.overrides.replace(decisions.upsert_overrides(existing, latest_decisions))
        if self.views:
            self.overrides.expose_as(self.views[0])
        merged = skew_safe_lookup(
            self.overrides.read(),
            latest_decisions.select("company_uuid", "outcome"),
            "company_uuid",
        )
        return merged.fillna({"outcome": "kept"})

    def _settled_overrides(self) -> DataFrame:
        if not self.overrides.exists():
            self.overrides.replace(self.inputs.overrides)
        self.complete()
        return self.overrides.read()


def override_enrichment_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = OVERRIDE_RUN_AT,
    views: Sequence[str] = (),
    tidy_domains: bool = False,
) -> DataFrame:
    """Run the daily override job and return the override table."""
    job = OverrideJob(spark, source, output, views)
    job.run(run_at, tidy_domains)
    return job.overrides.read()


def override_tables_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = OVERRIDE_RUN_AT,
    overrides_name: str = "published_overrides",
    history_name: str = "published_company_history",
    rejects_name: str = "published_override_rejects",
) -> DataFrame:
    """Run the override job, rerun it a day later with normalized domains, and publish its tables as views.

    Returns the row counts of the three catalog views, grouped by run and by account or company.
    """
    job = OverrideJob(
        spark, source, output, [overrides_name, history_name, rejects_name]
    )
    retry_at = run_at + timedelta(days=1)
    if job.decisions.mark != _format_progress_marker(retry_at):
        job.run(run_at)
    job.run(retry_at, tidy_domains=True)

    def count_rows(
        label: str, view_name: str, entity_col: str, run_timestamp: Column
    ) -> DataFrame:
        keys = (
            lit(label).alias("table_name"),
            run_timestamp.alias("run_at"),
            col(entity_col).alias("entity_id"),
        )
        return spark.table(view_name).groupBy(*keys).agg(count("*").alias("row_count"))

    return (
        count_rows(
            "overrides", overrides_name, "company_uuid", lit(None).cast("timestamp")
        )
        .union(count_rows("history", history_name, "company_id", col("_run_at")))
        .union(count_rows("rejects", rejects_name, "uuid", col("_run_at")))
    )


def company_history_append(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = OVERRIDE_RUN_AT,
) -> DataFrame:
    """Run the override job's decision and profile steps, and return the company history."""
    job = OverrideJob(spark, source, output)
    job.decide(run_at)
    job.append_profiles()
    return job.history.read()


def override_reject_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = OVERRIDE_RUN_AT,
) -> DataFrame:
    """Run the override job's decision and alert steps, and return this run's alerts."""
    job = OverrideJob(spark, source, output)
    job.decide(run_at)
    job.append_alerts()
    return job.rejects.read().filter(col("_run_at") == to_utc(run_at)).drop("_run_at")


def override_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the sheet's new and corrected rows, and return the overrides with their outcomes."""
    return OverrideJob(spark, source, output).apply_corrections()


def override_run_restart(
    spark: SparkSession, source: str, run_at: datetime = OVERRIDE_RUN_AT
) -> DataFrame:
    """Simulate failure recovery on a temporary copy: interrupt a run, resume it, and run again a day later.

    Returns the number of profiles stored and overrides added per company. The two counts must match.
    """
    output = new_temp_path(spark, "restart")
    interrupted_job = OverrideJob(spark, source, output)
    interrupted_job.decide(run_at)
    interrupted_job.append_profiles()
    initial_overrides = interrupted_job.overrides.read()

    restarted_job = OverrideJob(spark, source, output)
    restarted_job.run(run_at)
    restarted_job.run(run_at + timedelta(days=1))

    def to_deltas(overrides: DataFrame, sign: int) -> DataFrame:
        return overrides.select(
            col("organization_uuid").alias("company_id"), lit(sign).alias("change")
        )

    deltas = to_deltas(restarted_job.overrides.read(), 1).union(
        to_deltas(initial_overrides, -1)
    )
    return (
        restarted_job.history.read()
        .select("company_id", "_run_at")
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            count("_run_at").alias("history_rows"),
            total("change").alias("overrides_added"),
            F.max("_run_at").alias("last_run_at"),
        )
        .filter((col("history_rows") > 0) | (col("overrides_added") != 0))
    )
