"""Streaming validation and enrichment of override sheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tenantry.overrides import decisions
from tenantry.overrides.sheet import flag_existing_overrides
from tenantry.sources.storage import materialize_with_metrics
from tenantry.sources.warehouse import BROADCAST_BYTES
from tenantry.streaming.job import StreamJob


class OverrideEnrichment(StreamJob):
    """Logs a decision per sheet row, then writes either the resulting override and profile or an alert.

    A row is ``known`` if its account had an override when the job first started. Comparing against
    that snapshot rather than the growing table makes decisions independent of batch boundaries.
    This job replaces the daily batch run and needs its own output directory.
    """

    name = "override_log"
    dimensions = ("organization_overrides", "company_payloads")

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        overrides_table = self.table("organization_overrides")
        known_accounts_table = self.table("known_accounts")
        if not overrides_table.exists():
            overrides_table.replace(self.inputs.overrides)
        if not known_accounts_table.exists():
            known_accounts_table.replace(
                overrides_table.read().select("company_uuid").distinct()
            )
        return super().start(trigger_interval)

    def stream(self) -> DataFrame:
        return self.arriving("override_sheet")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self.table(self.name)
        if not log_table.has_reached(batch_id):
            flagged_df = flag_existing_overrides(batch_df, self._known_among(batch_df))
            decisions_df = decisions.decide(
                flagged_df.filter(~col("known")), self.inputs.payloads
            )
            entries_df = decisions_df.unionByName(
                flagged_df.filter("known"), allowMissingColumns=True
            )
            audit_cols = {
                "batch": lit(batch_id).cast("bigint"),
                "decided_at": current_timestamp(),
            }
            log_table.append(entries_df.withColumns(audit_cols), batch_id)

        # A replayed batch reuses the logged decisions and timestamp, since lookup responses may have changed.
        logged_df = log_table.read_last_write()
        decided_at = col("decided_at")
        self.table("company_history").append(
            decisions.build_history_rows(logged_df, decided_at), batch_id
        )
        self.table("override_rejects").append(
            decisions.build_alert_rows(logged_df, decided_at), batch_id
        )
        self.table("organization_overrides").append(
            decisions.override_rows(logged_df), batch_id
        )

    def result(self) -> DataFrame:
        outcome = (
            when(col("known"), "known")
            .when(col("reason").isNull(), "added")
            .otherwise("rejected")
        )
        organization_uuid = col("profile.company_id").alias("organization_uuid")
        log_df = self.table(self.name).read()
        return log_df.select(
            "row_no",
            "uuid",
            "parent_domain",
            outcome.alias("outcome"),
            organization_uuid,
        )

    def _known_among(self, batch_df: DataFrame) -> DataFrame:
        """Return known accounts. For a small batch, prefilter them with a broadcast semi join to reduce the shuffle."""
        keys_df, metrics = materialize_with_metrics(
            batch_df.select("uuid").distinct(), size=F.sum(octet_length("uuid"))
        )
        known_accounts_df = self.table("known_accounts").read()
        if (metrics["size"] or 0) > BROADCAST_BYTES:
            return known_accounts_df
        return known_accounts_df.join(
            broadcast(keys_df), col("company_uuid").eqNullSafe(col("uuid")), "left_semi"
        )
