"""Data quality reports on the warehouse at ``source``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tenantry.quality import audits, reconciliations
from tenantry.sources.storage import new_temp_path
from tenantry.sources.tables import Table
from tenantry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def growth_input_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Audit the growth table's input fact tables and write the report to ``growth_input_audit``."""
    warehouse = Warehouse(spark, source).verified("dim_location", *audits.AUDITED_FACTS)
    facts = {name: warehouse.table(name) for name in audits.AUDITED_FACTS}
    audit_table = Table(
        spark, f"{output or new_temp_path(spark, 'audit')}/growth_input_audit"
    )
    audit_table.replace(audits.input_audit(facts, warehouse.locations))
    report = audit_table.read()
    if not report.filter(
        "table_name = 'snapshot_desks' AND check_name = 'null_date' AND failed_rows > 0"
    ).isEmpty():
        log.warning(
            "snapshot_desks has rows without a month, which removes all fallback months from the growth table"
        )
    return report


def payload_field_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Profile the keys and JSON types in company lookup payloads to monitor schema drift."""
    return audits.payload_field_coverage(Warehouse(spark, source).payloads)


def snapshot_fact_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return reservables whose capacity differs between the snapshot and the monthly fact table."""
    warehouse = Warehouse(spark, source)
    return reconciliations.snapshot_fact_reconciliation(
        warehouse.offered, warehouse.occupancy
    )


def churn_ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return discrepancies between the churn fact table and the ledger's move-outs."""
    warehouse = Warehouse(spark, source)
    return reconciliations.churn_ledger_reconciliation(
        warehouse.churn, warehouse.transactions
    )


def overbooked_reservables(spark: SparkSession, source: str) -> DataFrame:
    """Return reservables whose rentals inflate occupancy."""
    warehouse = Warehouse(spark, source)
    return reconciliations.overbooked_reservables(warehouse.occupied, warehouse.offered)
