"""Everything that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tenantry.companies import queries as companies
from tenantry.growth import queries as growth
from tenantry.models import queries as models
from tenantry.occupancy import queries as occupancy
from tenantry.overrides import queries as overrides
from tenantry.plans import growth_refresh, override_run, tenancy_history
from tenantry.plans.company_dimension import merge_company_answers
from tenantry.plans.fact_load import load_occupancy
from tenantry.plans.monthly_sales import merge_new_sales, sales_incremental_merge
from tenantry.plans.sheet_import import import_sheet
from tenantry.quality import queries as quality
from tenantry.retention import queries as retention
from tenantry.sales import queries as sales
from tenantry.streaming.ledger import (
    AccountBalances,
    MoveOutAlerts,
    SalesVsGoal,
    TransactionIngest,
)
from tenantry.streaming.overrides import OverrideEnrichment
from tenantry.streaming.snapshots import LocationOccupancy


def _public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


# Reports and jobs that need only a session and a warehouse.
QUERIES = {
    **_public_functions(growth_refresh, override_run, tenancy_history),
    "sales_incremental_merge": sales_incremental_merge,
    **_public_functions(
        growth, occupancy, retention, sales, overrides, companies, quality, models
    ),
}

# Jobs that take in one delivery or increment and need a folder for their tables.
LOADS = {
    job.__name__: job
    for job in (import_sheet, merge_company_answers, load_occupancy, merge_new_sales)
}

STREAMS = {
    "stream_transaction_ingest": TransactionIngest,
    "stream_sales_vs_goal": SalesVsGoal,
    "stream_move_out_alerts": MoveOutAlerts,
    "stream_account_balance": AccountBalances,
    "stream_snapshot_occupancy": LocationOccupancy,
    "stream_override_enrichment": OverrideEnrichment,
}
