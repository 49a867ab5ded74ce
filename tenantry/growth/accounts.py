"""Account metrics for the growth table, computed in a single scan of the occupancy fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping, when

from tenantry.functions.measures import safe_divide
from tenantry.functions.months import month_start
from tenantry.operators.timelines import is_first_in_month
from tenantry.retention.regional import account_occupancy, next_months_desks


def summarize_accounts(
    occupancy: DataFrame, locations: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute opening desks, distinct account and organization counts, and retention per month and region.

    This avoids separate fact table scans for churn, occupancy and retention. A single shuffle by
    account serves both the organization join and the next-month lookup. Retention is grouped by the
    stored date and the other metrics by calendar month, so dates other than the 1st have only retention.
    """
    is_first_account_row = col("account_uuid").isNotNull() & is_first_in_month(
        ["account_uuid", "region"]
    )
    account_desks = (
        account_occupancy(occupancy, locations)
        .join(accounts, "account_uuid", "left")
        .withColumns(
            {
                "next_desks": next_months_desks(),
                "counts": is_first_account_row,
                "calendar_month": month_start("month"),
            }
        )
    )
    date_keys = ["month", "region"]
    org_keys = ["calendar_month", "region", "organization_uuid"]
    is_date_grain = grouping("month") == 0
    partial_aggs = account_desks.groupingSets(
        [date_keys, org_keys], "month", *org_keys
    ).agg(
        when(is_date_grain, safe_divide(F.sum("next_desks"), F.sum("desk_occ"))).alias(
            "retention_perc"
        ),
        when(~is_date_grain, F.sum("desk_occ")).alias("desks"),
        when(~is_date_grain, count_if("counts")).alias("accounts"),
    )
    return partial_aggs.groupBy(
        coalesce("month", "calendar_month").alias("month"), "region"
    ).agg(
        F.sum("desks").alias("opening_desks"),
        F.sum("accounts").alias("fact_accounts_count"),
        count("organization_uuid").alias("fact_orgs_count"),
        F.max("retention_perc").alias("retention_perc"),
    )
