"""Organization resolution with manual overrides, and desk occupancy by organization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    when,
)

from tenantry.companies.profiles import (
    flatten_company_profiles,
    newest_profiles,
    with_profile,
)
from tenantry.functions.measures import null_to_zero, safe_divide, total
from tenantry.functions.text import hash_keys
from tenantry.operators.joins import skew_safe_lookup, filter_not_null
from tenantry.operators.ranking import top_k_per_group
from tenantry.operators.regions import join_regions
from tenantry.settings import ENTERPRISE_EMPLOYEES, UNKNOWN

# Composite organization key. An account with no organization is treated as its own organization.
ORGANIZATION_KEYS = ["organization_uuid", "lone_account"]


def aggregate_overrides(overrides: DataFrame) -> DataFrame:
    """Count the distinct override organizations per account and select the lowest UUID as ``chosen``."""
    return (
        filter_not_null(overrides, "company_uuid")
        .groupBy(col("company_uuid").alias("account_uuid"))
        .agg(
            F.min("organization_uuid").alias("chosen"),
            count_distinct("organization_uuid").alias("choices"),
        )
    )


def resolve_accounts(accounts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each account to one organization, with overrides taking precedence over the dimension.

    An ``override_choices`` value above one indicates conflicting overrides.
    """
    override_org = col("chosen")
    previous_org = col("organization_uuid")
    source = (
        when(override_org.isNotNull(), "override")
        .when(previous_org.isNotNull(), "dimension")
        .otherwise("none")
    )
    return accounts.join(aggregate_overrides(overrides), "account_uuid", "full").select(
        "account_uuid",
        coalesce(override_org, previous_org).alias("organization_uuid"),
        previous_org.alias("previous_organization_uuid"),
        source.alias("source"),
        null_to_zero("choices").alias("override_choices"),
    )


def with_organization_key(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the :data:`ORGANIZATION_KEYS` columns to a DataFrame already reduced to a few rows per account."""
    joined = df.join(
        accounts.select("account_uuid", "organization_uuid"), "account_uuid", "left"
    )
    return joined.withColumn(
        "lone_account", when(col("organization_uuid").isNull(), col("account_uuid"))
    )


def account_hash_keys(accounts: DataFrame) -> DataFrame:
    """Return two stable integer keys per account, so downstream tools can avoid double counting after join fan-out."""
    hash_left, hash_right = hash_keys("account_uuid")
    return accounts.select(
        "account_uuid", hash_left.alias("hash_left"), hash_right.alias("hash_right")
    )


def _aggregate_account_desks(
    occupied: DataFrame, overrides: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum rented ``desks`` by ``keys``, account and recorded organization, and add the ``resolved`` organization.

    Pre-aggregating reduces even a very large account to a few rows before the join.
    """
    account_desks = occupied.groupBy(*keys, "account_uuid", "organization_uuid").agg(
        F.sum("real_capacity").alias("desks")
    )
    with_overrides = skew_safe_lookup(
        account_desks, aggregate_overrides(overrides), "account_uuid"
    )
    return with_overrides.withColumn(
        "resolved", coalesce("chosen", "organization_uuid")
    )


def sum_desks_by_organization(
    occupied: DataFrame, overrides: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum rented ``desks`` by ``keys`` and organization after applying overrides. The organization may be null."""
    organization = col("resolved").alias("organization_uuid")
    return (
        _aggregate_account_desks(occupied, overrides, keys)
        .groupBy(*keys, organization)
        .agg(total("desks").alias("desks"))
    )


def override_impact(
    occupied: DataFrame, overrides: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return organization counts before and after overrides, and reassigned desks, per month and region."""
    keys = ["month", "region"]
    is_reassigned = ~col("resolved").eqNullSafe(col("organization_uuid"))
    return (
        _aggregate_account_desks(
            join_regions(filter_not_null(occupied, "month"), locations), overrides, keys
        )
        .groupBy(keys)
        .agg(
            count_distinct("organization_uuid").alias("orgs_recorded"),
            count_distinct("resolved").alias("orgs_resolved"),
            total("desks", is_reassigned).alias("reassigned_desks"),
            safe_divide(total("desks", is_reassigned), total("desks")).alias(
                "reassigned_share"
            ),
        )
    )


def top_organizations(
    occupied: DataFrame, overrides: DataFrame, locations: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` largest organizations per month and region, with their share of the region's rented desks."""
    keys = ["month", "region"]
    account_desks = _aggregate_account_desks(
        join_regions(filter_not_null(occupied, "month"), locations), overrides, keys
    )
    # Grouping sets emit each region's total as an extra row, so the occupancy data is scanned only once.
    desk_totals = account_desks.groupingSets(
        [[*keys, "resolved"], keys], *keys, "resolved"
    ).agg(total("desks").alias("desks"), (grouping("resolved") == 1).alias("is_total"))
    candidates = desk_totals.filter("is_total OR resolved IS NOT NULL")
    ranked = top_k_per_group(
        candidates, [*keys, "is_total"], [desc("desks"), "resolved"], k
    )
    region_desks = F.max(when(col("is_total"), col("desks"))).over(
        Window.partitionBy(keys)
    )
    cumulative_desks = F.sum("desks").over(Window.partitionBy(keys).orderBy("position"))
    return (
        ranked.withColumn("all_desks", region_desks)
        .filter("NOT is_total")
        .select(
            *keys,
            "position",
            col("resolved").alias("organization_uuid"),
            "desks",
            safe_divide("desks", "all_desks").alias("share"),
            safe_divide(cumulative_desks, "all_desks").alias("cumulative_share"),
        )
    )


def occupancy_by_sector(
    occupied: DataFrame,
    overrides: DataFrame,
    payloads: DataFrame,
    enterprise_threshold: int = ENTERPRISE_EMPLOYEES,
) -> DataFrame:
    """Sum rented desks by month, sector and size class, using each member company's latest profile."""
    parsed = with_profile(payloads, "company_id", "indexed_at", "sector", "employees")
    profiles = newest_profiles(flatten_company_profiles(parsed))
    employees = col("employees")
    size_class = when(employees >= enterprise_threshold, "enterprise").when(
        employees.isNotNull(), "smaller"
    )
    segment_totals = (
        sum_desks_by_organization(
            filter_not_null(occupied, "month"), overrides, ["month"]
        )
        .join(profiles, col("organization_uuid") == col("company_id"), "left")
        .withColumns(
            {
                "sector": coalesce("sector", lit(UNKNOWN)),
                "size_class": size_class.otherwise("unknown"),
            }
        )
        .groupBy("month", "sector", "size_class")
        .agg(
            F.sum("desks").alias("desks"),
            count("organization_uuid").alias("orgs_count"),
        )
    )
    return segment_totals.withColumn(
        "share", safe_divide("desks", F.sum("desks").over(Window.partitionBy("month")))
    )
