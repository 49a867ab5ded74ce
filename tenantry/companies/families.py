"""Corporate hierarchies: group accounts into families and resolve domains to their ultimate parent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
)

from tenantry.companies.profiles import with_profile
from tenantry.functions.text import blank_to_null
from tenantry.operators.graphs import connected_components, resolve_roots
from tenantry.operators.joins import with_group_aggregates
from tenantry.sources.storage import materialize


def _build_node_id(node_type: str, value: Column | str) -> Column:
    """Build a node ID, prefixed to avoid collisions across node types. Null and empty values yield null."""
    return concat(lit(f"{node_type[0]}:"), blank_to_null(value))


def _build_account_edges(
    accounts: DataFrame, overrides: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Build edges from each account to its ``hub`` nodes: organizations, and domains with no organization.

    A domain maps to at most one organization, so it is replaced with that organization up front.
    """
    domain_owners = with_profile(payloads, "company_id").select(
        _build_node_id("domain", "domain").alias("parent"),
        _build_node_id("organization", "profile.company_id").alias("owner"),
    )
    org_node = _build_node_id("organization", "organization_uuid")
    override_edges = (
        overrides.withColumn("parent", _build_node_id("domain", "parent_domain"))
        .join(domain_owners, "parent", "left")
        .select(
            "company_uuid",
            explode(array_distinct(array(org_node, coalesce("owner", "parent")))),
        )
    )
    return (
        accounts.select("account_uuid", org_node.alias("hub"))
        .union(override_edges)
        .filter(col("account_uuid") != "")
    )


def corporate_families(
    accounts: DataFrame, overrides: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Group accounts that are transitively connected through shared organizations and parent domains.

    Connected components runs on hubs only. Each account is represented by its lowest hub ID, and only
    accounts with multiple hubs add edges, so an organization with millions of accounts is a single node.
    """
    account_edges = materialize(_build_account_edges(accounts, overrides, payloads))
    primary_node = coalesce(F.min("hub"), _build_node_id("account", "account_uuid"))
    account_nodes = materialize(
        account_edges.groupBy("account_uuid").agg(
            primary_node.alias("node"), F.max("hub").alias("last_hub")
        )
    )
    multi_hub_accounts = account_nodes.filter(col("last_hub") != col("node"))
    hub_edges = account_edges.join(multi_hub_accounts, "account_uuid").select(
        col("hub").alias("a"), col("node").alias("b")
    )
    hubs = (
        account_nodes.groupBy("node")
        .agg(F.min("account_uuid").alias("smallest"), count("*").alias("accounts"))
        .join(connected_components(hub_edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    family_aggs = F.min("smallest").alias("family_uuid"), F.sum("accounts").alias(
        "family_accounts"
    )
    families = with_group_aggregates(materialize(hubs), "component", *family_aggs)
    return account_nodes.join(families, "node").select(
        "account_uuid", "family_uuid", "family_accounts"
    )


def resolve_canonical_domains(payloads: DataFrame) -> DataFrame:
    """Resolve each lookup domain to its ultimate parent's domain by following aliases and acquisitions.

    A response with a different domain adds an edge from the requested domain to the returned one.
    Domains that lead into a cycle resolve to the lexicographically smallest domain in that cycle.
    """
    target = nullif(blank_to_null("profile.domain"), col("domain")).alias("target")
    domains = materialize(
        with_profile(payloads, "domain").select(col("domain").alias("node"), target)
    )
    is_root = col("target").isNull()
    roots = domains.filter(is_root).select(
        "node",
        col("node").alias("root"),
        lit(0).alias("hops"),
        lit(False).alias("circular"),
    )
    return roots.unionByName(resolve_roots(domains.filter(~is_root))).select(
        col("node").alias("domain"),
        col("root").alias("canonical_domain"),
        col("hops").cast("int"),
        "circular",
    )
