"""Data quality and schema drift metrics for individual input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    map_entries,
    map_keys,
    try_parse_json,
    when,
)

from tenantry.functions import documents
from tenantry.functions.measures import safe_divide, total
from tenantry.functions.text import fingerprint
from tenantry.operators.joins import filter_not_null
from tenantry.session import temporary_settings
from tenantry.sources.storage import materialize_with_metrics

# Fact tables that feed the growth table, mapped to their (date column, measure column).
AUDITED_FACTS = {
    "snapshot_desks": ("month", "capacity"),
    "snapshot_occupied_desks": ("month", "real_capacity"),
    "bom_eom_occ_cap": ("month", "desk_occ"),
    "monthly_churn": ("month", "real_capacity"),
    "desk_transactions": ("date_reserved_local", "desks_changed"),
}


def input_audit(facts: Mapping[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Count the rows that the growth table would drop, skip or double-count, per fact table and check."""
    return reduce(
        DataFrame.unionByName,
        (_audit_fact(name, fact, locations) for name, fact in facts.items()),
    )


def _audit_fact(table_name: str, fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Audit a fact table in a single pass. Duplicates are detected by fingerprint to avoid shuffling full rows."""
    date_col, measure_col = AUDITED_FACTS[table_name]
    failure_conditions = {
        "null_date": col(date_col).isNull(),
        "null_measure": col(measure_col).isNull(),
        "unknown_location": col("known").isNull(),
        "null_region": col("known") & col("region").isNull(),
    }
    failure_counts = {
        check: total("count", col(check)) for check in failure_conditions
    } | {"repeated": total(col("count") - 1)}
    return (
        fact.join(locations.withColumn("known", lit(True)), "location_uuid", "left")
        .groupBy(
            *fingerprint(*fact.columns),
            *(condition.alias(check) for check, condition in failure_conditions.items())
        )
        .count()
        .agg(
            total("count").alias("total_rows"),
            *(expr.alias(check) for check, expr in failure_counts.items())
        )
        .unpivot("total_rows", list(failure_counts), "check_name", "failed_rows")
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            "failed_rows",
            "total_rows",
        )
    )


def payload_field_coverage(payloads: DataFrame) -> DataFrame:
    """Count the lookup payloads containing each key path and JSON type, up to two levels deep.

    For duplicate keys, the last value is used.
    """
    with temporary_settings(
        payloads.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        counts, metrics = materialize_with_metrics(
            _count_fields(payloads), objects=total("payloads", col("path").isNull())
        )
    return filter_not_null(counts, "path").withColumn(
        "share", safe_divide("payloads", lit(metrics["objects"]))
    )


def _count_fields(payloads: DataFrame) -> DataFrame:
    """Count ``payloads`` per path and JSON type. The row with a null path counts all JSON objects."""
    # A key containing a dot can collide with a nested path. Only those payloads are grouped by domain,
    # so that the path is counted once per payload.
    has_dotted_key = array_join(map_keys("members"), "").contains(".")
    fields = (
        payloads.filter(documents.is_json_object("payload"))
        .withColumn("members", _variant_to_map(try_parse_json("payload")))
        .select("members", when(has_dotted_key, col("domain")).alias("domain"))
        .withColumn("outer", _explode_with_parent(col("members")))
        .withColumn("inner", _explode_with_parent(_variant_to_map(col("outer.value"))))
        .groupBy(
            when(
                col("outer").isNotNull(), concat_ws(".", "outer.key", "inner.key")
            ).alias("path"),
            documents.json_type(coalesce("inner.value", "outer.value")).alias(
                "json_type"
            ),
            "domain",
        )
        .count()
    )
    payload_count = F.sum(when(col("domain").isNull(), col("count")).otherwise(1))
    return fields.groupBy("path", "json_type").agg(payload_count.alias("payloads"))


def _variant_to_map(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def _explode_with_parent(map_col: Column) -> Column:
    """Explode a map into one row per entry, if any, plus a null row representing the parent."""
    return explode(array_append(coalesce(map_entries(map_col), array()), lit(None)))
