"""Change detection for company profiles across consecutive lookup responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tenantry.companies.profiles import flatten_company_profiles, parse_valid_responses
from tenantry.operators.joins import filter_not_null
from tenantry.operators.ranking import with_row_number
from tenantry.settings import ENTERPRISE_EMPLOYEES
from tenantry.sources.storage import materialize

_ORDER_COLUMNS = ["company_id", "indexed_at", "lookup_domain"]


def detect_profile_changes(
    payloads: DataFrame, enterprise_threshold: int = ENTERPRISE_EMPLOYEES
) -> DataFrame:
    """List the fields ``filled``, ``cleared`` and ``altered`` in each timestamped profile after a company's first.

    Each profile is matched to its predecessor with a self-join on row number. Unlike a window
    function, this distributes a company with many domains across tasks, avoiding skew.
    """
    profiles = filter_not_null(
        flatten_company_profiles(parse_valid_responses(payloads).filter("has_text_id")),
        "indexed_at",
    )
    compare_columns = sorted(set(profiles.columns) - set(_ORDER_COLUMNS))
    numbered = with_row_number(materialize(profiles), "position", _ORDER_COLUMNS)
    current = numbered.select(
        "company_id", "position", struct(*profiles.columns).alias("now")
    )
    previous = current.select(
        "company_id",
        (col("position") + 1).alias("position"),
        col("now").alias("before"),
    )

    def get_matching_fields(condition: str) -> Column:
        exprs = (
            f"if({condition.format(f'before.`{name}`', f'now.`{name}`')}, '{name}', NULL)"
            for name in compare_columns
        )
        return expr(f"filter(array({', '.join(exprs)}), name -> name IS NOT NULL)")

    crossed_threshold = (col("before.employees") >= enterprise_threshold) != (
        col("now.employees") >= enterprise_threshold
    )
    return current.join(previous, ["company_id", "position"]).select(
        "now.lookup_domain",
        "company_id",
        "now.indexed_at",
        col("before.indexed_at").alias("previous_indexed_at"),
        get_matching_fields("{} IS NULL AND {} IS NOT NULL").alias("filled"),
        get_matching_fields("{} IS NOT NULL AND {} IS NULL").alias("cleared"),
        get_matching_fields("{} != {}").alias("altered"),
        crossed_threshold.eqNullSafe(True).alias(f"crossed_{enterprise_threshold}"),
    )
