"""Validate company lookup responses and parse them into profiles."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc_nulls_last, explode, struct, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from tenantry.functions import documents
from tenantry.operators.joins import filter_not_null
from tenantry.operators.ranking import first_per_group
from tenantry.sources.schemas import struct_of

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_LONG = LongType()
_DOUBLE = DoubleType()
_VARIANT = VariantType()

# Lookup response fields stored in the company history table, in column order.
PROFILE_SCHEMA = struct_of(
    id=_VARIANT,
    name=_STRING,
    legalName=_STRING,
    domain=_STRING,
    domainAliases=_STRING_ARRAY,
    site=struct_of(
        title=_STRING,
        h1=_STRING,
        metaDescription=_STRING,
        metaAuthor=_STRING,
        phoneNumbers=_STRING_ARRAY,
        emailAddresses=_STRING_ARRAY,
    ),
    category=struct_of(
        sector=_STRING, industryGroup=_STRING, industry=_STRING, subIndustry=_STRING
    ),
    tags=_STRING_ARRAY,
    description=_STRING,
    foundedYear=IntegerType(),
    location=_STRING,
    timeZone=_STRING,
    utcOffset=_DOUBLE,
    geo=struct_of(
        streetNumber=_STRING,
        streetName=_STRING,
        subPremise=_STRING,
        city=_STRING,
        postalCode=_STRING,
        state=_STRING,
        stateCode=_STRING,
        country=_STRING,
        countryCode=_STRING,
        lat=_DOUBLE,
        lng=_DOUBLE,
    ),
    logo=_STRING,
    facebook=struct_of(handle=_STRING),
    linkedin=struct_of(handle=_STRING),
    twitter=struct_of(
        handle=_STRING,
        id=_STRING,
        bio=_STRING,
        followers=_LONG,
        following=_LONG,
        location=_STRING,
        site=_STRING,
        avatar=_STRING,
    ),
    crunchbase=struct_of(handle=_STRING),
    emailProvider=BooleanType(),
    type=_STRING,
    ticker=_STRING,
    phone=_STRING,
    indexedAt=_STRING,
    metrics=struct_of(
        alexaUsRank=_LONG,
        alexaGlobalRank=_LONG,
        employees=_VARIANT,
        employeesRange=_STRING,
        marketCap=_LONG,
        raised=_LONG,
        annualRevenue=_LONG,
    ),
)

# Column names are field paths in snake case, except for the structs below, which add no prefix,
# and the explicitly renamed paths.
_UNPREFIXED_STRUCTS = ("category", "geo", "metrics")
_COLUMN_RENAMES = {
    "id": "company_id",
    "geo.lat": "latitude",
    "geo.lng": "longitude",
    "metrics.employeesRange": "employee_range",
}


def _iter_leaf_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name


def _path_to_column_name(path: str) -> str:
    flat_name = "_".join(
        key for key in path.split(".") if key not in _UNPREFIXED_STRUCTS
    )
    return _COLUMN_RENAMES.get(path) or re.sub(r"(?=[A-Z])", "_", flat_name).lower()


_COLUMN_PATHS = {
    _path_to_column_name(path): path for path in _iter_leaf_paths(PROFILE_SCHEMA)
}


def _prune_schema(schema: StructType, paths: set[str], prefix: str = "") -> StructType:
    pruned_schema = StructType()
    for field in schema:
        path = prefix + field.name
        if path in paths:
            pruned_schema.add(field)
        elif any(required_path.startswith(f"{path}.") for required_path in paths):
            pruned_schema.add(
                field.name, _prune_schema(field.dataType, paths, f"{path}.")
            )
    return pruned_schema


def with_profile(responses: DataFrame, *columns: str) -> DataFrame:
    """Parse each ``payload`` with the schema pruned to the requested profile columns (all by default).

    Adds ``profile``, a flat struct whose values are null unless the payload is a JSON object;
    ``has_text_id``, whether its ID is a JSON string; and ``reason``, why the response failed validation.
    A valid response has a ``metrics`` object with an ``employees`` key, even if its value is null.
    """
    columns = columns or tuple(_COLUMN_PATHS)
    schema = _prune_schema(
        PROFILE_SCHEMA,
        {"id", "metrics.employees", *(_COLUMN_PATHS[name] for name in columns)},
    )
    company_id = col("_parsed.id")
    employees = col("_parsed.metrics.employees")
    cast_columns = {
        "company_id": when(
            ~documents.json_type(company_id).isin("object", "array"),
            company_id.cast("string"),
        ),
        "employees": documents.as_integer(employees),
    }
    rejection_reason = (
        when(col("payload").isNull(), "no_payload")
        .when(col("_parsed").isNull(), "not_an_object")
        .when(col("_parsed.metrics").isNull(), "no_metrics")
        .when(
            employees.isNull() & ~documents.has_key("payload", "metrics", "employees"),
            "no_employees",
        )
    )
    # Use explode so the JSON is parsed once; a plain column would be re-parsed by every filter.
    parsed = responses.withColumn(
        "_parsed", explode(array(documents.parse_json_object("payload", schema)))
    )
    return parsed.select(
        *responses.columns,
        struct(
            *(
                cast_columns.get(name, col(f"_parsed.{_COLUMN_PATHS[name]}")).alias(
                    name
                )
                for name in columns
            )
        ).alias("profile"),
        documents.json_type(company_id).eqNullSafe("string").alias("has_text_id"),
        rejection_reason.alias("reason"),
    )


def parse_valid_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the valid responses, with the ``profile`` column added by :func:`with_profile`."""
    return (
        with_profile(responses, *columns).filter(col("reason").isNull()).drop("reason")
    )


def flatten_company_profiles(parsed: DataFrame) -> DataFrame:
    """Flatten ``profile`` into columns alongside the requested ``lookup_domain``, dropping rows with no company ID."""
    return filter_not_null(
        parsed.select(col("domain").alias("lookup_domain"), "profile.*"), "company_id"
    )


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each company's latest profile by ``indexed_at``, breaking ties by ascending lookup domain.

    The other columns break any remaining ties, so the result does not depend on input order.
    """
    tiebreakers = [
        name
        for name in profiles.columns
        if name not in ("company_id", "indexed_at", "lookup_domain")
    ]
    return first_per_group(
        profiles,
        ["company_id"],
        [desc_nulls_last("indexed_at"), "lookup_domain", *tiebreakers],
    )
