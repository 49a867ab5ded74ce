"""Strict JSON parsing.

Spark's JSON functions are lenient: they ignore trailing content, partially parse malformed
documents and coerce objects to strings. Validating lookup responses requires
strict parsing instead.
"""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    map_from_arrays,
    md5,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark type name prefixes to JSON types; all other types are numbers.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}


def is_json_object(text: Column | str) -> Column:
    """Check whether ``text`` is a single well-formed JSON object with no trailing content.

    The text is wrapped in an array and followed by a sentinel, which parses as the second element
    only if the text is well-formed. The sentinel is the text's own digest, so the text cannot contain it.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',{"digest":"'), digest, lit('"}]'))

    def ends_with_sentinel(items: Column) -> Column:
        return (
            (array_size(items) == 2)
            & get(items, 0).isNotNull()
            & (get(items, 1)["digest"] == digest)
        )

    parsed = from_json(wrapped, "array<struct<digest: string>>", _STRICT_JSON_OPTIONS)
    return _evaluate_once(parsed, ends_with_sentinel).eqNullSafe(True)


def has_key(text: Column | str, parent_key: str, key: str) -> Column:
    """Check whether the object under the top-level ``parent_key`` contains ``key``, regardless of its value."""
    entries = from_json(
        text, f"`{parent_key}` map<string, string>", _STRICT_JSON_OPTIONS
    )[parent_key]
    return map_contains_key(entries, key).eqNullSafe(True)


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse the fields in ``schema`` from a JSON object, returning null if ``text`` is not a valid object.

    A type mismatch nulls only the affected field, as does a string array with an element that
    is neither a string nor null. Variant fields accept any value.
    """

    def enforce_schema(raw: Column) -> Column:
        def validate_string_arrays(struct_col: Column) -> Column:
            for path, items in _iter_string_arrays(raw, schema):
                is_valid = forall(
                    items,
                    lambda item: item.isNull()
                    | schema_of_variant(item).isin("STRING", "VOID"),
                )
                struct_col = struct_col.withField(
                    path, when(is_valid, items.cast("array<string>"))
                )
            return struct_col

        # Only JSON strings can be cast to binary, so casting through binary nulls non-string values.
        return _evaluate_once(
            raw.try_cast(_replace_string_type(schema, BinaryType())).cast(schema),
            validate_string_arrays,
        )

    parsed = from_json(
        text, _replace_string_type(schema, VariantType()), _STRICT_JSON_OPTIONS
    )
    return when(is_json_object(text), _evaluate_once(parsed, enforce_schema))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _iter_string_arrays(
    value: Column, schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, Column]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_arrays(
                value[field.name], field.dataType, f"{prefix}{field.name}."
            )
        elif field.dataType == ArrayType(StringType()):
            yield prefix + field.name, value[field.name]


def _replace_string_type(data_type: DataType, replacement: DataType) -> DataType:
    match data_type:
        case StringType():
            return replacement
        case ArrayType():
            return ArrayType(_replace_string_type(data_type.elementType, replacement))
        case StructType():
            return StructType(
                [
                    StructField(
                        field.name, _replace_string_type(field.dataType, replacement)
                    )
                    for field in data_type
                ]
            )
    return data_type


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    type_name = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    return when(value.isNotNull(), coalesce(type_name, lit("number")))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer. Values such as ``"5"``, ``5.5`` and ``true`` yield null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def pretty_print_json(text: Column | str) -> Column:
    """Pretty-print JSON with keys sorted recursively, leaving invalid JSON unchanged.

    Spark cannot indent JSON with an unknown schema, so this runs in Python as an Arrow UDF.
    """

    class RawNumber(str):
        """Preserves a number's original text, which conversion to float would lose."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def render(value: object, indent: str) -> str:
        child_indent = indent + "    "
        if isinstance(value, dict) and value:
            entries = (
                f"{child_indent}{json.dumps(key)}: {render(value[key], child_indent)}"
                for key in sorted(value)
            )
            return "{" + ",".join(entries) + indent + "}"
        if isinstance(value, list) and value:
            return (
                "["
                + ",".join(child_indent + render(item, child_indent) for item in value)
                + indent
                + "]"
            )
        return str(value) if isinstance(value, RawNumber) else json.dumps(value)

    def format_json(raw: str) -> str:
        try:
            return render(
                json.loads(
                    raw,
                    parse_int=RawNumber,
                    parse_float=RawNumber,
                    parse_constant=reject_constant,
                ),
                "\n",
            )
        except (ValueError, RecursionError):
            return raw

    @arrow_udf("string")
    def format_json_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(
            map(format_json, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    return format_json_batch(text)
