"""Normalization and hashing of IDs, domains and company names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    conv,
    isnull,
    least,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    xxhash64,
)

from tenantry.functions.measures import safe_divide

# Legal entity suffixes in company names.
LEGAL_FORMS = ("inc", "llc", "ltd", "gmbh", "sa", "kk")

_HASH_DIGITS = 15


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_id(text: Column | str) -> Column:
    """Trim and lowercase a manually entered ID."""
    return blank_to_null(ascii_lower(trim(text)))


def normalize_domain(text: Column | str) -> Column:
    """Extract the domain from a manually entered URL, stripping the scheme, leading ``www.`` and path."""
    return blank_to_null(
        regexp_extract(normalize_id(text), r"^(?:https?://)?(?:www\.)?([^/]*)", 1)
    )


def is_uuid(text: Column) -> Column:
    """Check whether ``text`` is a lowercase UUID; false for null."""
    return text.isNotNull() & text.rlike(
        r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
    )


def is_domain(text: Column) -> Column:
    """Check whether ``text`` consists of two or more dot-separated lowercase labels; false for null."""
    return text.isNotNull() & text.rlike(r"^[a-z0-9-]++(?:\.[a-z0-9-]++)++\z")


def normalize_company_name(name: Column | str) -> Column:
    """Normalize a company name for matching: lowercase it and remove dots, commas, spaces and the legal suffix."""
    cleaned_name = translate(name, ascii_uppercase + ".,", ascii_lowercase)
    return replace(
        regexp_replace(cleaned_name, rf"(^| )({'|'.join(LEGAL_FORMS)}) *\z", ""),
        lit(" "),
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams in ``text``."""
    return array_distinct(regexp_extract_all(text, lit("(?=(...))"), 1))


def overlap_coefficient(left: str, right: str) -> Column:
    """Return the intersection size divided by the smaller set's size, or null if either set is empty or null."""
    intersection_size = array_size(array_intersect(left, right))
    return safe_divide(intersection_size, least(array_size(left), array_size(right)))


def hash_keys(column: Column | str) -> tuple[Column, Column]:
    """Return two 60-bit integers from the first and last 15 hex digits of the MD5 digest of an ID cast to string."""
    text = (col(column) if isinstance(column, str) else column).cast("string")
    digest = md5(text)
    num_digits = lit(_HASH_DIGITS)
    return (
        conv(F.left(digest, num_digits), 16, 10).cast("bigint"),
        conv(F.right(digest, num_digits), 16, 10).cast("bigint"),
    )


def fingerprint(*columns: str) -> tuple[Column, Column]:
    """Return a 128-bit row hash as two 64-bit halves. Collision odds across a trillion rows are 1 in 10**14."""
    # xxhash64 skips nulls, so add null flags to capture their positions.
    hash_inputs = [*columns, *(isnull(name) for name in columns)]
    return xxhash64(*hash_inputs), xxhash64(lit(1), *reversed(hash_inputs))
