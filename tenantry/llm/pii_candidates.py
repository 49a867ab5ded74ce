"""Candidate PII span generation, with format and context features.

The patterns use possessive quantifiers and lookbehinds that anchor them to the start of a run. They match the
same text as the plain forms, but run in linear time and avoid stack overflows on very long alphanumeric runs.
"""

from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    flatten,
    forall,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tenantry.llm.expressions import count_matches, let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

# English, German, French and Spanish keywords that indicate a value's PII kind when they appear shortly before it.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|ipv[46]|host|client|server|address|adresse|dirección|mac",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|tél|teléfono|móvil",
    "national_id": "ssn|social security|taxpayer|tax id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer|passwort|mot de passe|contraseña",
}
# Keywords that indicate a non-personal value, such as an order or serial number.
NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|ean|sku|part|item|version|build|release|section|commit|sha|sha256|md5"
    "|checksum|hash|timestamp|total|price|population|bestellung|rechnung|commande|facture|pedido|factura"
)
# Access key prefixes of widely used services.
_KEY_PREFIX_PATTERN = (
    "AKIA|ASIA|AIza|gh[pousr]_|[sr]k_(?:live|test)_|sk-|xox[abprs]-|eyJ"
)

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 32, 8


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(digits).between(13, 19) & (checksum % 10 == 0)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


class CandidateGenerator(NamedTuple):
    """A regex rule whose leftmost, non-overlapping matches with at least ``least_digits`` digits are candidates."""

    kind: str
    pattern: str
    least_digits: int = 0
    # Cheap prefilter regex that must match every text containing a candidate.
    needs: str = "[0-9]"
    # Predicate for matches that are PII based on format alone, regardless of the model score.
    is_certain: Callable[[Column], Column] | None = None


_LOCAL = "[A-Za-z0-9._%+-]"
_ANY_LOCAL = r"[\p{Ll}\p{Lu}0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r" ?[\[({]at[\])}] ?"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        needs="@",
        is_certain=lambda span: lit(True),
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_ANY_LOCAL}){_ANY_LOCAL}++@[\p{{LC}}0-9-]++(?:\.[\p{{LC}}0-9-]++)*+",
        needs="@",
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<!{_LOCAL}){_LOCAL}++(?:{_AT}{_LABEL}(?:\.|{_DOT})| at {_LABEL}{_DOT}){_LABEL}(?:{_DOT}{_LABEL})*+",
        needs=r"[\[({][Aa][Tt][\])}]|[Dd][Oo][Tt][\])} ]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_certain=lambda span: _has_valid_octets(span["value"]),
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?!\w)", 1
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        13,
        is_certain=lambda span: _passes_luhn(span["digits"]),
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
        13,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        7,
        is_certain=lambda span: length(span["digits"]).between(9, 15),
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,12}+)(?:[ ./-][0-9]{2,8}+){0,4}+(?![0-9])",
        7,
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        10,
    ),
    CandidateGenerator("secret", r"(?<![\w-])[\w-]{16,}+", 1),
    CandidateGenerator(
        "secret",
        rf"(?<![\w-])(?:{_KEY_PREFIX_PATTERN})[\w-]{{16,}}+(?:\.[\w-]{{16,}}+)*+",
        needs="[0-9_-]|A[KS]IA",
    ),
    CandidateGenerator(
        "secret", r"""(?<=[:=] ?["']?)[^\s"',;=]{7,}[^\s"',;=.)]""", 1, needs="[:=]"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. Spans may overlap.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, ``byte_start``, ``byte_end``,
    a ``certain`` flag and a ``features`` array.
    """
    matches = []
    for prefilter, group in groupby(
        enumerate(CANDIDATE_GENERATORS), key=lambda entry: entry[1].needs
    ):
        group_matches = array(
            *(
                _matches(text, generator_id, generator)
                for generator_id, generator in group
            )
        )
        matches.append(when(text.rlike(prefilter), group_matches).otherwise(array()))
    spans = flatten(
        transform(
            F.filter(concat(*matches), lambda found: found.isNotNull()), _locate_matches
        )
    )
    return transform(
        F.filter(spans, lambda span: length(span["digits"]) >= span["least_digits"]),
        _featurize_span,
    )


def _matches(text: Column, generator_id: int, generator: CandidateGenerator) -> Column:
    """Return a generator's matches and the unmatched gaps around them, or null if there are no matches."""

    def with_gaps(values: Column) -> Column:
        match_struct = struct(
            lit(generator_id).alias("generator"),
            lit(generator.kind).alias("kind"),
            lit(generator.least_digits).alias("least_digits"),
            values.alias("values"),
            split(text, generator.pattern).alias("gaps"),
        )
        return when(size(values) > 0, match_struct)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)


def _locate_matches(found: Column) -> Column:
    """Compute match offsets from cumulative match and gap lengths, since Spark does not return them."""
    values, gaps = found["values"], found["gaps"]

    def measure_segment(value: Column, index: Column) -> Column:
        segment = concat(gaps[index], value)
        return struct(
            length(segment).alias("characters"), octet_length(segment).alias("bytes")
        )

    def add_lengths(left: Column, right: Column) -> Column:
        return struct(
            *(
                (left[unit] + right[unit]).alias(unit)
                for unit in ("characters", "bytes")
            )
        )

    def build_span(end: Column, index: Column) -> Column:
        return struct(
            *(
                found[name].alias(name)
                for name in ("generator", "kind", "least_digits")
            ),
            (end["characters"] - length(values[index])).alias("start"),
            end["characters"].alias("end"),
            (end["bytes"] - octet_length(values[index])).alias("byte_start"),
            end["bytes"].alias("byte_end"),
            values[index].alias("value"),
            regexp_replace(values[index], "[^0-9]+", "").alias("digits"),
            substring(
                concat(lit(" "), gaps[index]), -_CHARACTERS_BEFORE, _CHARACTERS_BEFORE
            ).alias("before"),
            substring(gaps[index + 1], 1, _CHARACTERS_AFTER).alias("after"),
        )

    return transform(
        prefix_scan(transform(values, measure_segment), add_lengths), build_span
    )


def _featurize_span(span: Column) -> Column:
    is_certain = lit(False)
    for generator_id, generator in enumerate(CANDIDATE_GENERATORS):
        if generator.is_certain:
            is_certain |= (span["generator"] == generator_id) & generator.is_certain(
                span
            )
    return struct(
        *(
            span[name].alias(name)
            for name in ("kind", "start", "end", "byte_start", "byte_end")
        ),
        is_certain.alias("certain"),
        array(
            *(feature.cast("double") for feature in _extract_features(span).values())
        ).alias("features"),
    )


def _extract_features(span: Column) -> dict[str, Column]:
    kind, value, digits, before, after = (
        span[name] for name in ("kind", "value", "digits", "before", "after")
    )

    def follows_keyword(keywords: str) -> Column:
        # The context window may start mid-word, so a truncated word must not match as a keyword.
        return before.rlike(rf"(?iu)\P{{L}}(?:{keywords})(?!\p{{L}})")

    return {
        **{f"is_{name}": kind == name for name in KINDS},
        "length": length(value),
        "digits": length(digits),
        "letters": count_matches(value, r"\p{L}"),
        "has_capitals": value.rlike("[A-Z]"),
        "spaces": count_matches(value, " "),
        "dashes": count_matches(value, "[_-]"),
        "dots": count_matches(value, r"\."),
        "colons": count_matches(value, ":"),
        "digit_groups": count_matches(value, "[0-9]+"),
        "first_group": length(regexp_extract(value, "[0-9]+", 0)),
        "last_group": length(regexp_extract(reverse(value), "[0-9]+", 0)),
        "first_digit": F.ascii(digits),
        "passes_luhn": _passes_luhn(digits),
        "has_plus_or_bracket": value.rlike(r"[+(\[]"),
        "ends_in_domain": value.rlike(r"(?i)(?:\.|dot[\])}]? ?)\p{L}{2,24}$"),
        "is_hexadecimal": value.rlike(r"^\p{XDigit}++$"),
        "has_year": value.rlike(r"^(?:19|20)[0-9]{2}[ ./-]|[./-](?:19|20)[0-9]{2}$"),
        "has_key_prefix": value.rlike(f"^(?:{_KEY_PREFIX_PATTERN})"),
        "follows_own_cue": coalesce(
            *(
                when(kind == name, follows_keyword(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        "follows_harmless_cue": follows_keyword(NON_PII_KEYWORDS),
        "is_assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "continues_a_word": before.rlike(r"(?:[\p{LC}\w/]|[0-9][.,-])\z"),
        "is_continued": after.rlike(r"^(?:[\p{LC}\w/]|[.,-]\w)"),
    }
