"""Synthetic annotated examples for training the PII model when no annotated corpus is available.

All values are randomly generated from masks and are not taken from real personal data.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from tenantry.llm.expressions import let, with_computed

# Alphabet for each mask placeholder. Blanks are removed after sampling to produce variable-length values.
_BLANK = "·"
_ALPHABETS = {
    "#": digits,
    "!": "23456789",
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "~": digits + "abcdef",
    "*": ascii_letters + digits,
    "%": "äöüéèçñóß" + ascii_lowercase + _BLANK * 30,
    "&": ascii_lowercase + _BLANK * 26,
    "$": digits + _BLANK * 10,
    "<": digits + "abcdef" + _BLANK * 16,
    ">": ascii_uppercase + digits,
}

_NO_CONTEXT = [""]
_REFERENCE_NUMBER_CONTEXTS = [
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "part ",
    "SKU ",
    "Rechnung ",
    "pedido ",
]
_CARD_MASKS = [
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
    "3" + "#" * 14,
]
_PHONE_MASKS = [
    "(###) ###-####",
    "!##-###-####",
    "!##.###.####",
    "+# (###) ###-####",
    "0# ## ## ## ##",
    "0### #######",
]
_AMBIGUOUS_PHONE_MASKS = ["!#########", "!##-####", "!## ### ###", "!### ####"]
_KEY_MASKS = [
    symbol * length + "<" * extra
    for symbol in "~*>"
    for length, extra in ((16, 0), (16, 8), (32, 16), (64, 0))
]
_PREFIXED_KEY_MASKS = [
    prefix + key
    for prefix in ("AKIA", "ghp_", "sk_test_")
    for key in [*_KEY_MASKS, "^" * 16]
]
_ASSIGNMENT_CONTEXTS = [
    'token = "',
    "API_KEY=",
    "secret: ",
    "password=",
    "PASSWORD: '",
    '"key": "',
]

# Each template lists the PII kind (None for hard negatives), the possible preceding contexts and the value masks.
TEMPLATES = [
    (
        "email",
        ["", "", "mail: ", "write to "],
        ["%%%%%%%%.#$@?&&&&&$.example", "^%%%%%%%%%%%%$$@?%%%%%%%.example.org"],
    ),
    (
        "email",
        ["", "contact "],
        [
            "?&&&&$ [at] ?&&&& [dot] test",
            "?&&.?&&(at)?&&&.test",
            "?&&&& at ?&&&& dot example",
        ],
    ),
    (
        None,
        ["", "ssh ", "install "],
        ["??&&&&&@??&&&&&&$", "??&&&@#$", "??&&&@#$.#.#$"],
    ),
    (
        "ip",
        ["", "client ", "from host "],
        ["1##.##.1##.#", "2001:db8::~~~~:~~#", "fd##:~~~~:~~~:~~~~:~~:~~~~:~:~~~~"],
    ),
    ("ip", ["", "MAC "], ["~#:~~:~~:~~:~~:~~"]),
    (
        None,
        ["", "at ", "version ", "build "],
        ["##:##:##", "#:##:##", "#.#.!###.##", "##.#.!####.###", "#:#:#"],
    ),
    ("card", _NO_CONTEXT, _CARD_MASKS),
    (
        "card",
        ["card ", "Visa: ", "credit card number ", "Kreditkarte ", "tarjeta "],
        [*_CARD_MASKS, "4" + "#" * 12],
    ),
    (
        None,
        _REFERENCE_NUMBER_CONTEXTS,
        [
            *_CARD_MASKS,
            *_AMBIGUOUS_PHONE_MASKS,
            "!##-###-####",
            "###-##-####",
            "^^##" + "#" * 16,
        ],
    ),
    (
        None,
        ["", "ISBN ", "timestamp "],
        ["978-#-##-######-#", "978" + "#" * 10, "1" + "#" * 12, "1" + "#" * 18],
    ),
    (
        None,
        _NO_CONTEXT,
        [
            "#." + "#" * 16,
            "##." + "#" * 9,
            "#" * 24,
            "## " * 7 + "##",
            "# " * 14 + "#",
            "19## 19## 20##",
        ],
    ),
    ("phone", _NO_CONTEXT, _PHONE_MASKS),
    (
        "phone",
        ["call ", "Tel. ", "phone: ", "fax ", "Telefon ", "téléphone : "],
        [*_PHONE_MASKS, *_AMBIGUOUS_PHONE_MASKS],
    ),
    (
        None,
        ["", "", "total ", "population "],
        ["!######", "!########", "1#########", "!## ### ###", "!#.###.###"],
    ),
    (
        None,
        ["", "on ", "since "],
        ["20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##", "20##-1#-0# 1#:##"],
    ),
    ("national_id", ["", "SSN "], ["###-##-####"]),
    (
        "national_id",
        ["SSN: ", "social security number ", "tax id "],
        ["#########", "### ## ####"],
    ),
    (
        "iban",
        ["", "IBAN ", "Konto: "],
        ["DE" + "#" * 20, "FR##" + " ####" * 5 + " ###", "GB## ^^^^ #### #### #### ##"],
    ),
    ("secret", [*_ASSIGNMENT_CONTEXTS, "password ", "Bearer "], _KEY_MASKS),
    ("secret", _ASSIGNMENT_CONTEXTS, ["^????&&&##$$+", "#*******", "?????&&#???&&&"]),
    ("secret", ["", "", "key ", "id="], _PREFIXED_KEY_MASKS),
    (
        None,
        ["", "commit ", "sha256: ", 'checksum = "', "example.org/", "id=", "??????: "],
        _KEY_MASKS,
    ),
    (
        None,
        ["name = ", "id=", "??????: ", "https:"],
        ["^????&&&####", "#*******", "//example.org/#$$", "20##-0#-1#"],
    ),
    (
        None,
        ["", "see ", "name = "],
        ["?????-???-??????-20##", "????_??????_v#_????", "^?????^??????^????#"],
    ),
    (
        None,
        ["", "id: "],
        ["~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~", "?" * 16 + "#", "^" * 18 + "##"],
    ),
]
_SUFFIXES = ["", ".", '"', " ??? ?????", ", ????", ". ^???", "!", "\n^????", ") ??"]


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 300
) -> DataFrame:
    """Generate rows of ``text`` with ground-truth ``spans``. The output is deterministic across sessions."""
    templates = [
        struct(
            lit(kind).cast("string").alias("kind"),
            lit(contexts).alias("leads"),
            lit(masks).alias("masks"),
        )
        for kind, contexts, masks in TEMPLATES
    ]
    template_rows = spark.range(per_template).select("id", inline(array(*templates)))
    parts = with_computed(
        template_rows.withColumn("seed", xxhash64("id", "leads", "masks")),
        before=_fill_mask(
            concat(
                _pick(lit(["", "^??? ?????? ???? ", "?????.\n"]), 1),
                _pick(col("leads"), 2),
            ),
            3,
        ),
        value=_fill_mask(_pick(col("masks"), 4), 5),
        after=_fill_mask(_pick(lit(_SUFFIXES), 6), 7),
    )
    start = F.length("before")
    span = struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(array(span), lambda x: x["kind"].isNotNull())
    return parts.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _pick(choices: Column, salt: int) -> Column:
    return choices[pmod(xxhash64("seed", lit(salt)), size(choices)).cast("int")]


def _fill_mask(mask: Column, salt: int) -> Column:
    alphabets = create_map(
        *(lit(text) for entry in _ALPHABETS.items() for text in entry)
    )

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        def sample_character(alphabet: Column) -> Column:
            position = pmod(
                xxhash64("seed", lit(salt), index), F.length(alphabet)
            ).cast("int")
            return substring(alphabet, position + 1, 1)

        return let(
            coalesce(try_element_at(alphabets, symbol), symbol), sample_character
        )

    symbols = array_remove(split(mask, ""), "")
    return array_join(array_remove(transform(symbols, fill_placeholder), _BLANK), "")
