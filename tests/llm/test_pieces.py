import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import sentencepiece
from sentencepiece import SentencePieceProcessor

from tenantry.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from tenantry.llm.queries import piece_round_trip
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)

# Plain characters mixed with ones that normalisation composes, expands, removes or maps to spaces.
EDGE_CASE_FRAGMENTS = [
    *"ab A1  \t\n▁éÉßİ東😀ﬁ①㍿ｶﾞ\u0301\u00a0\u200b\u3000\x00\x07\ufffd´",
    "e\u0301",
    "<s>",
    "ﬁx①",
    "the",
]


def encode_proto_field(field_number: int, value: int | bytes) -> bytes:
    """Encode one protobuf field. Appending it to a serialised model overrides or extends the existing field."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def encode_normalizer_spec(name: str, dummy_space: bool, squeeze: bool) -> bytes:
    charsmap = (
        Path(sentencepiece.__file__).parent / "package_data" / f"{name}.bin"
    ).read_bytes()
    return encode_proto_field(
        3,
        encode_proto_field(2, charsmap)
        + encode_proto_field(3, dummy_space)
        + encode_proto_field(4, squeeze),
    )


VARIANTS = {
    "as published": b"",
    "compatibility forms": encode_normalizer_spec(
        "nmt_nfkc", dummy_space=True, squeeze=True
    ),
    "case folding": encode_normalizer_spec("nfkc_cf", dummy_space=False, squeeze=False),
    "space as suffix": encode_normalizer_spec(
        "nmt_nfkc", dummy_space=True, squeeze=True
    )
    + encode_proto_field(2, encode_proto_field(24, True)),
    "protected symbol": encode_normalizer_spec("nfkc", True, False)
    + encode_proto_field(
        1, encode_proto_field(1, "ﬁx①".encode()) + encode_proto_field(3, 4)
    ),
}


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def test_sample_corpus_matches_sentencepiece(spark, samples, model):
    processor = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text in read_sample_column(
        samples, "documents", "doc_id", "text"
    ).items():
        ids = processor.encode(text, add_eos=True)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_rows(piece_round_trip(spark, f"{samples}/sf0.01"), expected)


@pytest.mark.parametrize("variant", VARIANTS)
def test_ids_offsets_and_decoded_text_match_sentencepiece(
    spark, tmp_path, model, variant
):
    rng, path = Random(1), tmp_path / "variant.model"
    path.write_bytes(model + VARIANTS[variant])
    processor = SentencePieceProcessor(model_file=str(path))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i % 14)) for i in range(2000)),
    ]
    encoded_df = PieceTokenizer(spark, str(path)).encode(
        make_text_df(spark, dict(enumerate(texts))), end=False, round_trip=True
    )
    for row in encoded_df.toArrow().to_pylist():
        text = texts[row["doc_id"]] or ""
        expected = processor.encode(text.encode(), return_type="offset_mapping")
        assert row["ids"] == expected["ids"], text
        assert (
            list(zip(row["starts"], row["ends"], strict=True)) == expected["offsets"]
        ), text
        assert row["decoded"] == processor.decode(row["ids"]), text


def test_bos_and_eos_have_empty_spans_and_all_rows_are_preserved(spark):
    docs_df = with_conflicting_columns(
        make_text_df(spark, [(1, "the end"), (1, "the end"), (None, None)]),
        "ids",
        "encoded",
    )
    rows = PieceTokenizer(spark).encode(docs_df, begin=True).collect()
    actual = [
        (row.doc_id, row.ids[0], row.ids[-1], row.starts, row.ends) for row in rows
    ]
    assert_rows(
        actual,
        [*[(1, 1, 2, [0, 0, 3, 7], [0, 3, 7, 7])] * 2, (None, 1, 2, [0, 0], [0, 0])],
    )


def test_decode_round_trips_text_and_returns_null_for_invalid_ids(spark):
    tokenizer = PieceTokenizer(spark)
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    decoded_df = tokenizer.encode(make_text_df(spark, texts)).select(
        "doc_id", tokenizer.decode("ids")
    )
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in texts.items()])
    invalid_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(5, NULL), array(-1), array(32000), array())) AS ids"
    )
    assert_rows(invalid_ids_df.select(tokenizer.decode("ids")), [(None,)] * 4 + [("",)])


def test_handles_empty_input(spark):
    assert PieceTokenizer(spark).encode(make_text_df(spark, [])).collect() == []
