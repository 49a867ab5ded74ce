import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantry.llm import language
from tenantry.llm.automata import CHUNK_BYTES, ChunkedTexts, build_suffix_automaton
from tenantry.llm.language import identify_languages, train_language_identifier
from tenantry.llm.queries import document_languages
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_text_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ren tu".split(),
    "bb": "ak ol im ner ut".split(),
    "ru": "да не по ло ми".split(),
}


def count_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = next(
            length for length in range(len(text), -1, -1) if text[:length] in reference
        )
        n_phrases, text = n_phrases + 1, text[max(match_length, 1) :]
    return n_phrases


@given(st.text("abc", max_size=40), st.lists(st.text("abcd", max_size=30), max_size=4))
@settings(deadline=None, database=None)
def test_suffix_automaton_agrees_with_greedy_longest_match(reference, texts):
    reference, texts = reference.encode(), [
        text.encode() for text in [*texts, "".join(texts) * 20]
    ]
    chunks_per_text = [
        [
            text[start : start + CHUNK_BYTES]
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        for text in texts
    ]
    expected = [
        sum(count_phrases(chunk, reference) for chunk in chunks)
        for chunks in chunks_per_text
    ]
    assert (
        ChunkedTexts(texts).count_phrases(build_suffix_automaton(reference)).tolist()
        == expected
    )


def test_accuracy_on_held_out_sample_documents(spark, samples):
    labels = read_sample_column(samples, "documents", "doc_id", "lang")
    rows = document_languages(spark, f"{samples}/sf0.01").collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    rows += [
        (None, "unlabelled"),
        ("digits", "123"),
        ("null", None),
        ("tiny", "q"),
        ("twin", "q"),
        ("twin", "q"),
    ]
    return train_language_identifier(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string"), "rank", "position"
        )
    )


def test_handles_edge_cases_long_texts_ties_and_duplicates(spark, model):
    mostly_bb = generate_text(1, 2000, SYLLABLES["aa"]) + generate_text(
        1, 100_000, SYLLABLES["bb"]
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, mostly_bb),
        (5, "q"),
        (None, generate_text(99, 8, SYLLABLES["aa"])),
    ]
    texts += [(6, generate_text(99, 8, SYLLABLES["ru"]).upper())] * 2
    rows = identify_languages(
        with_conflicting_columns(make_text_df(spark, texts), "lang", "best", "score"),
        model,
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "bb"),
        (5, "tiny"),
        (None, "aa"),
        (6, "ru"),
        (6, "ru"),
    ]
    assert_rows([row[:2] for row in rows], expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)


def test_handles_empty_input(spark, model):
    assert identify_languages(make_text_df(spark, []), model).collect() == []
    empty_model = train_language_identifier(
        spark.createDataFrame([], "lang string, text string")
    )
    assert_rows(
        identify_languages(make_text_df(spark, {1: "text"}), empty_model),
        [(1, "und", 0.0, None)],
    )


def test_rejects_model_too_large_to_broadcast(spark, model, monkeypatch):
    monkeypatch.setattr(language, "LARGEST_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="fewer rows"):
        identify_languages(make_text_df(spark, []), model)
