from random import Random

import pytest

from tenantry.llm.queries import repeated_passages
from tenantry.llm.substrings import remove_repeated_passages
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    replace_random_words,
    make_text_df,
    generate_text,
    with_conflicting_columns,
)
from tests.plan_checks import get_physical_plan

PASSAGE = " ".join(f"w{i}" for i in range(13))


def assert_matches_brute_force(spark, texts, window=13, **options):
    actual_df = remove_repeated_passages(
        make_text_df(spark, texts), window, **options
    ).drop("removed")
    assert_rows(
        actual_df,
        [
            (doc_id, *row)
            for doc_id, row in brute_force.remove_repeated_substrings(
                texts, window
            ).items()
        ],
    )


def test_sample_corpus_matches_reference_sql(spark, samples):
    source = f"{samples}/sf0.01"
    assert_matches_statement(
        repeated_passages(spark, source), "repeated_passages", source
    )


@pytest.mark.parametrize(("window", "first_length"), [(13, 4), (8, 1), (3, 4)])
def test_handles_repetitive_texts_with_two_word_vocabulary(spark, window, first_length):
    rng = Random(window)
    texts = {
        i - 50: " ".join(rng.choices("ab", k=rng.randrange(60))) for i in range(150)
    }
    assert_matches_brute_force(
        spark, texts, window, first_length=first_length, block_bytes=500
    )


def test_multi_hop_hash_routing_matches_brute_force(spark):
    rng = Random(1)
    texts = {
        i: " ".join(rng.choices("ab", k=rng.randrange(60))) + generate_text(i % 90, 30)
        for i in range(150)
    }
    assert_matches_brute_force(
        spark, texts, first_length=7, block_bytes=2000, fan_out_bits=2
    )


def test_handles_edge_cases_and_long_texts(spark):
    long_text = generate_text(1, 150_000)
    assert_matches_brute_force(
        spark,
        dict(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    long_text,
                    replace_random_words(long_text, 1, 900),
                    "x" * 10**6,
                    "x " * 10**5,
                ]
            )
        ),
    )


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    partial_passage = PASSAGE.rpartition(" ")[0]
    rows = (
        [(1, f"{PASSAGE} {PASSAGE}")] * 2
        + [(2, f"a\n{PASSAGE}\tb {partial_passage}")] * 2
        + [(None, PASSAGE)]
    )
    actual = remove_repeated_passages(
        with_conflicting_columns(
            make_text_df(spark, rows), "block", "bucket", "n_words"
        )
    ).collect()
    expected = [(1, 26, 0, f"{PASSAGE} {PASSAGE}", [])] * 2 + [
        (2, 27, 13, f"a b {partial_passage}", [(1, 14)])
    ] * 2
    assert_rows(actual, [*expected, (None, 13, 13, "", [(0, 13)])])


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_text_df(spark, [])).collect() == []


@pytest.mark.parametrize(("fan_out_bits", "python_steps"), [(14, 7), (2, 13)])
def test_texts_are_shuffled_once_and_no_stage_is_recomputed(
    spark, samples, fan_out_bits, python_steps
):
    docs_df = spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    result_df = remove_repeated_passages(docs_df, fan_out_bits=fan_out_bits)
    result_df.collect()
    plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert (plan.count("FileScan"), plan.count("GroupsInArrow")) == (1, python_steps)
