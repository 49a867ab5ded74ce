from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tenantry.llm import near_duplicates, queries
from tenantry.llm.minhash import compute_signatures
from tenantry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tenantry.llm.words import Words, shingle_sets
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


def test_sample_corpus_matches_reference_sql(spark, samples):
    source = f"{samples}/sf0.01"
    assert_matches_statement(
        queries.near_duplicates(spark, source), "near_duplicates", source
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_minhash_estimates_jaccard_similarity(size):
    texts = [
        " ".join(f"{pair_id}-{i}" for i in range(length))
        for pair_id in range(50)
        for length in (size, size * 3 // 4)
    ]
    signatures = compute_signatures(*shingle_sets(Words(pa.array(texts)), 1), bins=240)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)


def test_handles_transitive_matches_threshold_ties_and_edge_cases(spark):
    rng = Random(1)
    words = [f"w{i}" for i in range(400)]
    long_text = generate_text(2, 60_000)
    sliding_windows = [
        " ".join(words[start : start + 74]) for start in range(0, 300, 10)
    ]
    threshold_cases = [
        "a b c d e f g h",
        "A B C D E F G",
        "a b c d e f",
        "x y",
        "X\nY",
        "É",
        "é",
    ]
    mutated_texts = [generate_text(3, 120)]
    for seed in range(150):
        mutated_texts.append(
            replace_random_words(rng.choice(mutated_texts), seed, rng.randint(1, 5))
        )
    texts = [
        *sliding_windows,
        *threshold_cases,
        *mutated_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert_rows(
        group_near_duplicates(make_text_df(spark, texts)),
        brute_force.near_duplicate_groups(texts),
    )


@pytest.fixture
def compared(monkeypatch):
    """Record how many distinct candidate pairs are verified against full shingle sets in each batch."""
    pair_counts = []
    original_verify = near_duplicates._confirmed

    def count_and_verify(candidates_df, *args):
        pair_counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return pair_counts


def test_avoids_all_pairs_comparison_of_large_groups_not_linked_by_star_edges(
    spark, compared, monkeypatch
):
    def build_two_star_graphs(memberships_df):
        nodes_df = memberships_df.select("node").distinct()
        edges_df = nodes_df.selectExpr(
            "node", "explode(array(0L, 1L)) AS centre"
        ).filter("node != centre")
        return edges_df.withColumn("bucket", col("centre"))

    # Each centre document is too long to match the other group, although the remaining members match across groups.
    monkeypatch.setattr(near_duplicates, "_stars", build_two_star_graphs)
    prefixes = [f"{generate_text(1, 200)} {generate_text(seed, 25)}" for seed in (2, 3)]
    texts = {
        i: f"{prefixes[i % 2]} own{i} {generate_text(10 + i, 40 if i < 2 else 0)}"
        for i in range(400)
    }
    assert_rows(
        group_near_duplicates(make_text_df(spark, texts)),
        brute_force.near_duplicate_groups(texts),
    )
    assert sum(compared) < 5 * len(texts)


def test_comparison_count_scales_linearly_with_group_size(spark, compared):
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 100)
    texts = [original] * 1000 + [
        replace_random_words(original, seed, 1 + seed % 8) for seed in range(1000)
    ]
    texts += [f"{boilerplate} {generate_text(seed, 30)}" for seed in range(10, 1010)]
    groups_df = group_near_duplicates(make_text_df(spark, dict(enumerate(texts))))
    assert groups_df.filter("doc_id >= 2000 AND kept").count() == 1000
    assert groups_df.filter("component_id = 0").count() >= 1500
    assert sum(compared) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    unrelated_text = generate_text(2, 80)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (7, unrelated_text),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "kept", "position", "node", "sketch"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.filter(col("kept") == "mine").select("doc_id"),
        [(3,), (7,), (8,), (9,), (None,)],
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_text_df(spark, [])).collect() == []


def test_result_survives_loss_of_executor_shuffle_output(spark):
    text = generate_text(1, 80)
    groups_df = group_near_duplicates(
        make_text_df(spark, {1: text, 2: replace_random_words(text, 1, 1)})
    )
    expected = groups_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        spark_env.blockManager().blockManagerId().executorId()
    )
    assert_rows(groups_df, expected)
