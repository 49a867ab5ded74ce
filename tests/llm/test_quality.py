from random import Random

import numpy as np

from tenantry.llm.decision_lists import Condition, learn_rules
from tenantry.llm.quality import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from tenantry.llm.queries import document_quality
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.plan_checks import get_physical_plan

UPPERCASE_RULE = (Condition("upper_case_share", True, 0.5),)
DIGIT_RULE = (
    Condition("digit_share", True, 0.2),
    Condition("mean_word_length", False, 20.0),
)


def test_sample_corpus_matches_brute_force_without_shuffles_or_python_udfs(
    spark, samples
):
    quality_df = document_quality(spark, f"{samples}/sf0.01")
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force.base_statistics(text)) for doc_id, text in texts.items()
    ]
    assert_rows(quality_df.drop("kept", "reason"), expected)
    assert not any(
        node in get_physical_plan(quality_df)
        for node in ("Exchange", "Python", "Arrow")
    )


def test_learned_rules_generalise_to_held_out_labels(spark, samples):
    docs_df, labels_df = (
        spark.read.parquet(f"{samples}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    rows = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert 0 < len(rules) <= 4
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.97 * len(rows)


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 6000)), strict=True))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.3) | (features["c"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    rounded_rules = {
        frozenset((name, above, round(threshold, 1)) for name, above, threshold in rule)
        for rule in rules
    }
    assert rounded_rules == {
        frozenset({("a", True, 0.6), ("b", False, 0.3)}),
        frozenset({("c", True, 0.9)}),
    }
    assert learn_rules(features, rng.random(6000) < 0.1) == []


def test_statistics_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "a " * 100_000,
        "#" * 10**6,
        "a b c a b c",
        "a\n a\na\n\n \n\n \na\r",
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 50)} {generate_text(3, 25)} {generate_text(3, 25)}",
    ]
    texts += ["".join(rng.choices("ab<  \n", k=length)) for length in range(200)]
    quality_df = evaluate_quality(make_text_df(spark, dict(enumerate(texts))), []).drop(
        "reason"
    )
    expected = [
        (doc_id, *(stats := brute_force.base_statistics(text)), not stats[-1])
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(quality_df, expected)


def test_reports_first_matching_rule_as_reason_and_preserves_columns(spark):
    clean_text = generate_text(1, 80)
    digit_heavy_text = clean_text.replace(" ", " 1234 ")
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, digit_heavy_text.upper()),
        (3, digit_heavy_text),
        (4, None),
        (5, "ha " * 60),
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "words", "n_words", "reason", "digit_share"
    )
    rules = [UPPERCASE_RULE, DIGIT_RULE]
    assert_rows(
        evaluate_quality(docs_df, rules).filter("NOT kept").select("doc_id", "reason"),
        [
            (2, "upper_case_share > 0.5"),
            (3, "digit_share > 0.2 and mean_word_length <= 20"),
            (4, "too few words"),
            (5, "mostly repeated"),
        ],
    )
    assert_rows(drop_low_quality_documents(docs_df, rules), docs_df.limit(3).collect())


def test_empty_input_and_invalid_labels_yield_no_rules(spark):
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 0), (2, None), (None, 1), (9, 1)], "doc_id long, quality int"
    )
    docs_df = make_text_df(spark, {1: generate_text(1, 80), 2: generate_text(2, 80)})
    assert (
        learn_quality_rules(docs_df, labels_df)
        == learn_quality_rules(docs_df, labels_df.limit(0))
        == []
    )
    assert learn_quality_rules(make_text_df(spark, []), labels_df) == []
    assert evaluate_quality(make_text_df(spark, []), [UPPERCASE_RULE]).collect() == []
