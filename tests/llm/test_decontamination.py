from random import Random

import pytest

from tenantry.llm.decontamination import drop_contaminated, find_benchmark_items
from tenantry.llm.queries import benchmark_contamination
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_text_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)


def test_sample_corpus_matches_brute_force(spark, samples):
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    expected = brute_force.find_contaminated_items(
        texts, read_sample_column(samples, "benchmark", "item_id", "text")
    )
    rows = benchmark_contamination(spark, f"{samples}/sf0.01").collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    actual = {
        (row.doc_id, int(item))
        for row in rows
        if row.contaminated
        for item in row["items"].split(",")
    }
    assert actual == {match[:2] for match in expected} != set()


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(75, 10**6), (40, 2000), (100, 10**6)]
)
def test_finds_all_contained_items_of_any_length(spark, percent, block_shingles):
    rng = Random(percent)
    items = {
        i: generate_text(i, rng.choice([3, 5, 6, 12, 13, 20, 36, 37, 70, 300]))
        for i in range(60)
    }
    items |= {
        60: None,
        61: "?!",
        62: items[0],
        63: "Straße nach Évora, zwölf Meilen weit",
    }
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "STRASSE NACH ÉVORA!! ZWÖLF MEILEN WEIT",
                generate_text(0, 100_000) + " " + items[9],
            ]
        )
    )
    for doc_id in range(100, 400):
        item = items[rng.randrange(60)]
        edited_item = replace_random_words(
            item, doc_id, rng.randint(0, len(item.split()) // 10)
        )
        texts[doc_id] = (
            f"{generate_text(doc_id, rng.randrange(200))} {edited_item} {generate_text(-doc_id, 20)}"
        )
    matches_df = find_benchmark_items(
        make_text_df(spark, texts),
        make_text_df(spark, items, "item_id"),
        percent,
        5,
        block_shingles,
    )
    assert_rows(matches_df, brute_force.find_contaminated_items(texts, items, percent))


def test_matches_items_across_typographic_variants(spark):
    item = 'Who wrote "The first café" - and why didn\'t it sell 100 copies?'
    texts = {
        1: "Who wrote “The first café”—and why didn’t it sell 100 copies…",
        2: item.replace(" ", "\u00a0"),
        3: item.replace("fi", "\ufb01")
        .replace("é", "e\u0301")
        .replace("100", "１００"),
        4: item.replace("copies", "cop\u00adies").replace("why", "w\u200dhy"),
        5: "Who wrote “The last café”—and why did it sell 900 copies?",
    }
    matches_df = find_benchmark_items(
        make_text_df(spark, texts), make_text_df(spark, {7: item}, "item_id")
    )
    assert_rows(
        matches_df.select("doc_id", "containment"),
        [(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)],
    )


@pytest.mark.parametrize("block_shingles", [10**6, 16])
def test_drop_contaminated_filters_each_row_independently(spark, block_shingles):
    first_item = generate_text(1, 20)
    second_item = generate_text(2, 20)
    clean_text = generate_text(3, 20)
    rows = [
        (1, first_item),
        (1, first_item),
        (2, clean_text),
        (2, clean_text),
        (None, second_item),
        (None, clean_text),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "item_id", "containment"
    )
    benchmark_df = with_conflicting_columns(
        make_text_df(spark, [(1, first_item), (None, second_item)], "item_id"),
        "size",
        "before",
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_shingles=block_shingles)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [(2, clean_text), (2, clean_text), (None, clean_text), (3, None)],
    )


def test_handles_empty_input(spark):
    assert (
        find_benchmark_items(
            make_text_df(spark, {1: "text"}), make_text_df(spark, [], "item_id")
        ).collect()
        == []
    )
    assert (
        find_benchmark_items(
            make_text_df(spark, []), make_text_df(spark, {1: "text"}, "item_id")
        ).collect()
        == []
    )
