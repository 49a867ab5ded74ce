import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise, product

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tenantry.operators import copies, graphs, joins, ranking, timelines
from tenantry.operators.similarity import join_within_one_edit
from tests import brute_force
from tests.comparing import assert_rows


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


@pytest.mark.parametrize("filter_words", [1, 16, 2**18])
def test_duplicate_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(copies, "_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    rows = [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(1500)]
    # Spark's hash functions skip nulls, so the first two rows added here cause a hash collision.
    rows += [("a", None), (None, "a"), *[(None, None)] * 1000]
    counts_df = copies.deduplicate_with_counts(
        table(spark, left=(row[0] for row in rows), right=(row[1] for row in rows))
    )
    assert_rows(counts_df, [(*row, count) for row, count in Counter(rows).items()])


def test_filter_not_in_returns_no_rows_when_excluded_keys_contain_null(spark):
    df = table(spark, key=[1, 2, None])
    assert_rows(joins.filter_not_in(df, "key", table(spark, key=[1, 1])), [(2,)])
    assert_rows(joins.filter_not_in(df, "key", table(spark, key=[1, None])), [])


def test_flag_matches_is_null_safe_and_ignores_duplicate_matches(spark):
    left_df = table(spark, ours=["a", "a", "", None])
    right_df = table(spark, theirs=["a", "a", None, None])
    flagged = joins.flag_matches(left_df, right_df, {"ours": "theirs"}, "found")
    assert_rows(flagged, [("a", True), ("a", True), ("", False), (None, True)])


def test_salted_lookup_has_left_join_semantics(spark):
    keys = ["hot"] * 300 + ["cold", "unknown", None]
    df = table(spark, key=keys, id=range(len(keys)))
    lookup_df = table(spark, key=["hot", "cold", "spare"], n=[1, 2, 3])
    joined = joins.salted_lookup(
        df,
        lookup_df,
        "key",
        "id",
        lambda matched_df: matched_df.withColumn("n", col("n") * 10),
    )
    assert_rows(
        joined,
        [
            (key, row_id, {"hot": 10, "cold": 20}.get(key))
            for row_id, key in enumerate(keys)
        ],
    )


def test_with_row_number_leaves_no_gaps_across_uneven_partitions(spark):
    df = spark.range(1000, numPartitions=10).where("id BETWEEN 150 AND 320 OR id > 905")
    numbered = ranking.with_row_number(df, "number")
    assert sorted(row.number for row in numbered.collect()) == list(range(1, 266))
    assert_rows(numbered.where("id = 999"), [(999, 265)])


def test_same_day_next_month_uses_calendar_months(spark):
    rng = random.Random(1)
    days = [date(2019, 12, 1) + timedelta(n) for n in range(500) if rng.random() < 0.8]
    df = table(spark, key=[1] * len(days), month=days)
    next_month = {
        day: (pd.Timestamp(day) + pd.DateOffset(months=1)).date() for day in days
    }
    result = df.select("month", timelines.same_day_next_month("month", ["key"]))
    assert_rows(
        result,
        [
            (day, next_month[day] if next_month[day] in next_month else None)
            for day in days
        ],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_on_chain_star_and_random_graphs(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(900), 900)
    edges = [
        *pairwise(nodes[:150]),
        *((1000, node) for node in nodes[150:400]),
        (2000, 2000),
    ]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(300)] * 2
    a, b = zip(*edges, (None, 5), strict=True)
    expected = [
        (node, min(component))
        for node, component in brute_force.find_components(edges).items()
        if len(component) > 1
    ]
    assert_rows(graphs.connected_components(table(spark, a=a, b=b)), expected)


def test_long_chain_forms_single_component(spark):
    chain = spark.range(20_000).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    assert_rows(
        graphs.connected_components(chain).groupBy("component").count(), [(0, 20_001)]
    )


@pytest.mark.parametrize(
    ("chain", "tail", "circle"), [(130, 3, 2), (2, 70, 3), (2, 1, 67), (2, 33, 31)]
)
def test_resolve_roots_handles_chains_and_cycles(spark, chain, tail, circle):
    # Tail nodes have the smallest IDs, so a traversal that stops early would report one as the root.
    cycle = random.Random(circle).sample(range(500, 500 + circle), circle)
    pointers = dict(
        [
            *pairwise(range(1000, 1000 + chain)),
            *pairwise([*range(tail), *cycle, cycle[0]]),
        ]
    )
    roots = graphs.resolve_roots(table(spark, node=pointers, target=pointers.values()))
    assert_rows(
        roots, [(node, *brute_force.find_root(pointers, node)) for node in pointers]
    )


def test_join_within_one_edit_finds_every_pair(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab😀", repeat=length)
    ]
    left = [*words, "ab", "x" * 400]
    right = [*words[::2], "x" * 200 + "y" + "x" * 200]
    joined = join_within_one_edit(
        table(spark, a=[*left, None]), "a", table(spark, b=right), "b"
    )
    pairs = [
        (a, b, brute_force.bounded_edit_distance(a, b)) for a in left for b in right
    ]
    assert_rows(
        joined.select("a", "b", "distance"),
        [pair for pair in pairs if pair[2] is not None],
    )
