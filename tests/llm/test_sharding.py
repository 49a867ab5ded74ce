import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, shiftright

from tenantry.llm.ordering import with_running_totals
from tenantry.llm.queries import document_shards
from tenantry.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tenantry.session import temporary_settings
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_df,
    read_sample_column,
    with_conflicting_columns,
)


def assert_sorted_by_curve(rows):
    slots_by_shard = defaultdict(list)
    for row in (rows := sorted(rows, key=lambda row: (row.shard, row.slot))):
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(prev.curve <= curr.curve for prev, curr in pairwise(rows))


def test_sample_corpus_shards_are_balanced_and_sorted(spark, samples):
    rows = document_shards(spark, f"{samples}/sf0.01").collect()
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(8), len(texts) / 8)
    assert_sorted_by_curve(rows)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    cells = sorted(
        spark.range(2 ** (dimensions * bits))
        .select(hilbert_index(axes, bits), *axes)
        .collect()
    )
    assert [cell[0] for cell in cells] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:], strict=True)) == 1
        for prev, curr in pairwise(cells)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, output):
    grid_df = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "lpad(id DIV 64, 2, '0') AS y"
    )
    write_shards(assign_hilbert_shards(grid_df, ["x", "y"], shards=16), output)
    bounds = compute_shard_bounds(spark.read.parquet(output), ["x", "y"]).collect()
    assert [row.n_rows for row in bounds] == [256] * 16
    assert sum(row.x.min <= 1000 <= row.x.max for row in bounds) == 4
    assert sum(row.y.min <= "40" <= row.y.max for row in bounds) == 4


def test_shards_are_balanced_under_skew_and_independent_of_partitioning(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS x", "nullif(id % 100, 7) AS size"
    )
    sharded_rows = assign_hilbert_shards(
        skewed_df, ["x"], shards=7, size="size"
    ).collect()
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard] += row.size or 0
    assert all(
        abs(size - shard_sizes.total() / 7) <= 99 for size in shard_sizes.values()
    )
    assert_sorted_by_curve(sharded_rows)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            assign_hilbert_shards(
                skewed_df.repartition(5), ["x"], shards=7, size="size"
            ),
            sharded_rows,
        )


def test_handles_nulls_duplicates_long_values_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "x" * 10**5),
        (None, None),
        (None, None),
        (2, "same"),
        (2, "same"),
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "shard", "rank", "weight", "_range", "value"
    )
    sharded_rows = assign_hilbert_shards(
        docs_df, ["text", "value"], shards=16
    ).collect()
    assert_rows([(row.doc_id, row.text) for row in sharded_rows], rows)
    assert len({row.shard for row in sharded_rows}) == len(rows)
    assert {(row.rank, row.row, row.slot) for row in sharded_rows} == {
        ("mine", "mine", 0)
    }


def test_handles_empty_input(spark):
    assert (
        assign_hilbert_shards(make_text_df(spark, []), ["text"], shards=8).collect()
        == []
    )


def test_running_totals_accumulate_across_partitions(spark):
    result_df, totals = with_running_totals(
        spark.range(100).repartition(7), ["id"], rank=lit(1), before=col("id")
    )
    assert_rows(result_df, [(i, i, sum(range(i))) for i in range(100)])
    assert totals == {"rank": 100, "before": 4950}
