"""Pipeline tests on a corpus with one injected case per stage. The email address is fictitious."""

import pytest

import corpus_pipeline
from tenantry.llm.corpus import SCHEMAS, read_table
from tenantry.llm.pieces import PieceTokenizer
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(1000, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).replace(" ", " ### ")
    for doc_id in range(100, 115)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: replace_random_words(CLEAN_DOCS[2], 1, 2),
    202: f"{generate_text(202, 150)} {BENCHMARK_ITEM}",
    203: f"{generate_text(203, 150)} jo@mail.example",
    **dict(enumerate(EDGE_CASE_TEXTS, 300)),
}


def make_documents_df(spark, rows):
    return spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][:-3]
    ]
    make_documents_df(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_output_tokens_reflect_every_stage(spark, corpus):
    decoded_df = corpus_pipeline.run(spark, corpus).select(
        "doc_id", PieceTokenizer(spark).decode("ids")
    )
    assert_rows(
        decoded_df, [*CLEAN_DOCS.items(), (203, f"{generate_text(203, 150)} [EMAIL]")]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("personal_data", [1, 2, 3, 3, 4, None]),
        ("tokens", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, kept
):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (4, generate_text(4000, 50_000)),
        (None, CLEAN_DOCS[5]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "spans", "ids"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, corpus)
    assert_rows(
        [(row.doc_id,) for row in result_df.collect()], [(doc_id,) for doc_id in kept]
    )
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    assert (
        stage(
            spark, read_table(spark, corpus, "documents").filter("doc_id < 0"), corpus
        ).collect()
        == []
    )
