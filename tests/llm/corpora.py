"""Small test corpora and related helpers. All words are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenantry.definitions import load_sql
from tests.comparing import assert_rows, to_tuples

# Texts with no words, unusual whitespace, or multibyte (2-4 byte) UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\u00a0b\u2028c\x1fd \x00",
    "É é ß 東京 😀\r\nÉ é ß 東京 😀\n\n",
]

_SYLLABLES = "ka lo mi ren tu sha vo ni del qua ber fi zu pe gon".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate ``n_words`` random words with punctuation and line breaks."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_text_df(
    spark: SparkSession,
    rows: dict | list[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs or an id-to-text dict."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_col: ids, text_col: texts}))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("mine") for name in [*names, "row", "odd.name"]})


def read_sample_column(
    samples: str, table_name: str, id_col: str, value_col: str
) -> dict:
    """Read one column of an sf0.01 sample table into a dict keyed by id."""
    table = pq.read_table(Path(samples, "sf0.01", f"{table_name}.parquet"))
    return dict(
        zip(table[id_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def assert_matches_statement(actual_df: DataFrame, name: str, source: str) -> None:
    """Assert that the schema and rows match SQL statement ``name``, run in DuckDB on the documents at ``source``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        expected = connection.sql(load_sql(name)).to_arrow_table()
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(to_tuples(actual), to_tuples(expected))
