"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The phrase
count, multiplied by the bits needed to encode a position in that reference, estimates the text's
cross entropy under the language. The language with the lowest estimate is predicted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tenantry.llm.automata import ChunkedTexts, SuffixAutomaton, build_suffix_automaton
from tenantry.llm.batches import to_list_array, to_struct_array, text_udf
from tenantry.llm.staging import checkpoint_to_parquet
from tenantry.llm.words import ALPHABETIC, fold_case

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MODEL_SCHEMA = "lang string, n_bytes long, sources array<int>, symbols array<int>, targets array<int>"
# Limit on total reference text across all languages, since the automata are broadcast to every executor.
LARGEST_MODEL_BYTES = 16 << 20
_SLICE_BYTES = 8 << 20


def train_language_identifier(
    labelled_df: DataFrame, sample_rows: int = 400, excerpt_chars: int = 200
) -> DataFrame:
    """Train a model with one suffix automaton row per ``lang``. The result can be saved like any table.

    A language's reference text consists of one excerpt of ``excerpt_chars`` characters from each of up to
    ``sample_rows`` texts. Both the sample and the excerpts are chosen by hashing the text. Rows with a
    null language or no letters are ignored, and duplicates count once.
    """
    text_hash = xxhash64("text")
    start = (
        pmod(
            xxhash64(text_hash), greatest(length("text") - excerpt_chars + 1, lit(1))
        ).cast("int")
        + 1
    )
    excerpts_df = labelled_df.select(
        "lang",
        text_hash.alias("rank"),
        substring("text", start, excerpt_chars).alias("text"),
    )
    excerpts_df = excerpts_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    # Sample the smallest hash in each bucket so that no single task has to sort an entire language.
    buckets = excerpts_df.groupBy("lang", pmod("rank", lit(sample_rows)))
    sample_df = buckets.agg(F.min(struct("rank", "text")).alias("first")).select(
        "lang", "first.*"
    )
    return checkpoint_to_parquet(
        sample_df.groupBy("lang").applyInArrow(
            _build_reference_automaton, _MODEL_SCHEMA
        )
    )


def identify_languages(docs_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte``.

    Predictions use only ``text``, without truncation, ignoring case, ASCII digits and punctuation. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties
    are broken by language sort order.
    """
    if (model_df.agg(F.sum("n_bytes")).first()[0] or 0) > LARGEST_MODEL_BYTES:
        raise ValueError(
            f"the references exceed {LARGEST_MODEL_BYTES} bytes; learn from fewer rows per language"
        )
    references = model_df.toArrow().sort_by("lang")
    broadcast_references = docs_df.sparkSession.sparkContext.broadcast(references)
    return_type = "struct<lang: string, score: double, bits_per_byte: double>"
    predict_udf = text_udf(
        lambda: partial(_predict_languages, broadcast_references.value),
        return_type,
        _SLICE_BYTES,
    )
    prediction = (
        predict_udf("text") if references.num_rows else lit(None).cast(return_type)
    )
    return docs_df.select(
        "doc_id", when(col("text").rlike(_LETTER_PATTERN), prediction).alias("best")
    ).select(
        "doc_id",
        coalesce("best.lang", lit(UNDETERMINED)).alias("lang_pred"),
        coalesce("best.score", lit(0.0)).alias("score"),
        "best.bits_per_byte",
    )


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Normalize each text to lowercase words separated by single spaces, with a leading and trailing space."""
    lowercased = fold_case(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(ALPHABETIC).split(), b""])
        for text in lowercased
    ]


def _build_reference_automaton(sample: pa.Table) -> pa.Table:
    reference = b"".join(_normalize_texts(sample.sort_by("rank")["text"]))
    edges = {
        name: to_list_array(values, [0, len(values)])
        for name, values in build_suffix_automaton(reference)._asdict().items()
    }
    return pa.table(
        {"lang": [sample["lang"][0].as_py()], "n_bytes": [len(reference)], **edges}
    )


def _predict_languages(references: pa.Table, texts: pa.Array) -> pa.Array:
    normalized_texts = _normalize_texts(texts)
    chunked_texts = ChunkedTexts(normalized_texts)
    code_lengths = []
    for row_index, n_bytes in enumerate(references["n_bytes"].to_pylist()):
        automaton = SuffixAutomaton(
            *(
                references[name][row_index].values.to_numpy()
                for name in SuffixAutomaton._fields
            )
        )
        # Each phrase is encoded as a position in the reference or as one of 256 literal bytes.
        code_lengths.append(
            chunked_texts.count_phrases(automaton) * np.log2(n_bytes + 256)
        )
    code_lengths = np.array(code_lengths)
    min_code_lengths = code_lengths.min(axis=0)
    # Scale the differences, since random variation grows with the square root of the code length.
    score = 1 / np.exp(
        (min_code_lengths - code_lengths) / np.sqrt(min_code_lengths)
    ).sum(axis=0)
    predicted_langs = (
        references["lang"].combine_chunks().take(code_lengths.argmin(axis=0))
    )
    return to_struct_array(
        lang=predicted_langs,
        score=score,
        bits_per_byte=min_code_lengths / [len(text) for text in normalized_texts],
    )
