"""PII detection and redaction using gradient boosting over candidate spans.

High-recall patterns generate overlapping candidates, boosted trees score their format and context, and
thresholds tuned on held-out examples select the results. Well-formed email addresses, IPv4 addresses, card
numbers and international phone numbers are always accepted. The trees are evaluated as a Spark expression,
so a corpus is scanned once with no shuffle and no Python UDFs.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tenantry.llm.boosting import BoostedTrees, fit_boosted_trees
from tenantry.llm.expressions import let, prefix_scan, stash_columns, with_computed
from tenantry.llm.pii_candidates import KINDS, find_candidates
from tenantry.llm.pii_examples import generate_synthetic_examples

_SPAN_FIELDS = (
    "kind",
    "start",
    "end",
    "byte_start",
    "byte_end",
    "certain",
    "probability",
)


class PiiModel(NamedTuple):
    """Calibrated boosted trees and, for each PII kind, the minimum probability for accepting a span."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train_pii_model(
    examples: DataFrame, sample_spans: int = 20_000, recall_weight: float = 2.0
) -> PiiModel:
    """Train a PII model on at most ``sample_spans`` candidates from annotated ``examples``.

    Each example has a ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``); null means no spans.
    A third of the texts are held out to calibrate the scores and choose the threshold for each kind that
    maximises the F-beta score, with ``recall_weight`` as beta. A kind with no held-out positives gets no
    threshold, so only its ``certain`` spans are detected.
    """
    candidates = examples.select(
        xxhash64("text").alias("rank"), "spans", inline(find_candidates(col("text")))
    )
    label = coalesce(exists("spans", _matches_true_span), lit(False))
    labelled = candidates.select("rank", "kind", "features", label.alias("label"))
    rows = labelled.orderBy(*labelled.columns).limit(sample_spans).collect()
    if not rows:
        return PiiModel(BoostedTrees(()), {})
    text_hashes, kinds, features, labels = map(np.array, zip(*rows, strict=True))
    held_out = text_hashes % 3 == 0
    trees = fit_boosted_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    thresholds = {}
    for kind in KINDS:
        if labels[kind_mask := held_out & (kinds == kind)].any():
            thresholds[kind] = _find_best_threshold(
                trees.probabilities(features[kind_mask]),
                labels[kind_mask],
                recall_weight,
            )
    return PiiModel(trees, thresholds)


@lru_cache(maxsize=1)
def default_pii_model(spark: SparkSession) -> PiiModel:
    """Return the model trained on the built-in examples. It is corpus-independent, so it is trained once per session."""
    return train_pii_model(generate_synthetic_examples(spark))


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in ``text``, ordered by position, for each row of ``docs``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), the equivalent UTF-8
    byte offsets, a ``certain`` flag and a ``probability``. A span contained in another is dropped unless it is
    ``certain``; for identical ranges, the more probable span is kept. Null or empty text has no spans, text is
    never truncated, and ``doc_id`` is passed through unchanged.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select("doc_id", "spans")


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in the ``text`` column with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text and all other columns are unchanged.
    """
    df, columns = stash_columns(docs, "text")
    text, spans = col("text"), col("spans")
    redacted = when(
        size(spans) > 0,
        let(text.cast("binary"), lambda text_bytes: _redact_spans(text_bytes, spans)),
    ).otherwise(text)
    columns[docs.columns.index("text")] = redacted.alias("text")
    return _with_spans(df, model).select(columns)


def _matches_true_span(true: Column) -> Column:
    """Check that the row's candidate and a ground-truth span have the same kind and intersection over union >= 0.8."""
    intersection = least("end", true["end"]) - greatest("start", true["start"])
    union = greatest("end", true["end"]) - least("start", true["start"])
    return (true["kind"] == col("kind")) & (5 * intersection >= 4 * union)


def _find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    thresholds = np.arange(1, 20) / 20
    predictions = probabilities >= thresholds[:, None]
    scores = (predictions & labels).sum(axis=1) / (
        recall_weight**2 * labels.sum() + predictions.sum(axis=1)
    )
    best_thresholds = thresholds[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _with_spans(df: DataFrame, model: PiiModel) -> DataFrame:
    def is_accepted(span: Column) -> Column:
        accepted = span["certain"]
        for kind, threshold in model.thresholds.items():
            accepted |= (span["kind"] == kind) & (span["probability"] >= threshold)
        return accepted

    def sort_key(span: Column) -> Column:
        keys = span["start"], -span["end"], ~span["certain"], -span["probability"]
        return struct(
            *keys,
            struct(*(span[name].alias(name) for name in _SPAN_FIELDS)).alias("span"),
        )

    with_candidates = with_computed(df, candidates=find_candidates(col("text")))
    probabilities = expr(
        f"transform(candidates.features, f -> {model.trees.probability_sql('f')})"
    )
    scored_spans = zip_with(
        "candidates",
        probabilities,
        lambda span, probability: span.withField("probability", probability),
    )
    sorted_spans = sort_array(transform(F.filter(scored_spans, is_accepted), sort_key))[
        "span"
    ]
    return with_computed(with_candidates, spans=let(sorted_spans, _drop_covered_spans))


def _running_max_end(ends: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), ends), greatest)


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, index: span["certain"] | (span["end"] > max_ends[index])
        )

    return let(_running_max_end(spans["end"]), filter_spans)


def _redact_spans(text_bytes: Column, spans: Column) -> Column:
    """Redact ``spans`` using byte offsets, because slicing by code point rescans the text from the start each time."""

    def slice_text(start: Column, end: Column) -> Column:
        return substring(text_bytes, start + 1, end - start).cast("string")

    def build_redacted_text(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            segment = concat(
                slice_text(max_ends[index], span["byte_start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["byte_start"] >= max_ends[index], segment)

        trailing_text = slice_text(element_at(max_ends, -1), length(text_bytes))
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    return let(_running_max_end(spans["byte_end"]), build_redacted_text)
