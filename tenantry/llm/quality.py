"""Quality filtering with two fixed rules followed by a decision list learned from labelled documents.

Statistics and rules are native row-level Spark expressions, so evaluating a corpus takes a single
scan with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenantry.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tenantry.llm.expressions import count_matches, let, stash_columns, with_computed
from tenantry.llm.sampling import hash_sample
from tenantry.operators.joins import filter_not_null

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules, as (numerator, denominator) counts. A zero denominator yields 0.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "other_marks_per_word": ("n_other_marks", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels with null fields or no matching document are ignored, as are documents that already fail
    the fixed rules. Returns no rules unless both classes are present.
    """
    sample = hash_sample(
        filter_not_null(labels.select("doc_id", "quality"), "doc_id", "quality"),
        "doc_id",
        sample_rows,
    )
    stats_df = _with_statistics(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )
    examples = stats_df.filter(~col("base_failed")).select(
        "doc_id", (col("quality") == 0).alias("poor"), *FEATURES
    )
    rows = (
        examples.orderBy(xxhash64("doc_id"), *examples.columns)
        .limit(sample_rows)
        .collect()
    )
    features = {name: np.array([row[name] for row in rows]) for name in FEATURES}
    return learn_rules(features, np.array([row.poor for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and any rejection ``reason`` per input row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by trigrams that occur more than once.
    ``base_failed`` means fewer than 50 words, or over half of them repeated. Null or blank texts have
    zero counts and therefore fail. Texts are never truncated, and ``doc_id`` is only passed through.
    """
    evaluated_df = _with_statistics(docs.select("doc_id", "text")).withColumn(
        "reason", _rejection_reason(rules)
    )
    return evaluated_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        col("reason").isNull().alias("kept"),
        "reason",
    )


def drop_low_quality_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    stashed_df, original_columns = stash_columns(docs, "text")
    return (
        _with_statistics(stashed_df)
        .filter(_rejection_reason(rules).isNull())
        .select(original_columns)
    )


def _rejection_reason(rules: Sequence[Rule]) -> Column:
    too_short = when(col("n_words") < MIN_WORDS, "too few words")
    return too_short.when(col("base_failed"), "mostly repeated").otherwise(
        first_matching_rule(rules)
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    marks = col("marks")
    # Splitting on a single literal character is several times faster than regex-matching every word.
    normalized_text = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
    )
    token_columns = {
        "words": array_remove(split(normalized_text, " "), ""),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "marks": regexp_replace(text, r"[a-z\s]+", ""),
    }
    tokenized_df = df.withColumns(token_columns).withColumn(
        "window_keys", _sorted_window_keys(words)
    )
    counts = {
        "n_words": size(words),
        "n_repeat_words": _count_repeated_words(words, col("window_keys")),
        "word_chars": length(array_join(words, "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_symbols": count_matches(marks, r"[#*$%&|<>]"),
        "n_stops": count_matches(marks, r"[.,]"),
        "n_other_marks": count_matches(marks, r"[^.,\p{L}\p{M}\p{N}]"),
        "n_upper_case": count_matches(marks, r"\p{Lu}"),
        "n_digits": count_matches(marks, r"[0-9]"),
    }
    counts_df = with_computed(
        tokenized_df, **{name: count.cast("long") for name, count in counts.items()}
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    features = {
        name: col(num) / greatest(denom, lit(1))
        for name, (num, denom) in FEATURES.items()
    }
    return counts_df.withColumns({**features, "base_failed": base_failed})


def _sorted_window_keys(words: Column) -> Column:
    """Return sorted trigram keys, each with a hash in the high 32 bits and the position in the low 32 bits."""

    def build_key(third_word: Column, index: Column) -> Column:
        return shiftleft(
            xxhash64(words[index], words[index + 1], third_word), 32
        ).bitwiseOR(index)

    return sort_array(transform(F.slice(words, 3, size(words)), build_key))


def _count_repeated_words(words: Column, window_keys: Column) -> Column:
    """Count the words covered by repeated trigrams. Only trigrams with a duplicate hash are compared as text."""

    def to_trigram(key: Column) -> Column:
        index = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, index + 1, 3), " ").alias("text"),
            index.alias("at"),
        )

    candidates = transform(
        _filter_adjacent_duplicates(window_keys, lambda key: shiftright(key, 32)),
        to_trigram,
    )
    repeated = let(
        sort_array(candidates),
        lambda windows: _filter_adjacent_duplicates(
            windows, lambda window: window["text"]
        ),
    )
    return size(
        array_distinct(
            flatten(transform(repeated["at"], lambda i: array(i, i + 1, i + 2)))
        )
    )


def _filter_adjacent_duplicates(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array whose ``key_fn`` value matches that of an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key_fn(item) == key_fn(get(items, index - 1))) | (
            key_fn(item) == key_fn(get(items, index + 1))
        )

    return F.filter(items, is_duplicate)
