"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams
and bigrams. Notices are deduplicated before matching, and inheritance is resolved once per directory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tenantry.llm.expressions import let, with_computed
from tenantry.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tenantry.llm.staging import checkpoint_to_parquet
from tenantry.operators.joins import skew_safe_lookup

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][\w.-]+|\.(?:txt|md|rst|lesser))?$"
)
# Keywords that identify a line or sentence as part of a licence notice.
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|warrant|permission|redistribut|disclaimer|public domain|free software"
    r"|unencumbered|copy, modify|distribute this|creative commons|\bCC[ -]?(?:BY|0)\b"
)
_SENTENCE_END_PATTERN = r"\n|(?<=[^.\s]{2}[.!?])\s+"


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.5,
) -> DataFrame:
    """Return the applicable licence for each row of ``files_df`` (``doc_id``, ``path``, ``text``).

    Licence files (``LICENSE``, ``COPYING``, etc.) are matched on their full text. In every file, lines and
    sentences containing legal terms, regardless of position, are concatenated and matched as the header,
    then individually as a fallback. The match with the highest cosine similarity of at least ``min_cosine``
    is selected, with ties broken by licence name. ``templates`` maps licence names to template texts; add
    the full text of any licences you need to distinguish.

    Returns ``doc_id``, ``path``, ``license``, ``cosine``, ``basis`` and ``stated_in`` (the matched file's path).
    ``basis`` is ``header``, ``license_file``, ``inherited`` or ``none``; when it is ``none``, the ``license``,
    ``cosine`` and ``stated_in`` columns are null. Unrecognised licence files are skipped during inheritance.
    Files with null or empty text can still inherit a licence, but files with a null path cannot. Duplicate
    rows get the same result.
    """
    path, text = col("path"), col("text")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    scanned_df = files_df.select(
        "doc_id",
        "path",
        _parent_directory(path).alias("directory"),
        is_license_file.alias("is_license_file"),
        _extract_passages(text, is_license_file).alias("passages"),
    )
    scanned_df = checkpoint_to_parquet(scanned_df).withColumn(
        "notice", unhex(md5(to_json("passages")))
    )
    notices_df = (
        scanned_df.filter(col("passages").isNotNull())
        .select("notice", "passages")
        .dropDuplicates(["notice"])
    )
    matched_df = checkpoint_to_parquet(
        skew_safe_lookup(
            scanned_df.drop("passages"),
            _find_best_matches(notices_df, templates, min_cosine),
            "notice",
        )
    )

    license_match = when(
        col("license").isNotNull(), struct("license", "cosine", path.alias("stated_in"))
    )
    own_licenses_df = matched_df.withColumn("own", license_match)
    resolved_df = skew_safe_lookup(
        own_licenses_df, _resolve_inherited_licenses(own_licenses_df), "directory"
    )
    own, inherited = col("own"), col("inherited")
    basis = when(
        own.isNotNull(),
        when(col("is_license_file"), "license_file").otherwise("header"),
    )
    basis = basis.when(inherited.isNotNull(), "inherited").otherwise("none")
    effective_df = resolved_df.select(
        "doc_id", "path", coalesce(own, inherited).alias("by"), basis.alias("basis")
    )
    return effective_df.select(
        "doc_id", "path", "by.license", "by.cosine", "basis", "by.stated_in"
    )


def _parent_directory(path: Column) -> Column:
    """Return the normalised parent directory with a trailing slash, or an empty string for top-level files."""
    return regexp_extract(regexp_replace(path, r"(?<![^/])\.?/", ""), r"(?s)^.*/", 0)


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Return the passages to match: the header, the full text (licence files only), then individual sentences.

    The result is null if the text contains no legal terms.
    """

    def build_passages(sentences: Column) -> Column:
        header = array_join(sentences, " ")
        return concat(
            array(header, when(is_license_file, text).otherwise("")),
            array_remove(sentences, header),
        )

    sentences = array_distinct(
        F.filter(
            split(text, _SENTENCE_END_PATTERN),
            lambda sentence: sentence.rlike(_LEGAL_TERMS_PATTERN),
        )
    )
    return when(text.rlike(_LEGAL_TERMS_PATTERN), let(sentences, build_passages))


def _term_frequencies(passages_df: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram per ``key`` and passage ``number``."""
    exploded_df = passages_df.select(
        key, posexplode("passages").alias("number", "passage")
    )
    normalized_text = replace(lower("passage"), lit("licence"), lit("license"))
    tokenized_df = with_computed(
        exploded_df,
        words=regexp_extract_all(
            normalized_text, lit(r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"), 0
        ),
    )
    words = col("words")
    bigrams = transform(
        F.slice(words, 2, size(words)),
        lambda next_word, i: concat_ws(" ", words[i], next_word),
    )
    terms_df = tokenized_df.select(
        key, "number", explode(concat(words, bigrams)).alias("term")
    )
    return terms_df.groupBy(key, "number", "term").agg(
        (1 + log(count("*"))).alias("tf")
    )


def _compute_tfidf_vectors(tf_df: DataFrame, idf_df: DataFrame, key: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights per passage. Out-of-vocabulary terms, such as names, get the minimum IDF."""
    weight = col("tf") * coalesce("idf", lit(1.0))
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key, "number")))
    joined_df = tf_df.join(broadcast(idf_df), "term", "left")
    return joined_df.select(key, "number", "term", (weight / l2_norm).alias("weight"))


def _find_best_matches(
    notices_df: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Return the best-matching ``license`` and its ``cosine`` for each ``notice``.

    Only template data is broadcast, as its size does not depend on the corpus.
    """
    entries = [struct(lit(name), lit(list(texts))) for name, texts in templates.items()]
    template_rows = inline(
        array(*entries).cast("array<struct<license: string, passages: array<string>>>")
    )
    template_tf_df = _term_frequencies(
        notices_df.sparkSession.range(1, numPartitions=1).select(template_rows),
        "license",
    )
    idf_df = template_tf_df.groupBy("term").agg(
        count_distinct("license").alias("n_licenses")
    )
    idf_df = idf_df.withColumn("idf", 1 + log(len(templates) / col("n_licenses")))
    template_vectors_df = _compute_tfidf_vectors(
        template_tf_df, idf_df, "license"
    ).select(
        "term",
        "license",
        col("number").alias("wording"),
        col("weight").alias("known_weight"),
    )
    shared_terms_df = _compute_tfidf_vectors(
        _term_frequencies(notices_df, "notice"), idf_df, "notice"
    ).join(broadcast(template_vectors_df), "term")
    similarities_df = shared_terms_df.groupBy(
        "notice", "number", "license", "wording"
    ).agg(F.round(F.sum(col("weight") * col("known_weight")), 9).alias("cosine"))
    is_single_sentence = col("number") >= 2
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        is_single_sentence,
        -col("cosine"),
        "license",
        "cosine",
    )
    best_matches_df = (
        similarities_df.filter(col("cosine") >= min_cosine)
        .groupBy("notice")
        .agg(F.min(sort_key).alias("best"))
    )
    return best_matches_df.select("notice", "best.license", "best.cosine")


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Return the best licence file match in each ``directory``, or in its nearest ancestor that has one."""
    licenses_df = files_df.filter(col("is_license_file") & col("own").isNotNull())
    best_match = min_by("own", struct(-col("cosine"), "license", "path"))
    licenses_df = licenses_df.groupBy(col("directory").alias("ancestor")).agg(
        best_match.alias("inherited")
    )
    directory = col("directory")
    depths = sequence(lit(0), regexp_count(directory, lit("/")))

    def get_ancestor(depth: Column) -> Column:
        prefix = call_function("substring_index", directory, lit("/"), depth)
        return when(depth > 0, concat(prefix, lit("/"))).otherwise("")

    directories_df = (
        files_df.select("directory").filter(directory.isNotNull()).distinct()
    )
    ancestors_df = directories_df.select(
        "directory", explode(transform(depths, get_ancestor)).alias("ancestor")
    )
    matched_df = skew_safe_lookup(ancestors_df, licenses_df, "ancestor").filter(
        col("inherited").isNotNull()
    )
    return matched_df.groupBy("directory").agg(
        max_by("inherited", length("ancestor")).alias("inherited")
    )
