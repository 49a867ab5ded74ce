"""Near-duplicate grouping using MinHash buckets and star-shaped candidate edges.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Each bucket compares its members with a single centre, so the pair count is linear rather than quadratic.
3. A star misses edges between members that are dissimilar to its centre. When a bucket still spans multiple
   groups, an exact similarity join on rare shingles finds the cross-group edges. A shingle that would
   produce many pairs is processed as a star first, since one edge is enough to merge two groups.

Every edge is verified against the full shingle sets. Buckets are only counted and joined, never collected,
and the joins are structured so that adaptive query execution (AQE) can split skewed keys.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    size,
    struct,
    when,
    xxhash64,
)

from tenantry.llm.expressions import stash_columns
from tenantry.llm.minhash import shingle_set_udf, sketch_udf
from tenantry.llm.staging import checkpoint_to_parquet
from tenantry.operators.graphs import connected_components
from tenantry.operators.joins import skew_safe_lookup, with_group_aggregates

# Pair count at which a shingle is processed as a star before the join. Affects performance only.
_SKEW_PAIR_THRESHOLD = 10_000


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    bands: int = 48,
    rows_per_band: int = 5,
) -> DataFrame:
    """Group ``docs`` into connected components, linking shingle sets with Jaccard similarity of at least ``percent``.

    Shingles are sequences of ``width`` words, split on ASCII whitespace, with A-Z lowercased. A shorter
    text is a single shingle. With the default banding, a pair at exactly 75% similarity has about a two
    in a million chance of sharing no bucket.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum
    ``doc_id``) and ``kept`` (whether ``doc_id`` equals ``component_id``). Rows with null or blank text or a
    null ``doc_id`` are never linked and always kept. Rows sharing a ``doc_id`` are treated as duplicates of one row.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select("doc_id", "text")
    sketch = sketch_udf(width, bands, rows_per_band)("text")
    sketches = checkpoint_to_parquet(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_fingerprint = sketches.filter(is_linkable).groupBy("fingerprint")
    nodes = by_fingerprint.agg(
        F.min("doc_id").alias("node"), first("buckets").alias("buckets")
    )

    bucket_edges = checkpoint_to_parquet(
        _stars(nodes.select("node", explode("buckets").alias("bucket")))
    )
    candidate_ids = bucket_edges.select(
        explode(array("node", "centre")).alias("doc_id")
    ).distinct()
    shingles = shingle_set_udf(width)("text").alias("shingles")
    shingle_sets = checkpoint_to_parquet(
        texts.join(candidate_ids, "doc_id", "left_semi").select(
            col("doc_id").alias("node"), shingles
        )
    )

    star_edges = bucket_edges.select(col("node").alias("a"), col("centre").alias("b"))
    groups = connected_components(
        checkpoint_to_parquet(_confirmed(star_edges, shingle_sets, percent))
    )
    unresolved_sets = checkpoint_to_parquet(
        shingle_sets.join(_find_nodes_in_split_buckets(bucket_edges, groups), "node")
    )

    labels = nodes.select("fingerprint", col("node").alias("group"))
    labels = reduce(
        _relabel_groups, [groups, *_iter_group_merges(unresolved_sets, percent)], labels
    )
    labelled = skew_safe_lookup(sketches.drop("buckets"), labels, "fingerprint")
    component = when(is_linkable, col("group")).otherwise(col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **parameters: int) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` marks as kept, with all their columns.

    Rows sharing a ``doc_id`` are deduplicated using a text hash as the tiebreaker. All rows with a null ID are kept.
    """
    duplicate_ids = checkpoint_to_parquet(
        group_near_duplicates(docs, **parameters).filter(~col("kept")).select("doc_id")
    )
    docs_with_id, columns = stash_columns(
        docs.filter(col("doc_id").isNotNull()),
        "doc_id",
        xxhash64("text").alias("version"),
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    deduplicated = (
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("position", row_number)
        .filter("position = 1")
    )
    return deduplicated.select(columns).union(docs.filter(col("doc_id").isNull()))


def _stars(memberships: DataFrame) -> DataFrame:
    """Build star edges: one row of ``bucket``, ``node`` and ``centre`` for each non-centre bucket member.

    The centre is the member with the largest total bucket size. Among edited copies, this is the one closest
    to the original, so it matches most other members and is the centre in many bands.
    """
    with_counts = with_group_aggregates(
        memberships, "bucket", count("*").alias("members")
    )
    shared_buckets = checkpoint_to_parquet(with_counts.filter(col("members") > 1))
    weighted = shared_buckets.withColumn(
        "weight", F.sum("members").over(Window.partitionBy("node"))
    )
    centres = weighted.groupBy("bucket").agg(
        F.max(struct("weight", "node"))["node"].alias("centre")
    )
    return skew_safe_lookup(shared_buckets.drop("members"), centres, "bucket").filter(
        col("node") != col("centre")
    )


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct ``candidates`` whose nodes ``a`` and ``b`` meet the Jaccard similarity threshold.

    Join key ``b`` may be skewed. It is joined last, when the rows are wide enough for Spark to detect the skew.
    """
    pairs = (
        candidates.distinct()
        .join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
    )
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    total_size = size("set_a").cast("long") + size("set_b")
    return pairs.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).drop("set_a", "set_b")


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace ``group`` with its component ID, leaving unmatched groups unchanged."""
    joined = skew_safe_lookup(
        rows, components.withColumnRenamed("node", "group"), "group"
    )
    return joined.withColumn("group", coalesce("component", "group")).drop("component")


def _find_nodes_in_split_buckets(
    bucket_edges: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return ``node`` and ``group`` for nodes not yet compared with another group's node in the same bucket."""
    members = _relabel_groups(
        bucket_edges.select("bucket", "node", col("node").alias("group")), groups
    )
    flagged = with_group_aggregates(
        members, "bucket", (F.min("group") < F.max("group")).alias("split")
    )
    return flagged.filter("split").select("node", "group").distinct()


def _iter_group_merges(unresolved_sets: DataFrame, percent: int) -> Iterator[DataFrame]:
    """Yield group-to-component mappings that, applied in order, merge all linked groups in ``unresolved_sets``."""
    shingle_sets = unresolved_sets.select("node", "shingles")

    def find_group_edges(pairs: DataFrame) -> DataFrame:
        return checkpoint_to_parquet(
            _confirmed(pairs, shingle_sets, percent).selectExpr(
                "group_a AS a", "group_b AS b"
            )
        )

    while True:
        prefixes = checkpoint_to_parquet(
            _select_prefix_shingles(unresolved_sets, percent)
        )
        probes = checkpoint_to_parquet(_select_probe_prefixes(prefixes))
        skewed_probes = probes.filter("crowded")
        star_edges = skewed_probes.selectExpr(
            "node AS a", "hub AS b", "group AS group_a", "hub_group AS group_b"
        )
        if (
            star_edges.isEmpty()
            or (group_edges := find_group_edges(star_edges)).isEmpty()
        ):
            break
        components = connected_components(group_edges)
        yield components
        unresolved_sets = checkpoint_to_parquet(
            _relabel_groups(unresolved_sets, components)
        )
    yield connected_components(
        find_group_edges(_find_cross_group_pairs(probes, prefixes))
    )


def _select_prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Select the shingles to join on across groups, using prefix and positional filtering (Xiao et al., 2008).

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by the length of each
    set's suffix starting at their first common shingle. This gives each shingle in a set a ``reach``: the
    maximum size of a set it could still match. Shingles found in only one group count as unshared, so a
    set that shares only boilerplate with others produces no candidates.
    """
    postings = sets.select("node", "group", size("shingles").alias("size"), "shingles")
    postings = postings.select(
        "node", "group", "size", explode("shingles").alias("shingle")
    )
    cross_group_postings = with_group_aggregates(
        postings,
        "shingle",
        count("*").alias("holders"),
        (F.min("group") < F.max("group")).alias("crosses"),
    ).filter("crosses")
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    prefixes = cross_group_postings.withColumn("left", suffix_length).filter(
        100 * col("left") >= percent * col("size").cast("long")
    )
    max_match_size = expr(f"`left` * {100 + percent} DIV {percent} - size")
    return prefixes.select(
        "shingle", "node", "group", "size", max_match_size.alias("reach")
    )


def _select_probe_prefixes(prefixes: DataFrame) -> DataFrame:
    """Select the probe-side ``prefixes``, adding each shingle's ``hub`` and its ``crowded`` skew flag.

    A shingle's largest group, ``hub_group``, is probed by the other groups but excluded from the probe side,
    so its members are not paired with each other. The hub is its member with the loosest size bound.
    """
    hub_node = F.max(struct(col("reach") - col("size"), "node"))["node"]
    group_stats = prefixes.groupBy("shingle", col("group").alias("hub_group")).agg(
        count("*").alias("n"), F.min("size").alias("size"), hub_node.alias("hub")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max(struct("n", "hub_group", "hub")).alias("largest"),
        F.min("size").alias("smallest_size"),
        (F.sum("n") - F.max("n") >= _SKEW_PAIR_THRESHOLD / F.sum("n")).alias("crowded"),
    )
    is_probe = (col("group") != col("largest.hub_group")) & (
        col("reach") >= col("smallest_size")
    )
    probes = skew_safe_lookup(prefixes, shingle_stats, "shingle").filter(is_probe)
    return probes.select(
        *prefixes.columns, "largest.hub", "largest.hub_group", "crowded"
    )


def _find_cross_group_pairs(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return candidate node pairs from different groups, a superset of the true cross-group edges."""
    pairs = probes.alias("a").join(prefixes.alias("b"), "shingle")
    pairs = pairs.filter(
        "a.group != b.group AND a.size <= b.reach AND b.size <= a.reach"
    )
    pairs = pairs.filter("b.group = hub_group OR a.node < b.node")
    return pairs.selectExpr(
        "a.node AS a", "b.node AS b", "a.group AS group_a", "b.group AS group_b"
    )
