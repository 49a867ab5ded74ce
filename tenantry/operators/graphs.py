"""Connected components and root resolution in a logarithmic number of iterations.

Each iteration is written to the shared checkpoint directory, which truncates lineage and limits
recomputation after executor loss to one iteration. Adjacency lists are never collected, and every
join is structured so that adaptive query execution (AQE) can split partitions skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from tenantry.operators.joins import with_group_aggregates
from tenantry.sources.storage import materialize_as_files, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the undirected ``input_edges`` (``a``, ``b``).

    A component's ID is its smallest node. Nodes that have only self-loops are excluded.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its smallest node.
    """
    input_edges = input_edges.filter(col("a") != col("b"))
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
    while True:
        edges = materialize_as_files(edges.distinct())
        symmetric = edges.union(edges.select("neighbour", "node"))
        min_neighbour = col("lowest")
        max_neighbour = col("highest")
        neighbour_bounds, metrics = materialize_with_metrics(
            symmetric.groupBy("node").agg(
                F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
            ),
            # In a star, each node has either only larger neighbours or exactly one neighbour.
            outside_stars=count_if(
                (min_neighbour < col("node")) & (min_neighbour != max_neighbour)
            ),
        )
        labels = neighbour_bounds.select(
            "node", least("node", min_neighbour).alias("component")
        )
        if not metrics["outside_stars"]:
            return labels
        edges = _small_star(_large_star(edges, labels))


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    labelled_edges = edges.join(
        labels.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    return labelled_edges.select("node", col("component").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    edges_with_min = with_group_aggregates(
        edges, "node", F.min("neighbour").alias("lowest")
    )
    return edges_with_min.select(
        source_node.alias("node"), col("lowest").alias("neighbour")
    )


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each node in ``pointers`` (a unique ``node`` and its ``target``) to its root by pointer doubling.

    Returns ``node``, ``root``, ``hops`` and ``circular``. The root is the first target with no
    outgoing pointer. If a path enters a cycle, ``hops`` is null and the root is the smallest
    node in the cycle. Each iteration doubles the path length that a row covers; the first
    scans ``pointers`` twice.
    """
    paths = pointers.select(
        "node",
        "target",
        lit(1).cast("bigint").alias("hops"),
        col("target").alias("smallest"),
        col("target").alias("smallest_ahead"),
        lit(False).alias("ended"),
        lit(False).alias("steady"),
    )
    converged = False
    while not converged:
        paths = materialize_as_files(_double_pointers(paths))
        converged = paths.filter("unsettled").isEmpty()
    reached_root = col("ended")
    return paths.select(
        "node",
        when(reached_root, col("target"))
        .otherwise(col("smallest_ahead"))
        .alias("root"),
        when(reached_root, col("hops")).alias("hops"),
        (~reached_root).alias("circular"),
    )


def _double_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its target.

    A path is ``steady`` if both halves have the same smallest node. Once no further paths reach
    a root and all successor paths are steady, that node recurs indefinitely, so it is the
    smallest node in the cycle.
    """
    unresolved = paths.filter(~col("ended")).alias("here")
    successors = paths.alias("ahead")
    reached_root = coalesce("ahead.ended", lit(True))
    extended = unresolved.join(
        successors, col("here.target") == col("ahead.node"), "left"
    ).select(
        "here.node",
        coalesce("ahead.target", "here.target").alias("target"),
        (col("here.hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
        least("here.smallest", "ahead.smallest").alias("smallest"),
        col("ahead.smallest").alias("smallest_ahead"),
        reached_root.alias("ended"),
        col("here.smallest").eqNullSafe(col("ahead.smallest")).alias("steady"),
        (reached_root | ~col("ahead.steady")).alias("unsettled"),
    )
    return extended.unionByName(
        paths.filter("ended").withColumn("unsettled", lit(False))
    )
