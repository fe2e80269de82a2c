"""Graph algorithms on the item tables: connected components, reachability and PageRank.

Iterative algorithms materialize each pass to shared storage, which truncates the lineage and
limits recomputation after an executor failure to one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.parallel import spread
from basketwise.functions.reports import union_all
from basketwise.sources.workspace import materialize

_ITERATIONS_PER_PASS = 8


def _edge(node: Column | str, neighbour: Column | str) -> Column:
    return F.named_struct(F.lit("node"), node, F.lit("neighbour"), neighbour)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum id among each node and its neighbours."""
    # Spark splits a high-degree node's skewed join partition only if the other side comes directly
    # from a shuffle. Returning the join key as an aggregate forces that shuffle.
    min_ids = edges.groupBy(F.col("node").alias("key")).agg(
        F.min("node").alias("node"), F.min(F.least("node", "neighbour")).alias("least")
    )
    return edges.join(min_ids.drop("key"), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has no other edge."""
    ends = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("points", "end")
    )
    degrees = ends.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()


def min_reachable_ids(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a lower id, with the minimum such id as ``neighbour``.

    ``edges`` must be distinct and point from the higher ``node`` to the lower ``neighbour``. The
    large-star and small-star steps of Kiveris et al. (2014) alternate until every connected
    component is a star. The number of passes grows logarithmically with path length.
    """
    edges = materialize(edges)
    bidirectional = F.array(_edge("node", "neighbour"), _edge("neighbour", "node"))
    edges_to_min = F.array(_edge("node", "least"), _edge("neighbour", "least"))
    while not _is_star_forest(edges):
        large_star = (
            _with_min_neighbour(edges.select(F.inline(bidirectional)))
            .filter(F.col("neighbour") > F.col("node"))
            .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        )
        small_star = _with_min_neighbour(large_star).select(F.inline(edges_to_min))
        without_self_loops = small_star.filter(F.col("node") != F.col("neighbour"))
        edges = materialize(without_self_loops.distinct(), replacing=[edges])
    return edges


def link_clusters(links: DataFrame) -> DataFrame:
    """Return each source item's ``cluster_id`` and ``cluster_size``, where clusters are the
    connected components formed by mutual links."""
    components = min_reachable_ids(
        links.groupBy(
            F.greatest("item_id_source", "item_id_rec").alias("node"),
            F.least("item_id_source", "item_id_rec").alias("neighbour"),
        )
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )
    members = (
        links.select(F.col("item_id_source").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("item_id"),
            F.coalesce("neighbour", "node").alias("cluster_id"),
        )
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return members.join(sizes, "cluster_id").select(
        "item_id", "cluster_id", "cluster_size"
    )


def reachable_items(links: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return the other items within ``max_hops`` links of each source, with the shortest path
    length (``hops``) and the number of shortest ``paths``."""
    adjacency = links.groupBy(F.col("item_id_source").alias("item_id_rec")).agg(
        F.collect_list("item_id_rec").alias("onward")
    )
    visited = spread(links, "item_id_source").select(
        "item_id_source",
        "item_id_rec",
        F.lit(1).alias("hops"),
        F.expr("1L").alias("paths"),
    )
    for hop in range(2, max_hops + 1):
        # Position 0 retains the visited item; later positions expand the frontier by one hop.
        neighbours = F.when(F.col("hops") == hop - 1, F.col("onward"))
        destinations = F.concat(
            F.array("item_id_rec"), F.coalesce(neighbours, F.array())
        )
        is_visited = F.col("position") == 0
        visited = (
            visited.join(adjacency, "item_id_rec", "left")
            .select("*", F.posexplode(destinations).alias("position", "stop"))
            .filter(F.col("stop") != F.col("item_id_source"))
            .groupBy("item_id_source", F.col("stop").alias("item_id_rec"))
            .agg(
                F.coalesce(F.max(F.when(is_visited, F.col("hops"))), F.lit(hop)).alias(
                    "hops"
                ),
                F.coalesce(
                    F.max(F.when(is_visited, F.col("paths"))), F.sum("paths")
                ).alias("paths"),
            )
        )
    return visited


def page_rank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each item's weighted PageRank ``score`` to within a relative ``tolerance``.

    At convergence, every item's score exceeds its inflow by the same amount, the teleport term.
    The inverse of the system matrix is non-negative, so once those excesses agree within the
    tolerance, each score is guaranteed to be within it as well.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    nodes, edges = _build_transition_graph(materialize(transitions), damping)
    is_self_loop = F.col("node") == F.col("target")
    inflow = F.sum(
        F.when(~is_self_loop, F.col("share") * F.col("score")).otherwise(0.0)
    )
    outflow_share = 1 - F.sum(F.when(is_self_loop, F.col("share")))
    excess = F.max(F.when(is_self_loop, F.col("score"))) * outflow_share - inflow
    updates = [
        ((1 - damping + inflow) / outflow_share).alias("score"),
        excess.alias("excess"),
    ]
    convergence_stats = [
        F.min("excess"),
        F.max("excess"),
        F.avg("excess"),
        F.sum("score"),
    ]
    target = F.col("target").alias("node")

    scores = checkpoint = nodes.select("node", F.lit(1.0).alias("score"))
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            scores = (
                edges.join(scores.hint("shuffle_hash"), "node")
                .groupBy(target)
                .agg(*updates)
            )
        scores = checkpoint = materialize(scores, replacing=[checkpoint])
        min_excess, max_excess, mean_excess, total_score = scores.agg(
            *convergence_stats
        ).first()
        if total_score is None or max_excess <= min_excess * (1 + tolerance):
            normalized_score = F.col("score") / (total_score or 1.0)
            return nodes.join(scores, "node").select(
                "item_id", normalized_score.alias("score")
            )
        # Rescaling to the expected mean excess removes the slowest-converging error component.
        scores = scores.withColumn(
            "score", F.col("score") * ((1 - damping) / mean_excess)
        )


def _build_transition_graph(
    transitions: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return a ``node`` id per item, and edges with the ``share`` of its score per ``target``."""
    endpoints = [
        transitions,
        transitions.select(F.col("next_item_id").alias("item_id")),
    ]
    items = (
        union_all(endpoints)
        .groupBy("item_id")
        .agg(F.sum("transitions").alias("leaving"))
    )
    nodes = materialize(
        items.sortWithinPartitions("item_id").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    edges = (
        transitions.join(nodes, "item_id")
        .join(
            nodes.selectExpr("item_id AS next_item_id", "node AS target"),
            "next_item_id",
        )
        .withColumn("share", damping * F.col("transitions") / F.col("leaving"))
    )
    # A zero-weight self-loop keeps each item and its previous score in every iteration.
    self_loops = nodes.withColumns({"target": F.col("node"), "share": F.lit(0.0)})
    return nodes, materialize(
        union_all([edges, self_loops]).select("node", "target", "share")
    )
