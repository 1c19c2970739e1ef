"""Iterative graph algorithms over an edge table with the columns ``src`` and ``dst``.

Intermediate results are materialized as tables in shared storage. This truncates lineage, lets a
job survive executor loss, and gives join inputs known sizes, so Spark can broadcast small ones and
split partitions that are skewed by high-degree nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.storage import materialize, materialize_with_metrics

# PageRank iterations within one query plan reuse a single shuffle of the edges.
_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` ID and the component's size as ``members``.

    The ID is the component's smallest node. Edges are undirected, and nodes that have only
    self-loops are omitted.

    Uses randomized contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the neighbour with the lowest hash. Every round removes
    a constant fraction of the nodes, so even a long chain needs only O(log n) rounds.
    """
    mappings = []
    active_edges, edge_count = _deduplicate_edges(edges)
    while edge_count or not mappings:
        mapping = materialize(_choose_representatives(active_edges, seed=len(mappings)))
        mappings.append(mapping)
        active_edges, edge_count = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(active_edges, "src", mapping), "dst", mapping)
        )

    roots = mappings.pop()
    while mappings:
        roots = _relabel_nodes(mappings.pop(), "leader", roots)
    roots = materialize(roots)
    components = materialize(
        roots.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("members")
        )
    )
    return roots.join(components, "leader").drop("leader")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return materialize_with_metrics(canonical_edges.distinct(), F.count("*"))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("number"),
            F.col(node_col).alias("holder"),
        )

    return (
        edges.withColumn("ticket", F.least(hash_priority("src"), hash_priority("dst")))
        .select(F.explode(F.array("src", "dst")).alias("node"), "ticket")
        .groupBy("node")
        .agg(F.min("ticket").holder.alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, keeping unmapped nodes as is."""
    lookup = mapping.select(F.col("node").alias(column), F.col("leader").alias("_to"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_to")


def degrees(edges: DataFrame) -> DataFrame:
    """Sum the ``weight`` of the ``outgoing`` and ``incoming`` edges of each ``node``."""

    def endpoint_struct(node_col: str, outgoing: Column, incoming: Column) -> Column:
        return F.struct(
            F.col(node_col).alias("node"),
            outgoing.alias("outgoing"),
            incoming.alias("incoming"),
        )

    weight, zero = F.col("weight"), F.lit(0)
    return (
        edges.select(
            F.inline(
                F.array(
                    endpoint_struct("src", weight, zero),
                    endpoint_struct("dst", zero, weight),
                )
            )
        )
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each node's ``degrees`` and PageRank ``score``; the scores sum to 1.

    A node distributes its score over its outgoing edges in proportion to their ``weight``, while a
    dangling node distributes it uniformly over all nodes. To avoid an edge from every dangling node
    to every node, a virtual node with a null ID holds their total score and redistributes it.
    """
    edges = materialize(edges)
    nodes, node_count, dangling_count = materialize_with_metrics(
        degrees(edges), F.count("*"), F.count_if(F.col("outgoing") == 0)
    )
    uniform_prob = 1 / max(node_count, 1)
    transitions = materialize(_build_transition_matrix(edges, nodes, uniform_prob))

    initial_score = (
        F.when(F.col("node").isNull(), dangling_count).otherwise(1) * uniform_prob
    )
    scores = (
        transitions.select(F.col("dst").alias("node"))
        .distinct()
        .withColumn("score", initial_score)
    )
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores, F.col("src").eqNullSafe(F.col("node")))
            .select(
                F.col("dst").alias("node"),
                (F.col("share") * F.col("score")).alias("passed"),
            )
            .groupBy("node")
            .agg(
                ((1 - damping) * initial_score + damping * F.sum("passed")).alias(
                    "score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node")


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float
) -> DataFrame:
    """Return the transition probability (``share``) from ``src`` to ``dst``.

    The null node represents all dangling nodes.
    """
    edge_transitions = edges.join(nodes.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    dangling_transitions = nodes.select(
        F.col("node").alias("dst"), F.lit(uniform_prob).alias("share")
    )
    # Copy transitions into dangling nodes to the null node. With no dangling nodes, it gets zeros.
    dangling_share = F.when(F.col("outgoing") == 0, F.col("share")).otherwise(0.0)
    to_null_node = F.struct(F.lit(None).alias("dst"), dangling_share.alias("share"))
    return (
        edge_transitions.unionByName(dangling_transitions, allowMissingColumns=True)
        .join(nodes.withColumnRenamed("node", "dst"), "dst")
        .select("src", F.inline(F.array(F.struct("dst", "share"), to_null_node)))
        .groupBy("src", "dst")
        .agg(F.sum("share").alias("share"))
    )


def compute_hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` to each ``node`` reachable from any source ``node``.

    The breadth-first search scans ``edges`` once per level, so pass a materialized table.
    """
    visited = sources.select("node", F.lit(0).alias("hops"))
    level, discovered = 0, True
    while discovered:
        frontier = visited.filter(F.col("hops") == level).select(
            F.col("node").alias("src")
        )
        level += 1
        neighbours = edges.join(frontier, "src", "semi").select(
            F.col("dst").alias("node"), F.lit(level).alias("hops")
        )
        visited, discovered = materialize_with_metrics(
            visited.unionByName(neighbours)
            .groupBy("node")
            .agg(F.min("hops").alias("hops")),
            F.count_if(F.col("hops") == level),
        )
    return visited
