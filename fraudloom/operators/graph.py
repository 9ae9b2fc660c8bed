"""Graph operators for nodes linked by a shared token, such as a passport or a phone number.

The input `links` contains distinct (`node`, `token`) rows. Nodes that share a token are never
joined pairwise, so cost stays linear even for a token shared by a third of all nodes. Each
iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.storage.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest chain's length.
    """
    token_roots = links.groupBy("token").agg(F.min("node").alias("root"))
    edges = lookup(
        links, token_roots, ["token"], "inner", where=F.col("node") > F.col("root")
    )
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the `root` and `size` of each node's component. Isolated nodes form singletons."""
    roots = connected_components(links)
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    return lookup(with_root(nodes, roots), sizes, ["root"]).fillna({"size": 1})


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its `distance` for each `node`, using the minimum on ties.

    Unreachable nodes are omitted. Runs a multi-source breadth-first search that computes each
    level from the previous one with two joins.
    """
    shared_tokens = links.groupBy("token").count().filter(F.col("count") > 1)
    links = materialize(lookup(links, shared_tokens, ["token"], "semi"))

    def propagate_sources(frontier: DataFrame, from_col: str, to_col: str) -> DataFrame:
        joined = lookup(links, frontier, [from_col], "inner")
        return joined.groupBy(to_col).agg(F.min("source").alias("source"))

    levels = [
        materialize(sources.select("node", F.col("node").alias("source")).distinct())
    ]
    while not levels[-1].isEmpty():
        neighbours = propagate_sources(
            propagate_sources(levels[-1], "node", "token"), "token", "node"
        )
        # The graph is undirected, so any visited neighbour must be in the last two levels.
        levels.append(
            materialize(neighbours.join(union_by_name(levels[-2:]), "node", "anti"))
        )
    return union_by_name(
        level.withColumn("distance", F.lit(depth)) for depth, level in enumerate(levels)
    )


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's `root` from `connected_components`, defaulting to the node itself."""
    return lookup(nodes, roots, ["node"]).withColumn("root", F.coalesce("root", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, _find_min_neighbours(edges), ["node"], "inner")
        .select(child_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()
