"""Group linked rows into duplicate clusters using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.operators.skew import salted_lookup, with_salted_group_aggregates
from rinkline.sources.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `id` with the smallest id reachable from it as `component`.

    The smallest id of each component is omitted. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    the graph is a star forest, which takes a logarithmic number of iterations even on a long chain.
    """
    edges = stage(_canonicalize_edges(edges), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges.toDF("id", "component")


def assign_duplicate_clusters(
    members: DataFrame, link_counts: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate link counts and clusters from representatives to exact duplicates, returning `id`, `n_links` and `class_id`.

    `members` has the columns `id`, `representative` and `copies`. `link_counts` (`id`, `links`) and `components` cover
    representatives only.
    """
    representatives = link_counts.join(components, "id", "left").withColumnRenamed(
        "id", "representative"
    )
    return salted_lookup(
        members.select("id", "representative", "copies"),
        representatives,
        ["representative"],
        "id",
    ).select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "representative").alias("class_id"),
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    return non_loop_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = with_salted_group_aggregates(
        _symmetrize_edges(edges), ["node"], "other", smallest=F.min("other")
    )
    return neighbours.filter("other > node").selectExpr(
        "other AS node", "least(node, smallest) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_salted_group_aggregates(
        edges, ["node"], "other", smallest=F.min("other")
    )
    return _canonicalize_edges(
        smaller_neighbours.selectExpr("if(other = smallest, node, other)", "smallest")
    )
