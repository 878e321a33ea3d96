"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from stargauge.functions.ratings import is_complete
from stargauge.operators.lookup import HotKeyProfile, lookup
from stargauge.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each iteration merges every node into the node
    with the lowest random priority within two hops. The graph shrinks by a constant factor in
    expectation, so even long paths converge in a logarithmic number of iterations. Adjacency
    lists are never collected into a single task.
    """
    with Scratch(edges.sparkSession) as scratch:
        leader_mappings = []
        edges = scratch.keep(_normalize_edges(edges))
        while not edges.isEmpty():
            leader_mappings.append(
                scratch.keep(_choose_leaders(edges, seed=len(leader_mappings)))
            )
            edges = scratch.keep(_contract_edges(edges, leader_mappings[-1]))

        labels = leader_mappings.pop() if leader_mappings else edges
        for mapping in reversed(leader_mappings):
            resolved = lookup(mapping, labels.toDF("leader", "component"), "leader")
            labels = scratch.keep(
                resolved.selectExpr("node", "coalesce(component, leader) AS leader")
            )
        return materialize(labels.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_priority(candidates: DataFrame) -> DataFrame:
        leader_expr = expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
        return candidates.groupBy("node").agg(leader_expr)

    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop = select_min_priority(
        directed_edges.selectExpr("node", "explode(array(node, neighbour)) AS leader")
    )
    return select_min_priority(
        lookup(directed_edges, one_hop.toDF("neighbour", "leader"), "neighbour")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    profile = HotKeyProfile(edges)
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            census=profile,
        )
    return _normalize_edges(edges.selectExpr("leader_a AS a", "leader_b AS b"))


def summarize_rating_components(ratings: DataFrame) -> DataFrame:
    """Count the users, items and ratings in each connected component of the user-item graph.

    Each user is first contracted into one of their items, which leaves an item-only graph.
    """
    pairs = ratings.filter(is_complete()).select("user_id", "item_id")
    users = materialize(pairs.groupBy("user_id").agg(F.min("item_id").alias("anchor")))
    item_edges = lookup(pairs, users.select("user_id", "anchor"), "user_id")
    labels = connected_components(item_edges.selectExpr("item_id AS a", "anchor AS b"))

    items = (
        pairs.selectExpr("item_id AS node", "0 AS n_users", "1 AS n_ratings")
        .unionByName(
            users.selectExpr("anchor AS node", "1 AS n_users", "0 AS n_ratings")
        )
        .groupBy("node")
        .agg(F.sum("n_users").alias("n_users"), F.sum("n_ratings").alias("n_ratings"))
    )
    return (
        items.join(labels, "node", "left")
        .groupBy(coalesce("component", "node").alias("component"))
        .agg(
            F.min("node").alias("min_item_id"),
            F.sum("n_users").alias("n_users"),
            count("*").alias("n_items"),
            F.sum("n_ratings").alias("n_ratings"),
        )
        .drop("component")
    )
