"""Algorithms on directed graphs given as distinct (``source``, ``target``) edges.

Each iteration is a join and an aggregation, materialized to shared storage to truncate lineage,
so a lost executor costs at most one iteration. Only counts and sums are collected to the driver.
Joins are salted on high-degree nodes, and no algorithm limits depth or degree.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.skew import (
    JoinSalter,
    grid_join,
    lookup_join,
    summary_join,
    estimate_task_count,
)
from shelfstream.workspace import (
    IterationMaterializer,
    cached,
    materialize,
    materialize_measured,
)

# Materialize the accumulated union after this many iterations to keep query plans small.
_STEPS_PER_FOLD = 16
_BEST_BY_ROUTE = "struct(length + best.hops AS hops, best.goal)"


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``depth`` from each ``source`` to every other reachable ``target``.

    Each iteration extends the longest known paths. While paths stay sparse, all known paths are
    used as extensions and the search depth doubles, so a long chain takes few iterations. Around
    high-degree nodes that would multiply the work, so the extensions stay short. Each iteration
    materializes only its new paths.
    """
    direct_paths = edges.filter("source != target").withColumn("depth", F.lit(1))
    new_paths, metrics = materialize_measured(direct_paths)
    edge_count = path_count = frontier_count = metrics["rows"]
    paths = new_paths
    extensions = new_paths
    extension_depth = 1
    search_depth = 1
    while frontier_count:
        if path_count <= search_depth * edge_count:
            extensions, extension_depth = paths, search_depth
        frontier = new_paths.filter(f"depth = {search_depth}").selectExpr(
            "source", "target AS via"
        )
        suffixes = extensions.selectExpr(
            "source AS via", "target", f"depth + {search_depth} AS depth"
        )
        candidates = grid_join(frontier, suffixes, ["via"], path_count).filter(
            "source != target"
        )
        known_paths = summary_join(
            paths, frontier.select("source").distinct(), ["source"], "left_semi"
        )
        search_depth += extension_depth
        new_paths, metrics = materialize_measured(
            candidates.groupBy("source", "target")
            .agg(F.expr("min(depth) AS depth"))
            .join(known_paths, ["source", "target"], "left_anti"),
            open_ends=F.expr(f"count_if(depth = {search_depth})"),
        )
        paths = paths.unionByName(new_paths)
        path_count = path_count + metrics["rows"]
        frontier_count = metrics["open_ends"]
    return paths


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest ``goal`` and its ``hops`` for each non-goal ``node`` that can reach one.

    ``goals`` must have distinct ``node`` values. Ties go to the smallest goal. Chains of nodes
    with out-degree 1 are first compressed into single weighted edges, so long chains take few
    iterations. Goals then propagate backwards along the remaining edges, and each iteration
    materializes only its frontier.
    """
    edges, metrics = materialize_measured(edges)
    edge_count = metrics["rows"]
    non_goal_edges = lookup_join(
        edges, goals.selectExpr("node AS source"), ["source"], "left_anti", edge_count
    )
    out_degrees = non_goal_edges.groupBy("source").agg(
        F.expr("min(target) AS target"), F.expr("count(*) AS n")
    )
    chain_edges = materialize(out_degrees.filter("n = 1").drop("n"))
    chains = _find_chain_ends(chain_edges, edge_count)

    branch_edges = lookup_join(
        non_goal_edges,
        chain_edges.select("source"),
        ["source"],
        "left_anti",
        edge_count,
    )
    chain_ends = chains.selectExpr("source AS target", "target AS last", "length")
    weighted_edges = lookup_join(
        branch_edges, chain_ends, ["target"], "left", edge_count
    ).selectExpr(
        "source",
        "coalesce(last, target) AS target",
        "1 + coalesce(length, 0) AS length",
    )
    nearest_goals = _propagate_goals(weighted_edges, goals)
    chain_goals = lookup_join(chains, nearest_goals, ["target"], size=edge_count)
    return (
        nearest_goals.filter("best.hops > 0")
        .union(chain_goals.selectExpr("source", _BEST_BY_ROUTE))
        .selectExpr("target AS node", "best.goal", "int(best.hops) AS hops")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its connected ``component``.

    Edge direction and self-loops are ignored. Every node merges into the minimum of itself and its
    neighbors, and the graph is contracted until no edges remain. Ordering by node ID collapses a
    star or a dense subgraph at once, but not a chain. Every third iteration therefore orders by a
    reseeded hash, which shrinks any graph by a constant factor on average (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The partition count shrinks with the
    graph.
    """
    edges, metrics = materialize_measured(_symmetrize_edges(edges))
    contractions = []
    for iteration in count():
        edge_count = metrics["rows"]
        num_partitions = estimate_task_count(edges.sparkSession, edge_count)
        edges = edges.coalesce(num_partitions)
        min_priority_sql = f"least({_node_priority_sql('source', iteration)}, {_node_priority_sql('target', iteration)})"
        assignments = materialize(
            edges.groupBy(F.expr("source AS node"))
            .agg(F.expr(f"min({min_priority_sql}).node AS component"))
            .coalesce(num_partitions)
        )
        contractions.append((assignments, edge_count))
        # Relabeling duplicates many of a hub's edges, and salting cannot split identical rows.
        source_relabeled = _relabel(
            edges, assignments, "source", JoinSalter(edges, ["source"], edge_count)
        ).distinct()
        contracted = _relabel(
            source_relabeled,
            assignments,
            "target",
            JoinSalter(edges, ["target"], edge_count),
        )
        edges, metrics = materialize_measured(
            _symmetrize_edges(contracted).coalesce(num_partitions)
        )
        if not metrics["rows"]:
            break
    labels, _ = contractions.pop()
    for assignments, edge_count in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(
            assignments, final_labels, ["component"], "left", edge_count
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``in_links``, ``out_links`` and PageRank ``score``.

    Scores sum to 1. Dangling nodes distribute their score evenly over all nodes. Each score is
    therefore a uniform base score plus contributions from incoming edges, and only the
    contributions are iterated.
    """
    node_count = max(nodes.count(), 1)
    edges, metrics = materialize_measured(edges)
    out_links = edges.groupBy("source").agg(F.expr("count(*) AS out_links"))
    salter = JoinSalter(edges, ["source"], metrics["rows"])
    join_keys = ["source", *salter.columns]
    links = materialize(salter.split(edges).join(salter.copy(out_links), join_keys))

    base_score = 1 / node_count
    contributions = edges.selectExpr(
        "target AS source", "0D AS inflow", "0L AS in_links"
    ).limit(0)
    # Partition and sort the edges by the join keys once to avoid a shuffle and sort per iteration.
    num_partitions = estimate_task_count(edges.sparkSession, metrics["rows"])
    materializer = IterationMaterializer()
    with cached(
        links.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as links:
        for _ in range(iterations):
            contribution_sql = (
                f"({base_score!r}D + {damping!r}D * coalesce(inflow, 0)) / out_links"
            )
            with materializer.next():
                contributions, metrics = materialize_measured(
                    links.join(salter.copy(contributions), join_keys, "left")
                    .groupBy("target")
                    .agg(
                        F.expr(f"sum({contribution_sql}) AS inflow"),
                        F.expr("count(*) AS in_links"),
                    )
                    .withColumnRenamed("target", "source"),
                    passed=F.expr("coalesce(sum(inflow), 0)"),
                )
            base_score = (1 - damping * metrics["passed"]) / node_count

    return (
        nodes.selectExpr("node AS source")
        .join(contributions, "source", "left")
        .join(out_links, "source", "left")
        .selectExpr(
            "source AS node",
            "coalesce(in_links, 0) AS in_links",
            "coalesce(out_links, 0) AS out_links",
            f"{base_score!r}D + {damping!r}D * coalesce(inflow, 0) AS score",
        )
    )


def _find_chain_ends(chain_edges: DataFrame, size: int) -> DataFrame:
    """Return the final ``target`` and the ``length`` of the chain starting at each ``source``.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved chains. Every
    suffix of a chain is also a chain, so once an iteration resolves none, the remaining chains
    lead into cycles and are dropped.
    """
    chain_nodes = chain_edges.selectExpr("source AS target", "true AS goes_on")
    chains = lookup_join(chain_edges, chain_nodes, ["target"], "left", size).selectExpr(
        "source", "target", "1L AS length", "goes_on IS NULL AS ended"
    )
    resolved = chains.limit(0)
    while True:
        chains, metrics = materialize_measured(chains, ended=F.expr("count_if(ended)"))
        suffixes = resolved.union(chains).toDF("target", "further", "extra", "ended")
        resolved = resolved.union(chains.filter("ended"))
        if metrics["ended"] in (0, metrics["rows"]):
            return resolved.drop("ended")
        unresolved = chains.filter("NOT ended").drop("ended")
        chains = lookup_join(
            unresolved, suffixes, ["target"], size=metrics["rows"]
        ).selectExpr("source", "further AS target", "length + extra AS length", "ended")


def _propagate_goals(weighted_edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return each goal and each node that can reach one as ``target``, with its ``best`` goal.

    The frontier holds the nodes whose best goal just improved; only their incoming edges are
    relaxed in the next iteration.
    """
    weighted_edges, metrics = materialize_measured(weighted_edges.distinct())
    salter = JoinSalter(weighted_edges, ["target"], metrics["rows"])
    weighted_edges = salter.split(weighted_edges)
    join_keys = ["target", *salter.columns]
    frontier = initial_frontier = goals.selectExpr(
        "node AS target", "struct(0L AS hops, node AS goal) AS best"
    )
    visited = frontier.limit(0)
    best_agg = F.expr("min(best) AS best")
    for iteration in count(1):
        relaxed = weighted_edges.join(salter.copy(frontier), join_keys).selectExpr(
            "source", _BEST_BY_ROUTE
        )
        candidates, metrics = materialize_measured(
            relaxed.toDF("target", "best").groupBy("target").agg(best_agg)
        )
        if not metrics["rows"]:
            break
        unimproved = (
            visited.toDF("target", "held")
            .join(candidates, "target")
            .filter("held <= best")
        )
        frontier = candidates.join(unimproved.select("target"), "target", "left_anti")
        visited = visited.union(candidates)
        if iteration % _STEPS_PER_FOLD == 0:
            visited = materialize(visited.groupBy("target").agg(best_agg))
    return visited.groupBy("target").agg(best_agg).union(initial_frontier)


def _node_priority_sql(node: str, iteration: int) -> str:
    priority_sql = f"xxhash64({node}, {iteration})" if iteration % 3 == 2 else "0"
    return f"struct({priority_sql} AS draw, {node} AS node)"


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge_sql = "struct(target AS source, source AS target)"
    non_loop_edges = edges.filter("source != target")
    return non_loop_edges.selectExpr(
        f"inline(array(struct(source, target), {reversed_edge_sql}))"
    ).distinct()


def _relabel(
    edges: DataFrame, labels: DataFrame, end: str, salter: JoinSalter
) -> DataFrame:
    """Replace the endpoint in column ``end`` of every edge with that node's ``component``."""
    salted_labels = salter.copy(labels.withColumnRenamed("node", end))
    joined = salter.split(edges).join(salted_labels, [end, *salter.columns])
    return joined.drop(end, *salter.columns).withColumnRenamed("component", end)
