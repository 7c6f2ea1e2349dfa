"""Graph algorithms implemented as iterative joins.

Each iteration's state is materialized to truncate lineage and survive executor loss. Joins use
``skew_aware_join``, so a hub with a third of all edges is not processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    when,
    zeroifnull,
)

from tallyline.operators.skew import (
    IterativeLookupJoin,
    fits_broadcast,
    limit_partitions,
    skew_aware_join,
    semi_join,
    add_preceding_value,
)
from tallyline.scratch import IterationState, materialize, materialize_measuring

# Pointer jumps through a broadcast table need no shuffle, so run several between writes.
_BROADCAST_JUMPS = 5

# A traversal that has not converged after this many steps uses pointer jumping on long chains.
STEPS_PER_POINTER_JUMP = 8

# Sentinel arrival index for seeds; sorts before every transaction index.
_SEED_TX_INDEX = -(2**63)


def resolve_chain_ends(links: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Resolve chain ends by pointer jumping, in O(log n) steps for a longest chain of n nodes.

    ``links`` has a unique ``node``, its successor ``next`` (null at a chain's end), and an
    arbitrary value ``last``. It must be acyclic. Each node gets the ``last`` of its chain's final
    node, and in ``hops`` the number of nodes on the path to it, inclusive. Other columns are kept.
    Resolved rows are not rewritten. ``max_rows`` is an upper bound on the row count of ``links``.
    """
    initial = limit_partitions(links.withColumn("hops", lit(1)), max_rows)
    counts = array(count("*"), count("next"))
    state, (node_count, remaining) = materialize_measuring(initial, counts)
    resolved = state.filter("next IS NULL")
    while remaining:
        pending = state.filter("next IS NOT NULL")
        successors = resolved.unionByName(pending).selectExpr(
            "node next", "struct(next, last, hops) to"
        )
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(successors) else 1):
            jump_columns = {
                "next": col("to.next"),
                "last": coalesce("to.last", "last"),
                "hops": col("hops") + zeroifnull("to.hops"),
            }
            joined = skew_aware_join(
                pending, successors, "next", "left", spread_by="node"
            )
            pending = joined.withColumns(jump_columns).drop("to")
        state, remaining = materialize_measuring(
            limit_partitions(pending, 2 * node_count), count("next")
        )
        resolved = resolved.unionByName(state.filter("next IS NULL"))
    return resolved.drop("next")


def connected_components(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Label each ``node`` of undirected edges ``(a, b)`` with the minimum node of its ``component``.

    Each iteration contracts every node into its smallest neighbour, and the edges between the
    merged groups form the next, smaller graph. The node count at least halves every two iterations.
    ``max_edges`` is an upper bound on the number of edges.
    """
    pairs, edge_count = _materialize_ordered_pairs(edges, max_edges)
    components = None
    while True:
        parent_links = (
            pairs.selectExpr("stack(2, high, low, low, NULL) AS (node, next)")
            .groupBy("node")
            .agg(F.min("next").alias("next"))
        )
        roots = resolve_chain_ends(
            parent_links.withColumn("last", col("node")), 2 * edge_count
        )
        if components is None:
            components = roots.selectExpr("node", "last AS component")
        else:
            merged = roots.selectExpr("node AS component", "last")
            joined = skew_aware_join(
                components, merged, "component", "left", spread_by="node"
            )
            components = joined.selectExpr(
                "node", "coalesce(last, component) AS component"
            )

        contracted = pairs
        for join_key, other_key, alias in (("low", "high", "a"), ("high", "low", "b")):
            root_lookup = roots.selectExpr(f"node AS {join_key}", f"last AS {alias}")
            contracted = skew_aware_join(
                contracted, root_lookup, join_key, spread_by=other_key, keys_from=pairs
            )
        pairs, edge_count = _materialize_ordered_pairs(contracted, edge_count)
        if not edge_count:
            return components


def find_earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find the earliest arrival at each node, traversing edges from the seeds in ledger order.

    An edge is used only if its source was reached at a smaller index. Each step expands the
    frontier of nodes that were newly reached or reached sooner, and writes only improved arrivals.
    Every few steps, edges that cannot improve an arrival are pruned and chains are traversed by
    pointer jumping.

    Args:
        edges: A materialized table of ``source``, ``ts`` and unique (``target``, ``tx_index``).
        seeds: A materialized table of ``node``, with the ``root`` and starting ``depth`` to
            propagate.

    Returns:
        ``node``, ``root`` and ``depth`` of seeds and reached nodes, the latter with the
        ``tx_index``, ``ts`` and ``parent`` of their arrival.
    """
    edges = edges.filter("source <> target")
    edges = edges.selectExpr("target AS node", "tx_index", "ts", "source AS parent")
    seed_arrivals = seeds.select("node", lit(_SEED_TX_INDEX).alias("tx_index"))
    arrivals = frontier = edges.limit(0).unionByName(
        seed_arrivals, allowMissingColumns=True
    )
    # Pointer jumping scans all edges, so start with it only if they are small enough to broadcast.
    use_pointer_jumping = fits_broadcast(edges)
    while True:
        with IterativeLookupJoin(edges, "parent", spread_by="tx_index") as out_edges:
            for step in range(STEPS_PER_POINTER_JUMP):
                if use_pointer_jumping and not step:
                    candidates = _find_reachable_chain_edges(edges, arrivals)
                else:
                    candidates = out_edges.join(_as_parent_arrivals(frontier)).filter(
                        "entered < tx_index"
                    )
                frontier, frontier_size = _improvements(
                    candidates.drop("entered"), arrivals
                )
                if not frontier_size:
                    return _add_root_seeds(_get_earliest_per_node(arrivals), seeds)
                arrivals = arrivals.unionByName(frontier)
        arrivals = materialize(_get_earliest_per_node(arrivals))
        edges = materialize(_filter_improving_edges(edges, arrivals))
        use_pointer_jumping = True


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute PageRank and node degrees over distinct directed edges ``(source, target)``.

    The scores of dangling nodes (no outgoing edges) are redistributed evenly among all nodes.
    """
    edges = materialize(edges)
    nodes, node_count = materialize_measuring(
        edges.selectExpr("stack(2, source, true, target, false) AS (node, outgoing)")
        .groupBy("node")
        .agg(
            count_if(~col("outgoing")).alias("in_degree"),
            count_if("outgoing").alias("out_degree"),
        ),
        count("*"),
    )
    node_count = max(node_count, 1)
    dangling_mass_expr = zeroifnull(F.sum(when(col("out_degree") == 0, col("score"))))

    state = IterationState()
    scores, dangling_mass = state.advance(
        nodes.withColumn("score", lit(1 / node_count)), dangling_mass_expr
    )
    with IterativeLookupJoin(edges, "source", spread_by="target") as out_edges:
        for _ in range(iterations):
            contributions = scores.filter("out_degree > 0").selectExpr(
                "node AS source", "score / out_degree AS inherited"
            )
            baseline = (1 - damping + damping * dangling_mass) / node_count
            next_scores = (
                out_edges.join(contributions)
                .selectExpr("target AS node", "inherited")
                .unionByName(nodes, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("in_degree").alias("in_degree"),
                    F.max("out_degree").alias("out_degree"),
                    (baseline + damping * zeroifnull(F.sum("inherited"))).alias(
                        "score"
                    ),
                )
            )
            scores, dangling_mass = state.advance(next_scores, dangling_mass_expr)
    return scores


def _materialize_ordered_pairs(
    edges: DataFrame, max_edges: int | None
) -> tuple[DataFrame, int]:
    pairs = (
        edges.filter("a <> b")
        .selectExpr("least(a, b) low", "greatest(a, b) high")
        .distinct()
    )
    return materialize_measuring(limit_partitions(pairs, max_edges), count("*"))


def _as_parent_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.selectExpr("node AS parent", "tx_index AS entered")


def _get_earliest_per_node(arrivals: DataFrame, *also: Column) -> DataFrame:
    earliest = (
        min_by(name, "tx_index").alias(name) for name in ("tx_index", "ts", "parent")
    )
    return arrivals.groupBy("node").agg(*earliest, *also)


def _filter_improving_edges(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        edges, arrivals.selectExpr("node", "tx_index AS known"), "node", "left"
    )
    return joined.filter("known IS NULL OR tx_index < known").drop("known")


def _improvements(offers: DataFrame, arrivals: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the earliest candidates per node that improve on ``arrivals``."""
    if not fits_broadcast(arrivals):
        offers = materialize(_get_earliest_per_node(offers))
        arrivals = semi_join(arrivals, offers.select("node"))
    known_arrivals = arrivals.selectExpr("node", "tx_index AS known")
    combined = offers.unionByName(known_arrivals, allowMissingColumns=True)
    earliest = _get_earliest_per_node(combined, F.min("known").alias("known"))
    improved = earliest.filter("known IS NULL OR tx_index < known").drop("known")
    return materialize_measuring(improved, count("*"))


def _find_reachable_chain_edges(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Find edges on chains that start with an edge whose source was reached at a smaller index.

    An edge is traversable if the previous inbound edge of its source is. These links are resolved
    by pointer jumping, after pruning edges with neither an earlier arrival nor an earlier inbound
    edge at their source.
    """
    joined = skew_aware_join(edges, _as_parent_arrivals(arrivals), "parent", "left")
    flagged = joined.withColumn("last", expr("coalesce(entered < tx_index, false)"))
    candidates = _add_previous_inbound_edge(flagged, edges).filter(
        "last OR way_in IS NOT NULL"
    )
    links = _add_previous_inbound_edge(candidates.drop("way_in"), edges).selectExpr(
        "struct(tx_index, node) AS node",
        "IF(last OR way_in IS NULL, NULL, struct(way_in AS tx_index, parent AS node)) AS next",
        "last",
        "ts",
        "parent",
    )
    return resolve_chain_ends(links).filter("last").select("node.*", "ts", "parent")


def _add_previous_inbound_edge(
    edges: DataFrame, size_reference: DataFrame
) -> DataFrame:
    """Add ``way_in``, the index of the latest earlier edge into each edge's source."""
    edges = edges if fits_broadcast(size_reference) else materialize(edges)
    endpoints = edges.selectExpr(
        "*", "stack(2, node, tx_index, parent, NULL) AS (at, entering)"
    )
    linked = add_preceding_value(
        endpoints, "way_in", "entering", "tx_index", ["at"], sized_like=size_reference
    )
    return linked.filter("entering IS NULL").drop("at", "entering")


def _add_root_seeds(arrivals: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` by tracing each node back through its parents to a seed."""
    seed_links = seeds.selectExpr("node", "struct(root, depth) AS last")
    links = arrivals.filter("parent IS NOT NULL").unionByName(
        seed_links, allowMissingColumns=True
    )
    return resolve_chain_ends(links.withColumn("next", col("parent"))).selectExpr(
        "node",
        "tx_index",
        "ts",
        "parent",
        "last.root",
        "last.depth + hops - 1 AS depth",
    )
