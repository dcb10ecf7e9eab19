"""Graph algorithms for account hierarchies and networks of arbitrary depth.

Each algorithm doubles the distance covered per iteration, so a chain of a million accounts takes
about twenty iterations. None enumerates all ancestors of a node or all pairs in a component.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
)

from cashloom.operators.joins import skew_aware_join
from cashloom.session import LoopState, materialize, materialize_with_metrics

# Sums keep accumulating around a cycle until it is detected, so use a wide type to avoid overflow.
_WIDE_DECIMAL = "decimal(38,2)"


def find_nearest_marked_ancestor(nodes: DataFrame) -> DataFrame:
    """Find the nearest marked ancestor of each (id, parent, marked) node, including itself.

    On success, ``outcome`` is ``found``, with the ``ancestor`` and its distance in ``hops``.
    Otherwise it is ``top`` (unmarked root), ``dangling`` (missing parent) or ``ring`` (cycle).
    """
    paths = nodes.selectExpr(
        "id",
        "IF(marked OR parent IS NULL, id, parent) AS at",
        "IF(marked, 0L, 1L) AS hops",
        "CASE WHEN marked THEN 'found' WHEN parent IS NULL THEN 'top' END AS outcome",
    )
    # Only iterate over the internal nodes that an unresolved path passes through.
    internal_ids = paths.filter("outcome IS NULL").selectExpr("at AS id").distinct()
    internal = paths.join(internal_ids, "id", "left_semi")
    loop, prev_unresolved = LoopState(), None
    while True:
        internal, counts = materialize_with_metrics(
            _extend_walks(internal, internal),
            loop.replace,
            walking=count_if(isnull("outcome")),
        )
        # If an iteration resolves no paths, all remaining paths lead into cycles.
        if counts["walking"] in (0, prev_unresolved):
            break
        prev_unresolved = counts["walking"]
    return _extend_walks(paths, internal).selectExpr(
        "id",
        "IF(outcome = 'found', at, NULL) AS ancestor",
        "IF(outcome = 'found', hops, NULL) AS hops",
        "coalesce(outcome, 'ring') AS outcome",
    )


def _extend_walks(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    lookup = next_paths.selectExpr("id AS at", "struct(at, hops, outcome) AS ahead")
    step = """CASE WHEN outcome IS NOT NULL THEN struct(at, hops, outcome)
                   WHEN ahead IS NULL THEN struct(at, hops, 'dangling' AS outcome)
                   ELSE struct(ahead.at AS at, hops + ahead.hops AS hops, ahead.outcome AS outcome)
              END AS walk"""
    return (
        skew_aware_join(paths, lookup, "at")
        .selectExpr("id", step)
        .select("id", "walk.*")
    )


def with_subtree_sums(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add ``total_<column>``, the inclusive subtree sum, to (id, parent, *value_cols) nodes.

    Each node is counted once, so every node in a cycle gets the sum of the cycle and its subtrees.
    """
    parents = nodes.selectExpr("parent AS id", "true AS is_parent").distinct()
    nodes = materialize(nodes.join(parents, "id", "left"))
    # Pre-aggregate leaves into their parents to reduce the number of nodes to iterate over.
    internal_nodes = (
        nodes.filter("is_parent OR parent IS NOT NULL")
        .groupBy(expr("IF(is_parent, id, parent)").alias("id"))
        .agg(
            expr("max(IF(is_parent, parent, NULL)) AS up"),
            *(F.sum(name).cast(_WIDE_DECIMAL).alias(name) for name in value_cols),
        )
    )
    state = internal_nodes.withColumns(
        {"own": struct(*value_cols), "lowest": col("id")}
    )
    loop, prev_reached = LoopState(), None
    while True:
        state, counts = materialize_with_metrics(
            _double_pointers(state, value_cols),
            loop.replace,
            moving=count("up"),
            reached=count_if("reached"),
            relabelled=count_if("relabelled"),
        )
        only_cycles_remain = (
            counts["reached"] == prev_reached and counts["relabelled"] == 0
        )
        if counts["moving"] == 0 or only_cycles_remain:
            break
        prev_reached = counts["reached"]

    cycle_sums = (
        state.filter("up IS NOT NULL")
        .groupBy("ring")
        .agg(*(F.sum(f"own.{name}").alias(f"ring_{name}") for name in value_cols))
    )
    subtree_sums = skew_aware_join(state, cycle_sums, "ring").selectExpr(
        "id",
        *(
            f"IF(reached AND up IS NOT NULL, ring_{n}, {n}) AS total_{n}"
            for n in value_cols
        ),
    )
    return (
        nodes.join(subtree_sums, "id", "left")
        .withColumns(
            {f"total_{name}": coalesce(f"total_{name}", name) for name in value_cols}
        )
        .drop("is_parent")
    )


def _double_pointers(state: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Run one pointer-doubling step, extending the sums and ``up`` pointers from d to 2d levels.

    At convergence, only nodes in cycles are still ``reached`` by a pointer. ``lowest``, the
    minimum id on the upward path, labels the cycle (``ring``) that a pointer has entered.
    """
    ancestors = state.selectExpr("id AS up", "up AS next_up", "lowest AS next_lowest")
    descendant_sums = state.groupBy(col("up").alias("id")).agg(
        struct(*(F.sum(name).alias(name) for name in value_cols)).alias("below")
    )
    return skew_aware_join(
        state.join(descendant_sums, "id", "left"), ancestors, "up"
    ).selectExpr(
        "id",
        "own",
        "next_up AS up",
        *(f"coalesce({name} + below.{name}, {name}) AS {name}" for name in value_cols),
        "below IS NOT NULL AS reached",
        "least(lowest, next_lowest) AS lowest",
        "next_lowest AS ring",
        "next_up IS NOT NULL AND next_lowest < lowest AS relabelled",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) rows for (a, b) edges, labelling each component by its minimum id.

    The minimum node of each component is omitted. Uses the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
    never increases the number of edges.
    """
    edges = materialize(
        links.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    loop = LoopState()
    while True:
        large_star = skew_aware_join(
            edges, _find_min_neighbours(edges, "low"), "low"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = skew_aware_join(
            large_star, _find_min_neighbours(large_star, "high"), "high"
        ).selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low > lowest AS moved",
        )
        edges, counts = materialize_with_metrics(
            small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved")),
            loop.replace,
            moved=count_if("moved"),
        )
        if counts["moved"] == 0:
            return edges.selectExpr("high AS id", "low AS component")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
