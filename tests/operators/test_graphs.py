from random import Random

import pytest

from cashloom.operators import graphs
from tests.support.tables import make_df, rows

ParentMap = dict[int, int | None]


def generate_parent_map() -> ParentMap:
    """Generate a deep chain, cycles of several sizes, and attached or orphaned branches."""
    rng = Random(3)
    ids = rng.sample(range(-500, 500), 400)
    parents: ParentMap = dict(zip(ids[:70], [None, *ids]))
    for size in (1, 2, 8, 37):
        cycle = ids[len(parents) : len(parents) + size]
        parents |= dict(zip(cycle, [*cycle[1:], cycle[0]]))
    for node in ids[len(parents) :]:
        parents[node] = rng.choice([*parents, *[ids[0]] * 50, 9999, None])
    return parents | {600: 9999, 601: 600}


def get_ancestor_path(parents: ParentMap, node: int | None) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


GRAPH_CASES = {"mixed": generate_parent_map(), "flat": {1: None, 2: None}, "empty": {}}


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_nearest_marked_ancestor_matches_parent_traversal(spark, parents):
    marked = {node for node in parents if node % 61 == 1}
    expected = []
    for node in sorted(parents):
        path = get_ancestor_path(parents, node)
        matches = [
            (ancestor, hops, "found")
            for hops, ancestor in enumerate(path)
            if ancestor in marked
        ]
        last_parent = parents[path[-1]]
        stop_reason = (
            "top"
            if last_parent is None
            else "ring" if last_parent in parents else "dangling"
        )
        expected.append((node, *(matches[0] if matches else (None, None, stop_reason))))

    nodes = [(node, parent, node in marked) for node, parent in parents.items()]
    result = graphs.find_nearest_marked_ancestor(
        make_df(spark, "id bigint, parent bigint, marked boolean", nodes)
    )
    assert rows(result) == expected


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_subtree_sums_count_each_node_once(spark, parents):
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            expected[ancestor] += node

    nodes = [(node, parent, node) for node, parent in parents.items()]
    result = graphs.with_subtree_sums(
        make_df(spark, "id int, parent int, debt int", nodes), ["debt"]
    )
    assert rows(result, "id", "total_debt") == sorted(expected.items())


def test_connected_components_match_naive_union_find(spark):
    edges = [
        (node, parent)
        for node, parent in generate_parent_map().items()
        if parent is not None
    ]
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )

    assert (
        rows(graphs.connected_components(make_df(spark, "a int, b int", edges * 2)))
        == expected
    )


def test_self_loop_produces_no_components(spark):
    assert (
        rows(graphs.connected_components(make_df(spark, "a int, b int", [(1, 1)])))
        == []
    )


def test_long_chain_forms_single_component(spark):
    # Permute the ids so that adjacent nodes in the chain do not have consecutive ids.
    edges = spark.range(10_000).selectExpr(
        "id * 7919 % 10007 AS a", "(id + 1) * 7919 % 10007 AS b"
    )
    assert rows(graphs.connected_components(edges).groupBy("component").count()) == [
        (0, 10_000)
    ]
