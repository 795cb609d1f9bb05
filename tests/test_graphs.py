import random
from itertools import pairwise, product

from tests.support import to_multiset, table
from wavetally.operators.graphs import connected_components, resolve_roots
from wavetally.operators.similarity import within_one_edit


def test_resolve_roots_finds_roots_and_detects_cycles(spark):
    rng = random.Random(4)
    parents = {node: rng.randrange(220) for node in range(200)}
    parents |= dict(pairwise(range(1000, 1300)))
    parents |= dict(pairwise([*range(2000, 2040), 2008]))
    expected = []
    for start in parents:
        path = [start]
        while path[-1] in parents and path[-1] not in path[:-1]:
            path.append(parents[path[-1]])
        has_cycle = path[-1] in parents
        expected.append(
            (start, None, None) if has_cycle else (start, path[-1], len(path) - 1)
        )

    edges_df = table(spark, "node bigint, parent bigint", parents.items())
    assert to_multiset(resolve_roots(edges_df)) == to_multiset(expected)


def test_connected_components_are_labelled_by_minimum_node_id(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    edges += pairwise(rng.sample(range(1000, 1200), 200))
    edges += [(5000, leaf) for leaf in range(4900, 5100)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    result_df = connected_components(
        table(spark, "node bigint, other bigint", [*edges, (1, None)])
    )
    assert to_multiset(result_df) == to_multiset(
        (n, min(members)) for n, members in components.items() if n != min(members)
    )


def test_empty_graph_returns_no_rows(spark):
    assert resolve_roots(table(spark, "node bigint, parent bigint", [])).isEmpty()
    assert connected_components(table(spark, "node bigint, other bigint", [])).isEmpty()


def test_finds_all_pairs_within_edit_distance_one(spark):
    alphabet = "až😀"
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product(alphabet, repeat=length)
    ]
    expected = {
        (word, edited)
        for word in words
        for position in range(len(word) + 1)
        for delete_count, insertion in product((0, 1), ["", *alphabet])
        if (edited := word[:position] + insertion + word[position + delete_count :])
        in words
    }
    left_df, right_df = (
        table(spark, f"{name} string", zip([*words, "až", None])) for name in "ab"
    )
    assert to_multiset(within_one_edit(left_df, right_df, "a", "b")) == to_multiset(
        expected
    )
