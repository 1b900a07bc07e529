import random

from tests.llm.corpus import reference_components
from tillstream.llm.components import find_roots


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "left long, right long").coalesce(2)


def expected_roots(edges):
    roots = reference_components({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if node != root}


def test_chain_star_and_random_graphs_match_brute_force(spark, folder):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1060), 60)
    edges = [(node, node + 1) for node in range(-50, 50)]
    edges += zip(shuffled, shuffled[1:])
    edges += [(2**62, node) for node in range(2000, 2500)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    degenerate_edges = [(7000, 7000), (None, 1000), (0, None), edges[0]]
    assert dict(
        find_roots(make_edges_df(spark, edges + degenerate_edges), folder).collect()
    ) == expected_roots(edges)


def test_edges_can_be_added_incrementally(spark, folder):
    initial_edges = [(5, 6), (3, 4)]
    new_edges = [(6, 4), (1, 5)]
    roots_df = find_roots(make_edges_df(spark, []), folder)
    assert roots_df.collect() == []
    for edges in (initial_edges, new_edges):
        roots_df = find_roots(make_edges_df(spark, edges), folder, roots_df)
    assert dict(roots_df.collect()) == expected_roots(initial_edges + new_edges)
