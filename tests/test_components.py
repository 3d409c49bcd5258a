"""Connected components of small graphs against a plain search."""

import random

from lakeload.operators.components import connected_components


def searched(links):
    """The set of nodes that each node reaches."""
    groups = {node: {node} for link in links if link[0] != link[1] for node in link}
    for a, b in links:
        if a != b and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for node in groups[b]:
                groups[node] = groups[a]
    return {frozenset(group) for group in groups.values()}


def test_stars_chains_and_random_links(spark):
    rng = random.Random(3)
    star = [(0, leaf) for leaf in range(1, 300)]
    chain = [(1000 + k, 1001 + k) for k in range(60)]
    mixed = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(130)]
    links = [*star, *chain, *mixed, (5, 1000), (1000, 5), (7, 7), (7, 0)]
    found = {}
    for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        found.setdefault(row["component"], set()).add(row["node"])
    assert {frozenset(group) for group in found.values()} == searched(links)
    assert all(name in group for name, group in found.items())


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()
