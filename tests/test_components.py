import random

from melodex.operators.components import connected_components


def brute_components(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_long_chain_and_hub_resolve(spark):
    chain = [(i, i + 1) for i in range(1500)]
    random.Random(5).shuffle(chain)
    hub = [(5000, x) for x in range(6000, 6400)]
    got = connected_components(spark.createDataFrame(chain + hub, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in got.collect()} == brute_components(chain + hub)


def test_random_graph_with_repeats_self_links_and_nulls(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(260)]
    rows = pairs + pairs[:20] + [(3, None), (None, 4), (900, 900)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b")
    expected = brute_components([p for p in pairs if p[0] != p[1]])
    assert {r.node: r.component for r in got.collect()} == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
