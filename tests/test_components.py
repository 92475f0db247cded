import random

from slidewatch.operators.components import connected_components


def test_components_equal_a_search_of_the_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(10_000, 11_000), 1000)
    links = list(zip(chain, chain[1:])) + [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(5, 5), (7000, 7000)]
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    least = {}
    for node in sorted(near):
        todo = [node] if node not in least else []
        while todo:
            at = todo.pop()
            if at not in least:
                least[at] = node
                todo += near[at]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {node: first for node, first in least.items() if node != first}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
