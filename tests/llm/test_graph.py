"""Connected components against a plain union-find."""

import random

from pricewatch.llm.graph import components


def expected(links):
    parent = {}

    def root(i):
        parent.setdefault(i, i)
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        if a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in list(parent)}


def found(spark, links):
    rows = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: r["component"] for r in rows}


def test_chain_star_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)]
    links += [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    links += links[:5] + [(7, 7), (500, 500)]
    assert found(spark, links) == expected(links)


def test_no_links(spark):
    assert found(spark, []) == {}
