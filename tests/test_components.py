import random

from hotgrid.plans.components import connected_components


def _expected(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(5000, i) for i in range(5001, 5200)]
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + chain + star + [(None, 3), (7, 7)] + chain[:5]
    rng.shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == _expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0
