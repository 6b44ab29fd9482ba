"""Connected components against a plain union-find, with long chains, large stars and odd links."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.components import connected_components, groups_by_equal_keys


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root) if find(x) != x}


def found(spark, links):
    out = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len({row["node"] for row in out}) == len(out)
    return {row["node"]: row["component"] for row in out}


def test_long_chains_in_any_order(spark):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    shuffled = list(zip(ids, ids[1:]))
    ordered = [(10_000 + i, 10_001 + i) for i in range(500)]
    assert found(spark, shuffled + ordered) == expected(shuffled + ordered)


def test_stars_whose_centre_is_the_largest_and_repeated_links(spark):
    links = [(i, 9000) for i in range(1, 1500)] * 2 + [(7000, i) for i in range(7001, 7100)] + [(5, 5)]
    assert found(spark, links) == expected(links)


def test_links_without_an_end_or_no_links(spark):
    assert found(spark, [(None, 1), (2, None), (3, 3)]) == {}
    assert found(spark, []) == {}


def test_many_random_graphs_at_once(spark):
    draw = random.Random(11)
    links = [(100 * graph + draw.randrange(30), 100 * graph + draw.randrange(30))
             for graph in range(200) for _ in range(draw.randrange(40))]
    assert found(spark, links) == expected(links)


@pytest.mark.parametrize("size", [1, 400])
def test_rows_with_equal_keys_of_several_kinds(spark, size):
    rows = [(i, f"k{i // 2}", f"m{(i + 1) // 2}") for i in range(size)] + [(size, None, None), (size + 1, None, None)]
    out = groups_by_equal_keys(spark.createDataFrame(rows, "id long, k string, m string"), "id", [F.col("k"), F.col("m")])
    assert {(r["node"], r["component"]) for r in out.collect()} == {(i, 0) for i in range(1, size)}
