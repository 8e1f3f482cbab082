"""Components against a plain union of sets."""

import random

import numpy as np

from ledgerlint.llm.components import component_roots, merge_labels


def union(nodes, links):
    root = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def graphs():
    rng = random.Random(5)
    yield [(i, i + 1) for i in range(150)]
    yield [(i * 37 % 151, (i + 1) * 37 % 151) for i in range(150)]
    yield [(0, i) for i in range(1, 60)] + [(90, i) for i in range(61, 90)]
    for n in (20, 60):
        yield [(rng.randrange(n), rng.randrange(n)) for _ in range(n * 2 // 3)]


def test_components(spark):
    for links in graphs():
        nodes = {n for link in links if link[0] != link[1] for n in link}
        want = {n: r for n, r in union({n for link in links for n in link}, links).items() if n in nodes}
        df = spark.createDataFrame(links + links[:3] + [(None, 1), (5, 5)], "a long, b long")
        got = component_roots(df).collect()
        assert {r.node: r.root for r in got} == want and len(got) == len(want)
        a, b = np.array(links).T
        labels = merge_labels(np.arange(max(nodes) + 1), a, b)
        assert {n: labels[n] for n in want} == want
    assert component_roots(df.limit(0)).count() == 0
