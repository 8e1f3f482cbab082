"""Embedding links against the full matrix of cosines."""

import numpy as np

from ledgerlint.llm.embedding_neighbours import near_duplicate_components
from tests.llm.test_components import union


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(40, 40)), 9, axis=0)
    vectors += rng.normal(size=vectors.shape) * np.linspace(0, 0.5, len(vectors))[:, None]
    vectors = np.concatenate([vectors, vectors[:30], vectors[:5] * 2]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = union(range(len(vectors)), np.argwhere(near).tolist())
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    odd = [None, [0.0] * 40, [float("nan")] * 40, [None] + [1.0] * 39, [float("inf")] * 40, [1.0, 2.0], []]
    df = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)],
                               "vec_id long, embedding array<float>, id int")
    for tile_rows in (4096, 50):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_components(df, tile_rows=tile_rows).collect()}
        assert len(got) == len(rows) + len(odd)
        for i in range(len(vectors)):
            assert got[i] == (near[i].sum(), want[i]), i
        assert all(got[1000 + i] == (0, 1000 + i) for i in range(len(odd)))
    assert near_duplicate_components(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(8)
    vectors = [v for size, n in ((1, 4), (5, 20), (32, 30), (64, 60)) for v in rng.normal(size=(n, size)).astype(np.float32)]
    vectors += [v + np.float32(0.05) * rng.normal(size=len(v)).astype(np.float32) for v in vectors] + vectors[::3]
    rng.shuffle(order := np.arange(len(vectors)))
    vectors = [vectors[i].tolist() for i in order]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) for v in vectors]
    links = [(i, j) for i, a in enumerate(unit) for j, b in enumerate(unit) if i != j and len(a) == len(b) and a @ b >= 0.95]
    want = union(range(len(vectors)), links)
    assert {len(vectors[i]) for i, _ in links} == {1, 5, 32, 64}
    got = near_duplicate_components(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"), tile_rows=20)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {
        i: (sum(a == i for a, _ in links), want[i]) for i in range(len(vectors))}
