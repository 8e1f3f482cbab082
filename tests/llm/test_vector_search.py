"""Bit-sliced search against inner products worked out one by one."""

from __future__ import annotations

import math
import random

from ledgerlint.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, block string, score string"


def expected(rows, k, asked, scale=256):
    """Every score of every pair, sorted."""
    usable = {i: tuple(math.floor(x * scale) for x in v) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in filter(asked, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items()
                        if i != q and len(v) == len(usable[q]))
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


def test_scores_and_ties(spark):
    rng = random.Random(5)
    # Halves and quarters are exact in single precision and often tie.
    rows = [(i, [rng.choice((-2.0, -0.25, 0.0, 0.5, 1.75)) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]
    rows += [(i, [rng.uniform(-900, 900) // 1 / 4 for _ in range(3)]) for i in range(330, 360)]
    rows += [(400, None), (401, [None] * 6), (402, [math.inf] + [0.0] * 5), (403, [math.nan] * 6), (None, [1.0] * 6),
             (410, []), (420, []), (430, [2.0])]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    asked = table.where("vec_id % 10 = 0")
    for sizes in ({}, {"block_rows": 50, "query_rows": 7}):
        found = nearest_vectors(table, asked, 5, **sizes).collect()
        assert {tuple(r) for r in found} == expected(rows, 5, lambda i: i % 10 == 0)
        assert len(found) == len(set(found))


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0], "", ""), (1, [1.0], "", ""), (2, [3.0], "", "")], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 1"), 5).collect()] == [(1, 1, 2, 256 * 768)]
    assert nearest_vectors(table.limit(0), table, 5).isEmpty() and nearest_vectors(table, table.limit(0), 5).isEmpty()
