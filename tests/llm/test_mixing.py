"""Budgets against a step-by-step fill, and draws against their budgets."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.mixing import leaf_budgets, mix_documents


def fill(budget, children):
    """{name: (weight, room)}: share out in rounds until nobody is over its room."""
    out, open_ = {}, dict(children)
    while open_:
        total = sum(w for w, _ in open_.values())
        full = {k: r for k, (w, r) in open_.items() if r <= budget * w / total}
        if not full:
            return out | {k: budget * w / total for k, (w, _) in open_.items()}
        out |= full
        budget -= sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full}
    return out


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = {("web", "en"): 100, ("web", "fr"): 5, ("web", None): 50, ("book", "en"): 10, ("book", "de"): 400}
    weights = {("web",): 3.0, ("web", "en"): 2.0}
    df = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, tokens long")
    for budget in (0.0, 60.0, 200.0, 500.0, 1e6):
        got = {(r.domain, r.lang): r.budget
               for r in leaf_budgets(df, budget, ("domain", "lang"), weights, max_epochs=2).collect()}
        room = defaultdict(float)
        for (domain, _), v in leaves.items():
            room[domain] += 2 * v
        top = fill(budget, {d: (weights.get((d,), 1.0), r) for d, r in room.items()})
        for domain, given in top.items():
            want = fill(given, {k: (weights.get(k, 1.0), 2 * v) for k, v in leaves.items() if k[0] == domain})
            for k, v in want.items():
                assert got[k] == pytest.approx(v), (budget, k)


def test_draws_fill_each_budget(spark):
    rows = [(i, "a" if i % 3 else "b", 5 + i % 11, "x") for i in range(600)] + [(None, None, 7, None), (900, "c", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, epoch string")
    size = Counter()
    for _, source, n, _ in rows:
        size[source] += n
    out = mix_documents(docs, ("source",), F.col("size"), budget=5000, max_epochs=3).collect()
    drawn, epochs = Counter(), defaultdict(set)
    for r in out:
        drawn[r.source] += r.tokens
        assert r.epoch not in epochs[(r.doc_id, r.source)]
        epochs[(r.doc_id, r.source)].add(r.epoch)
    want = fill(5000, {k: (1.0, 3 * v) for k, v in size.items() if v})
    for source, budget in want.items():
        assert budget - 15 <= drawn[source] <= budget + 1e-6, source
    for source in "ab":
        counts = {len(v) for (i, s), v in epochs.items() if s == source}
        assert max(counts) - min(counts) <= 1
    again = mix_documents(docs.repartition(4), ("source",), F.col("size"), budget=5000, max_epochs=3).collect()
    assert Counter((r.doc_id, r.epoch) for r in again) == Counter((r.doc_id, r.epoch) for r in out)
    assert mix_documents(docs.limit(0), ("source",), F.col("size")).count() == 0
