"""Removed words against looking every window up in a dictionary."""

import hashlib
import random

from ledgerlint.llm.repeated_passages import WINDOW, remove_repeats


def expected(rows):
    words = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for i, w in words:
        for p in range(len(w) - WINDOW + 1):
            key = tuple(w[p:p + WINDOW])
            first[key] = min(first.get(key, 1 << 62), i if i is not None else 1 << 62)
    out = []
    for i, w in words:
        gone = set()
        for p in range(len(w) - WINDOW + 1):
            if first[tuple(w[p:p + WINDOW])] < (i if i is not None else 1 << 62):
                gone.update(range(p, p + WINDOW))
        left = b" ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def test_matches_a_dictionary_of_windows(spark):
    rng = random.Random(4)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randrange(10, 40))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(f"w{rng.randrange(9999)}" for _ in range(9))
                 for _ in range(rng.randrange(5))]
        rows.append((i * 7 % 120, "\n ".join(parts), "x"))
    rows += [(500, None, None), (501, "", "x"), (None, passages[0] * 3, "x"), rows[5], (502, "a " * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    want = expected(rows)
    for block_bytes, often in ((8_000_000, 100_000), (3000, 100_000), (3000, 5)):
        got = remove_repeats(docs, block_bytes, often).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got), key=str) == want
    for row in got:
        assert hashlib.sha256(b" ".join((row.text or "").encode().split())).hexdigest() == row.kept_sha256
        assert row.n_removed or (row.doc_id, row.text) in {r[:2] for r in rows}
    assert remove_repeats(docs.limit(0)).count() == 0
