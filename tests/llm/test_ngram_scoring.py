"""Counts against plain counting; the mixture must predict held-out text better."""

import math
import random
import zlib
from collections import Counter

import pytest

from ledgerlint.llm.ngram_scoring import score_documents


def test_scores(spark):
    rng = random.Random(6)
    # Each word mostly decides the next one, so that pairs carry information.
    def text(n):
        word, out = rng.randrange(50), []
        for _ in range(n):
            out.append(f"Wort{word}")
            word = (word * 7 + 3) % 50 if rng.random() < 0.8 else rng.randrange(50)
        return " ".join(out)

    rows = [(i, text(rng.randrange(60)), 1) for i in range(400)] + [(900, None, 1), (901, "", 1), (None, "new\x1cword", 1)]
    rows += [rows[0], (902, text(30_000), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    tokens = [((t or "").encode().lower().split() + [None]) for _, t, _ in rows]
    held = [zlib.crc32(str("" if i is None else i).encode()) % 7 == 2 for i, *_ in rows]
    counts = Counter(w for x, h in zip(tokens, held) if not h for w in x)
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), h, len(x), sum(counts[w] > 0 for w in x)) for (i, *_), h, x in zip(rows, held, tokens))
    base = {i: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in x) for (i, *_), x in zip(rows, tokens)}
    scores = []
    for block_bytes in (8_000_000, 20_000):
        got = score_documents(docs, block_bytes).collect()
        assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known) for r in got) == want
        assert {r.train_tokens for r in got} == {n}
        assert all(r.base_score == pytest.approx(base[r.doc_id]) and r.score < 0 for r in got)
        unseen = [r for r in got if r.held_out]
        assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
        scores.append({r.doc_id: r.score for r in got})
    assert scores[0] == pytest.approx(scores[1])
    assert score_documents(docs.limit(0)).count() == 0


def plain_scores(texts, held):
    """The model worked out token by token: {text: log10 probability}."""
    split = [(t or "").split() + [None] for t in texts]
    pairs = [list(zip([None, *x[:-1]], x)) for x in split]
    words = Counter(w for x, h in zip(split, held) if not h for w in x)
    both = Counter(p for x, h in zip(pairs, held) if not h for p in x)
    n, v = sum(words.values()), len(words)

    def parts(pair, context, own, n):
        """Context bucket, and what the pair, the word and the uniform share say of one occurrence."""
        return (1 + int(math.log2(context)) if context else 0,
                [pair / max(context, 1) * (v + 1), own / n * (v + 1), 1.0])

    tuned = []
    for p in (p for x, h in zip(pairs, held) if not h for p in x):
        bucket, estimates = parts(both[p] - 1, words[p[0]] - 1, words[p[1]] - 1, n - 1)
        tuned.append((bucket, [math.exp(round(8 * math.log(e)) / 8) if e else 0.0 for e in estimates]))
    weights = {b: [1 / 3] * 3 for b in range(64)}
    for _ in range(60):
        gained = {b: [1.0] * 3 for b in weights}
        for bucket, estimates in tuned:
            share = [w * e for w, e in zip(weights[bucket], estimates)]
            gained[bucket] = [g + s / sum(share) for g, s in zip(gained[bucket], share)]
        weights = {b: [g / sum(x) for g in x] for b, x in gained.items()}
    scores = {}
    for text, x in zip(texts, pairs):
        scores[text] = 0.0
        for p in x:
            bucket, estimates = parts(both[p], words[p[0]], words[p[1]], n)
            known = 1 if words[p[0]] else sum(weights[bucket][1:])
            scores[text] += math.log10(sum(w * e for w, e in zip(weights[bucket], estimates)) / known / (v + 1))
    return scores


def test_score_is_that_of_the_model(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randrange(30))) + f" t{i}") for i in range(120)]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    want = plain_scores([t for _, t in rows], held)
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), 500).collect()
    assert len(got) == 120 and all(r.score == pytest.approx(want[rows[r.doc_id][1]], rel=1e-6) for r in got)
