"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlint.llm.spelling import spelling_variants

SCHEMA = "text string, word string, n string"


def near(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, min_length, min_count, ratio):
    words = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    forms, counts = {}, {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(w, v))
        counts[w] = len(others)
        if others and -others[0][0] >= ratio * n:
            forms[w] = others[0][1]
    def root(w):
        return root(forms[w]) if w in forms else w
    return {(w, forms.get(w), root(w), n, counts[w], words.get(forms.get(w))) for w, n in words.items()}


def test_all_near_words_are_found(spark):
    rng = random.Random(3)
    # Few letters make many near words of 2 to 9 letters; some occur far more often than others.
    words = ["".join(rng.choice("abÀ") for _ in range(rng.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(500)], k=400)) for _ in range(30)]
    texts += [None, "", "12 x", texts[0].upper() * 3, "Straßenbahn×STRAßENBAHN, Straßenbahm " * 4]
    table = spark.createDataFrame([(t, "x", "y") for t in texts], SCHEMA)
    for group_words in (20_000, 7):
        found = spelling_variants(table, min_length=2, min_count=2, ratio=3, group_words=group_words).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == expected(texts, 2, 2, 3)


def test_chains_end_at_the_last_form_and_ties_at_the_first(spark):
    text = "letters " * 125 + "lettars " * 25 + "lettaas " * 5 + "Wonder " * 5 + "wander " * 25 + "winder " * 25
    found = {r.word: (r.form, r.root, r.n_near) for r in spelling_variants(spark.createDataFrame([(text, "", "")], SCHEMA)).collect()}
    assert found == {"letters": (None, "letters", 1), "lettars": ("letters", "letters", 2), "lettaas": ("lettars", "letters", 1),
                     "wonder": ("wander", "wander", 2), "wander": (None, "wander", 2), "winder": (None, "winder", 2)}


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).isEmpty()
