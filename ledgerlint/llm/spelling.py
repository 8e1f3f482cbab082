"""Spelling variants: words one edit apart, grouped under the spelling that prevails.

Two words one edit apart share their first or their last half, so the sorted
vocabulary is dealt out by halves, once read forwards and once backwards.  A
word is then compared with its sorted neighbours through one edit matrix: rows
for letters that a neighbour shares with the one before it are kept, and a range
of neighbours whose common beginning is already two edits off is passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.common import materialize

WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Words of one half that a task compares with each other.
GROUP_WORDS = 20_000
FAR = 2


def count_words(docs: DataFrame, min_length: int, text: str = "text") -> DataFrame:
    """(word, n) of all words with ``min_length`` letters or more, A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for content in batch["text"]:
                seen.update(WORD.findall(content.as_py() or ""))
                if len(seen) > COUNTED_WORDS:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter) -> pa.RecordBatch:
        long = [(word.translate(LOWER), n) for word, n in seen.items() if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()),
                                           pa.array([n for _, n in long], pa.int64())], ["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Each word under every half by which a word one edit away can be found.

    Of two such words the shorter has m letters; they share the first or last
    m // 2.  ``spelled`` is the word read from the shared end.  A half that very
    many words share is split into tiles, each with some words that ask and some
    that are listed, so that every word still meets every other once.
    """
    sides = F.array(F.struct(F.lit(True).alias("forward"), F.col("word").alias("spelled")),
                    F.struct(F.lit(False).alias("forward"), F.reverse("word").alias("spelled")))
    letters = F.char_length("word")
    rows = vocabulary.select("n", F.inline(sides), F.explode(F.array(letters, letters - 1)).alias("m")).withColumn(
        "half", F.substring("spelled", F.lit(1), F.floor(F.col("m") / 2).cast("int")))
    key = ["forward", "m", "half"]
    large = rows.groupBy(*key).count().where(F.col("count") > group_words).select(
        *key, F.ceil(F.col("count") / group_words).cast("int").alias("tiles"))
    rows = rows.join(materialize(large), key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("spelled"), F.col("tiles")).cast("int")

    def tile(listed: Column, asking: Column) -> Column:
        return F.struct(listed.alias("listed"), asking.alias("asking"))

    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiles = F.array_union(F.transform(every, lambda x: tile(F.col("own"), x)), F.transform(every, lambda x: tile(x, F.col("own"))))
    return rows.withColumn("own", own).withColumn("tile", F.explode(tiles)).select(
        F.concat_ws(" ", F.col("forward").cast("string"), "m", "tile.listed", "tile.asking", "half").alias("key"), "forward", "m",
        "spelled", "n", (F.col("tile.listed") == F.col("own")).alias("is_listed"), (F.col("tile.asking") == F.col("own")).alias("asks"))


def shared_letters(words: list[str]) -> tuple[list[int], list[int]]:
    """How many first letters each sorted word shares with the one before it, and
    the place of the next word that shares fewer."""
    shared, after, open_ = [0] * len(words), [len(words)] * len(words), []
    for i, word in enumerate(words):
        if i:
            before, n = words[i - 1], 0
            for a, b in zip(before, word):
                if a != b:
                    break
                n += 1
            shared[i] = n
        while open_ and shared[open_[-1]] > shared[i]:
            after[open_.pop()] = i
        open_.append(i)
    return shared, after


def one_edit_away(query: str, words: list[str], shared: list[int], after: list[int], start: int) -> Iterator[int]:
    """Places in the sorted ``words`` of those one letter off ``query``, which is
    as long or one shorter; all begin with its first ``start`` letters.

    ``rows[d]`` holds the edits between d letters of a word and d-1, d and d+1
    letters of the query; other cells are two or more.
    """
    length = len(query)
    rows: list[tuple[int, int, int]] = [(1, 0, 1)] * (start + 1)
    padded = query + "\0\0"
    i = 0
    while i < len(words):
        word = words[i]
        depth = max(start, min(shared[i], len(rows) - 1))
        del rows[depth + 1:]
        left, here, right = rows[depth]
        while depth < len(word) and min(left, here, right) < FAR:
            letter = word[depth]
            new_left = min(here + 1, left + (depth == 0 or letter != padded[depth - 1]))
            new_here = min(here + (letter != padded[depth]), new_left + 1, right + 1)
            new_right = FAR if depth + 2 > length else min(right + (letter != padded[depth + 1]), new_here + 1)
            left, here, right = new_left, new_here, new_right
            depth += 1
            rows.append((left, here, right))
        if depth == len(word) and (here if depth == length else left) == 1:
            yield i
        i += 1
        if min(left, here, right) >= FAR:
            while i < len(words) and shared[i] >= depth:
                i = after[i]


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each run of rows of one key, sorted by spelling."""
    records = chain.from_iterable(zip(*(batch[name].to_pylist() for name in batch.schema.names)) for batch in batches)
    found: list[tuple[str, int, str]] = []
    for (_, forward, m), rows in groupby(records, itemgetter(0, 1, 2)):
        rows = list(rows)
        listed = [row for row in rows if row[5]]
        if len(rows) < 2 or not listed:
            continue
        words, half = [row[3] for row in listed], m // 2
        shared, after = shared_letters(words)
        for query, n in ((row[3], row[4]) for row in rows if row[6] and len(row[3]) == m):
            for at in one_edit_away(query, words, shared, after, half):
                other = words[at]
                if not forward:
                    a, b = query[::-1], other[::-1]
                    if a[:half] == b[:half]:
                        continue  # found among the words that share their first half
                else:
                    a, b = query, other
                found.append((a, listed[at][4], b))
                if len(other) > m:
                    found.append((b, n, a))
        if len(found) > COUNTED_WORDS:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _pairs(found: list[tuple[str, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in
                                       enumerate((pa.string(), pa.int64(), pa.string()))], ["word", "near_n", "near"])


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """For each word of ``vocabulary`` (word, n) with words one edit away: how many,
    and the most frequent of them; of equally frequent ones the first by code points."""
    halves = _halves(vocabulary, group_words).repartition("key").sortWithinPartitions("key", "spelled")
    pairs = halves.mapInArrow(_near_in_groups, "word string, near_n long, near string")
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top")
                                     ).select("word", "n_near", F.col("top.near").alias("near"), (-F.col("top.less")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word of ``forms`` (word, form).

    Steps double in each round, and a form is several times as frequent as its
    word, so a handful of rounds is enough for any corpus.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        joined = materialize(roots.join(further, F.col("root") == F.col("at"), "left"))
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                      group_words: int = GROUP_WORDS) -> DataFrame:
    """Words of all texts with the spelling that each is probably a variant of.

    Counts runs of Latin letters (A-Z as a-z) with at least ``min_length``
    letters and ``min_count`` occurrences.  A word's ``form`` is the most
    frequent word one inserted, deleted or replaced letter away, if it occurs at
    least ``ratio`` times as often; ``root`` is the end of the chain of forms, or
    the word itself.  Also returns n, n_near (words one letter away) and form_n.
    Null and empty texts have no words; other columns are ignored.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("ratio and min_length must be 2 or more")
    vocabulary = materialize(count_words(docs, min_length).where(F.col("n") >= min_count))
    near = vocabulary.join(near_words(vocabulary, group_words), "word", "left")
    form = F.col("near_n") >= ratio * F.col("n")
    words = materialize(near.select("word", F.when(form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                    F.when(form, F.col("near_n")).alias("form_n")))
    roots = follow_forms(words.where("form is not null")).withColumnRenamed("word", "at")
    return words.join(roots, F.col("word") == F.col("at"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
