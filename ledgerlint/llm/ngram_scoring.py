"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: how often the
pair occurs after the first word, how often the word occurs at all, and a
uniform share.  The mixture depends on how frequent the first word is.  Its
weights are learned by expectation-maximisation on counts from which each
training occurrence was deleted, so that it is predicted as if it were unseen.
All training texts take part in that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.common import read_table
from ledgerlint.llm.lookup import (
    BLOCK_BYTES, REPLY, REQUEST, answered, block_count, block_number, replies, reply_values, requests, sequence_hashes,
    unpack, unpack_keys, word_hashes)

#: Stands for the end of a text and, as a context, for its start.
END = np.uint64(0x5851F42D4C957F2D)
FOLDS, HELD_OUT = 7, 2
#: Context frequencies fall into powers of two.
CONTEXTS = 64
#: Steps per unit of natural logarithm in which estimates are tallied for tuning.
FINENESS = 8
MISSING = -1_000_000
ITERATIONS = 60


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold by the checksum of its id; a null id counts as empty text."""
    return (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS).cast("int")


class Block:
    """Tokens of a block's documents: lower-case words, then one end each."""

    def __init__(self, docs: pa.Table):
        docs = docs.take(pa.compute.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")]))
        self.doc_ids, self.fold = docs["doc_id"], docs["fold"].to_numpy()
        words: list[bytes] = []
        lengths = []
        for text in docs["text"]:
            found = (text.as_py() or "").encode().lower().split()  # bytes: ASCII case and white space
            words += found
            lengths.append(len(found) + 1)
        self.length = np.array(lengths)
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(self.length) - 1
        self.tokens = np.full(len(self.doc), END)
        is_word = np.ones(len(self.doc), bool)
        is_word[ends] = False
        self.tokens[is_word] = word_hashes(words)
        # The token before a text's first one is the previous text's end.
        self.pairs = sequence_hashes(np.concatenate([[END], self.tokens]), 2)
        self.words, self.word = np.unique(sequence_hashes(self.tokens, 1), return_inverse=True)
        self.bigrams, self.bigram = np.unique(self.pairs, return_inverse=True)

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        learn = (self.fold != HELD_OUT)[self.doc]
        return (np.bincount(self.word, learn, len(self.words)).astype(np.uint32),
                np.bincount(self.bigram, learn, len(self.bigrams)).astype(np.uint32))

    def counts(self, words: np.ndarray, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: its pair's count, its context's count and its own."""
        own = words[self.word]
        end = words[np.searchsorted(self.words, sequence_hashes(np.array([END]), 1))]
        return bigrams[self.bigram].astype(np.float64), np.concatenate([end, own[:-1]]), own


def _add_counts(words: int):
    """Buckets below ``words`` hold words, the others pairs."""
    def add(rows: pa.Table) -> pa.Table:
        keys, position = np.unique(unpack_keys(rows["keys"]), return_inverse=True)
        total = np.bincount(position, unpack(rows["count"], "<u4"))
        of_words = rows["bucket"][0].as_py() < words
        # Pairs are only put into ratios, for which single precision is enough.
        out = replies(rows, total.astype("<i8" if of_words else "<f4")[position])
        first = np.arange(len(rows)) == 0
        return out.append_column("n", pa.array(np.where(first, total.sum() * of_words, 0).astype(np.int64))).append_column(
            "v", pa.array(np.where(first, (total > 0).sum() * of_words, 0).astype(np.int64)))

    return add


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the power of two below its count."""
    return np.where(count > 0, 1 + np.floor(np.log2(np.maximum(count, 1))), 0).astype(np.int64)


def estimates(pair: np.ndarray, context: np.ndarray, own: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates by pair and by word, in units of the uniform share."""
    return pair / np.maximum(context, 1) * (v + 1), own / max(n, 1) * (v + 1)


def fit_weights(bucket: np.ndarray, by_pair: np.ndarray, by_word: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Mixture weights (pair, word, uniform) of each context bucket.

    Every bucket starts from one imagined occurrence of each kind, so that rare
    ones stay near the even mixture and no weight becomes zero.
    """
    weights = np.full((CONTEXTS, 3), 1 / 3)
    parts = np.stack([by_pair, by_word, np.ones(len(by_pair))], axis=1)
    for _ in range(ITERATIONS):
        share = weights[bucket] * parts
        share *= (count / share.sum(axis=1))[:, None]
        gained = np.stack([np.bincount(bucket, x, CONTEXTS) for x in share.T], axis=1) + 1
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def _fit(cells: pd.Series) -> pd.Series:
    def one(rows) -> bytes:
        table = np.array([tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in rows], np.int64).reshape(-1, 4)
        ratio = lambda x: np.where(x == MISSING, 0, np.exp(np.maximum(x, -700 * FINENESS) / FINENESS))
        return fit_weights(table[:, 0], ratio(table[:, 1]), ratio(table[:, 2]), table[:, 3]).tobytes()

    return cells.map(one)


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score each of ``docs`` (doc_id, text) with a model of those not held out.

    Returns n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 by words alone, one added to each count) and score (log10 by the
    mixture).  Null texts are empty and consist of their end.
    """
    groups = block_count(docs, block_bytes=block_bytes)
    blocks = docs.select("doc_id", "text", fold().alias("fold")).withColumn("block", block_number(groups, "doc_id", "text"))

    def ask(docs: pa.Table) -> pa.Table:
        block, number = Block(docs), docs["block"][0].as_py()
        words, bigrams = block.training_counts()
        return pa.concat_tables([requests(number, groups, block.words, count=words),
                                 requests(number, 4 * groups, block.bigrams, groups, count=bigrams)])

    def known(docs: pa.Table, found: pa.Table) -> tuple:
        of_words = pa.compute.less(found["bucket"], groups)
        block = Block(docs)
        counts = block.counts(reply_values(found.filter(of_words), "<i8"),
                              reply_values(found.filter(pa.compute.invert(of_words)), "<f4"))
        return block, *counts, found["total"][0].as_py(), found["distinct"][0].as_py()

    def tally(docs: pa.Table, found: pa.Table) -> pa.Table:
        names = ["bucket", "pair", "word", "count"]
        if not len(docs):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        block, pair, context, own, n, v = known(docs, found)
        learned = (block.fold != HELD_OUT)[block.doc]
        pair, context, own = pair[learned], context[learned], own[learned]
        by_pair, by_word = estimates(pair - 1, context - 1, own - 1, n - 1, v)
        steps = lambda x: np.where(x > 0, np.round(FINENESS * np.log(np.maximum(x, 1e-300))), MISSING).astype(np.int64)
        # One number for each cell: a bucket and two steps, none of which is below MISSING.
        cells, count = np.unique((context_bucket(context - 1) << 42) + (steps(by_pair) - MISSING << 21) + steps(by_word) - MISSING,
                                 return_counts=True)
        step = lambda x: (x & (1 << 21) - 1) + MISSING
        return pa.table(dict(zip(names, [cells >> 42, step(cells >> 21), step(cells), count])))

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        block, pair, context, own, n, v = known(docs, found)
        weights = np.frombuffer(found["weights"][0].as_py()).reshape(CONTEXTS, 3)[context_bucket(context)]
        by_pair, by_word = estimates(pair, context, own, n, v)
        mixed = (weights[:, 0] * by_pair + weights[:, 1] * by_word + weights[:, 2]) / (v + 1)
        # Without a known context the pair's weight goes to the other two.
        mixed /= np.where(context > 0, 1, weights[:, 1] + weights[:, 2])
        total = lambda x: np.bincount(block.doc, x, len(block.length))
        size = len(block.length)
        return pa.table({
            "doc_id": block.doc_ids, "held_out": pa.array(block.fold == HELD_OUT), "n_tokens": block.length,
            "n_known": total(own > 0).astype(np.int64), "train_tokens": np.full(size, n),
            "base_score": total(np.log10((own + 1) / (n + v + 1))), "score": total(np.log10(mixed))})

    counted = answered(blocks.groupBy("block").applyInArrow(ask, f"{REQUEST}, count binary"), _add_counts(groups),
                       f"{REPLY}, n long, v long")
    totals = counted.agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    found = counted.select("block", "bucket", "reply", totals.select("n").scalar().alias("total"),
                           totals.select("v").scalar().alias("distinct"))
    cells = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        tally, "bucket long, pair long, word long, count long").groupBy("bucket", "pair", "word").agg(
        F.sum("count").alias("count"))
    # Buckets and steps bound the number of cells, however long the corpus.
    weights = cells.agg(F.collect_list(F.struct("bucket", "pair", "word", "count")).alias("cells")).select(
        F.pandas_udf(_fit, "binary")("cells").alias("weights"))
    return blocks.groupBy("block").cogroup(found.withColumn("weights", weights.scalar()).groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(read_table(spark, tables_dir, "documents"))
