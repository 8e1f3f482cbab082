"""SimHash near-duplicates with BK-trees.

Documents whose fingerprints differ in few bits are linked.  If two 64-bit
fingerprints differ in at most r bits, then of b > r blocks of bits at least
b - r are equal.  Fingerprints that share such blocks form a shard; a shard's
BK-tree keeps children under their integer Hamming distance to the parent, and
a search follows only edges within the radius.  Shards hold a bounded number
of fingerprints, so each tree travels to its queries whole.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.common import materialize, read_table
from ledgerlint.llm.components import component_roots, merge_labels

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Blocks that a fingerprint is cut into for sharding.
BLOCKS = 6
#: Fingerprints in one tree, and fingerprints handled by one task at a time.
TREE_ROWS = 4096
TASK_ROWS = 200_000
#: Pairs of query and tree node that a search holds at once, at most.
FRONTIER = 4_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, A-Z in lower case.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; without any word, or null, the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII case and white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(len(words), shingle_words) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each document's SimHash as a long with the same 64 bits."""
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(x.as_py(), shingle_words) for x in texts], np.uint64).view(np.int64))

    return docs.withColumn(into, F.arrow_udf(prints, "long").asNondeterministic()(F.col(text)))


def shared_bits(value: Column, radius: int, blocks: int) -> Column:
    """Keys of which two fingerprints within the radius have one in common."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - radius)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


class Forest:
    """BK-trees over ``values[items]``, one for each tree number in ``tree``."""

    def __init__(self, values: np.ndarray, items: np.ndarray, tree: np.ndarray):
        self.values, keys, children = values, [], []
        at, pending = -1 - tree, items  # a root hangs at its tree's number, below zero
        while len(pending):
            order = np.argsort(at, kind="stable")
            at, pending = at[order], pending[order]
            first = np.concatenate([[True], at[1:] != at[:-1]])
            keys.append(at[first])
            children.append(pending[first])
            parent = pending[first][np.cumsum(first) - 1][~first]
            pending = pending[~first]
            at = parent * 65 + np.bitwise_count(values[pending] ^ values[parent])
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.children = np.concatenate(keys)[order], np.concatenate(children)[order]

    def _below(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, stop = np.searchsorted(self.keys, low), np.searchsorted(self.keys, high, "right")
        count = stop - start
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(query, count), self.children[np.repeat(start, count) + offset]

    def search(self, query: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, item) within the radius, each query in its own tree."""
        found = [(query[:0], query[:0])]
        query, node = self._below(query, -1 - tree, -1 - tree)
        while len(query):
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            query, node = self._below(query, node * 65 + np.maximum(distance - radius, 0),
                                      node * 65 + np.minimum(distance + radius, 64))
        return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def _link_shards(radius: int):
    def link(rows: pa.Table) -> pa.Table:
        values, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        in_tree = rows["part"].to_numpy() == rows["tree_part"].to_numpy()
        asks = rows["part"].to_numpy() == rows["query_part"].to_numpy()
        _, tree = np.unique(np.stack([rows[c].to_numpy() for c in ("key", "tree_part", "query_part")]), axis=1,
                            return_inverse=True)
        items, queries = np.flatnonzero(in_tree), np.flatnonzero(asks)
        forest, labels = Forest(values, items, tree[items]), np.arange(len(values))
        work = np.cumsum(np.bincount(tree[items], minlength=tree.max() + 1)[tree[queries]]) // FRONTIER
        for part in np.split(queries, np.flatnonzero(np.diff(work)) + 1):
            labels = merge_labels(labels, *forest.search(part, tree[part], radius))
        linked = labels != np.arange(len(values))
        return pa.table({"a": ids[linked], "b": ids[labels[linked]]})

    return link


def linked_fingerprints(prints: DataFrame, radius: int = MAX_BITS, blocks: int = BLOCKS,
                        tree_rows: int = TREE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius of each other.

    ``prints``: one row per distinct fingerprint, with an ``id``.  Links that
    follow from others are left out, so there are no more than members of a
    shard.  A shard of more than ``tree_rows`` fingerprints is cut into parts,
    and the tree of each part gets the queries of each part.
    """
    members = materialize(prints.select("id", "fingerprint", F.explode(
        shared_bits(F.col("fingerprint"), radius, blocks)).alias("key")))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / tree_rows).cast("int")
    members = (members.join(sizes, "key").withColumn("parts", parts)
               .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("id", "fingerprint", "key", "part", F.least("part", "other").alias("tree_part"),
                       F.greatest("part", "other").alias("query_part")))
    members = materialize(members)
    tasks = 1 + members.count() // TASK_ROWS
    tasks = max(tasks, prints.sparkSession.sparkContext.defaultParallelism)
    shard = F.pmod(F.xxhash64("key", "tree_part", "query_part"), F.lit(tasks))
    return members.groupBy(shard).applyInArrow(_link_shards(radius), "a long, b long").distinct()


def _components(prints: DataFrame, radius: int) -> DataFrame:
    """Component of each distinct fingerprint (of, component), named by one of its fingerprints.

    Fingerprints are their own ids here, so documents need none.
    """
    distinct = materialize(prints.select("fingerprint").distinct())
    roots = component_roots(linked_fingerprints(distinct.withColumn("id", F.col("fingerprint")), radius))
    return materialize(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("root", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included; it is null if no document of the component has an id.
    Documents without words share fingerprint 0.
    """
    prints = materialize(with_fingerprints(docs.select("doc_id", "text"), shingle_words=shingle_words).drop("text"))
    # Equal fingerprints collapse before anything is compared.
    components = _components(prints, radius)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    first = first.join(components, first["fingerprint"] == components["of"])
    names = first.groupBy("component").agg(F.min("first").alias("component_id"))
    components = components.join(names, "component").select("of", "component_id")
    return prints.join(components, prints["fingerprint"] == components["of"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _document_key() -> Column:
    """128 bits that tell documents apart by doc_id and text, nulls included."""
    parts = [F.col("doc_id"), F.col("text"), F.isnull("doc_id"), F.isnull("text")]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, nulls last.

    Documents may lack a doc_id or share one.
    """
    keyed = docs.select("doc_id", "text", _document_key().alias("_key"))
    prints = materialize(with_fingerprints(keyed, shingle_words=shingle_words).drop("text"))
    components = _components(prints, radius)
    first = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_key")).alias("first"))
    kept = first.join(components, first["fingerprint"] == components["of"]).groupBy("component").agg(
        F.min("first").alias("first")).select("first._key")
    return (docs.withColumn("_key", _document_key()).join(materialize(kept), "_key", "left_semi")
            .dropDuplicates(["_key"]).drop("_key"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
