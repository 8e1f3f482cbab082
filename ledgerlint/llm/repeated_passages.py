"""Removal of passages that earlier documents contain, with suffix trees.

Suffixes that begin with the same words belong to one subtree, so prefixes
split the suffixes of a corpus into groups that fit a task.  The census of
prefixes comes first: a prefix that only one document has leads to no repeat,
and one that is very frequent is made longer until its group fits.  In each
group the suffixes are sorted, which lays out their subtree; wherever
neighbours agree in WINDOW words, the depth at which suffixes are cut, is a repeat.

A prefix need not be counted at every position.  In each window of WINDOW words
the prefix with the smallest hash is taken: equal windows choose the same one.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlint.llm.common import read_table
from ledgerlint.llm.lookup import (
    REPLY, REQUEST, answered, block_count, block_number, replies, reply_values, requests, sequence_hashes,
    unpack, unpack_keys, word_hashes)

#: Words of a repeat, at least, and of the prefix by which suffixes are grouped.
WINDOW = 13
PREFIX = 7
#: Places in a window where its prefix can begin, and words of such windows together.
PLACES = WINDOW - PREFIX + 1
SPAN = WINDOW + PLACES - 1
#: Text that one task holds with all its suffixes, in bytes.
BLOCK_BYTES = 4_000_000
#: A prefix that occurs more often is replaced by the full window.
GROUP_SUFFIXES = 100_000
#: Parts in which a task grows its subtrees, one after another.
TREE_PARTS = 8
UNIQUE, SHARED, FREQUENT = 0, 1, 2
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LAST_ID = np.iinfo(np.int64).max
REPORT = ("n_words", "n_removed", "kept_sha256")


class Block:
    """Word hashes of a block's documents, and the prefix that each window chooses.

    The words themselves take ten times the text's memory, so they are split
    off again, one document at a time, where they are needed.
    """

    def __init__(self, docs: pa.Table):
        # Order by content, so that each step sees the same block.
        docs = docs.append_column("_id", docs["doc_id"].fill_null(LAST_ID))
        docs = docs.take(pa.compute.sort_indices(docs, [("_id", "ascending"), ("text", "ascending")]))
        self.docs, self.ids = docs.drop_columns("_id"), docs["_id"].to_numpy()
        self.texts = [(x.as_py() or "").encode() for x in docs["text"]]
        hashes = [word_hashes(text.split()) for text in self.texts]  # bytes: ASCII white space only
        lengths = [len(x) for x in hashes]
        self.ends = np.cumsum(lengths)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self._choose()

    def _choose(self) -> None:
        count = max(0, len(self.hashes) - WINDOW + 1)
        prefixes = sequence_hashes(self.hashes, PREFIX)
        best, place = prefixes[:count].copy(), np.arange(count, dtype=np.int32)
        for step in range(1, PLACES):
            smaller = prefixes[step:count + step] < best
            best[smaller] = prefixes[step:count + step][smaller]
            place[smaller] = np.flatnonzero(smaller) + step
        windows = np.flatnonzero(self.doc[:count] == self.doc[WINDOW - 1:])  # within one document
        chosen = place[windows]
        new = np.ones(len(windows), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1)
        # Neighbouring windows that chose one prefix: first window, how many, and the prefix.
        self.first = windows[new]
        self.count = np.diff(np.append(np.flatnonzero(new), len(windows)))
        self.prefix = best[self.first]

    def census(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct prefixes, how often each occurs, and whether in several documents."""
        order = np.argsort(self.prefix, kind="stable")
        keys, start, count = np.unique(self.prefix[order], return_index=True, return_counts=True)
        doc = self.doc[self.first[order]] if len(order) else order
        return keys, count.astype(np.uint32), (doc[start] != doc[start + count - 1]).astype(np.uint8)

    def suffixes(self, kinds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Groups of neighbouring suffixes with a shared prefix, equal ones once.

        Returns their keys, words, numbers of suffixes and smallest doc_ids in
        the order of the keys; then the first suffix and group of each run.
        """
        kind = kinds[np.searchsorted(np.unique(self.prefix), self.prefix)]
        some, often = kind == SHARED, kind == FREQUENT
        single = np.repeat(self.first[often], self.count[often])
        single = single + np.arange(len(single)) - np.repeat(np.cumsum(self.count[often]) - self.count[often], self.count[often])
        first = np.concatenate([self.first[some], single])
        count = np.concatenate([self.count[some], np.ones(len(single), np.int64)])
        window = sequence_hashes(self.hashes, WINDOW)
        key = np.concatenate([self.prefix[some], window[single]])
        codes = np.append((self.hashes >> np.uint64(32)).astype(np.uint32), np.zeros(SPAN, np.uint32))
        words = np.stack([codes[first + i] for i in range(SPAN)], axis=1)
        words[np.arange(SPAN) >= (count + WINDOW - 1)[:, None]] = 0
        # The last window's hash and the first one's tell runs of one length apart.
        same = window[first] * np.uint64(31) + window[first + count - 1] * np.uint64(7) + count.astype(np.uint64)
        order = np.lexsort((first, same, key))
        new = np.ones(len(order), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (same[order][1:] != same[order][:-1])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(new) - 1
        kept = order[new]  # the smallest doc_id, as documents are in that order
        return key[kept], words[kept], count[kept].astype(np.uint8), self.ids[self.doc[first[kept]]], first, count, group

    def without(self, removed: np.ndarray) -> pa.Table:
        """The documents without the words that ``removed`` marks, and what went."""
        texts, report, begin = [], [], 0
        for text, original, end in zip(self.texts, self.docs["text"], self.ends.tolist()):
            gone = removed[begin:end]
            kept = text.split()
            if gone.any():
                kept = [w for w, g in zip(kept, gone.tolist()) if not g]
                texts.append(_cut(text, gone).decode())
            else:
                texts.append(original.as_py())
            report.append((end - begin, int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            begin = end
        out = self.docs.drop_columns("block")
        out = out.set_column(out.column_names.index("text"), "text", pa.array(texts, pa.string()))
        for name, kind, values in zip(REPORT, (pa.int64(), pa.int64(), pa.string()), zip(*report)):
            out = out.append_column(name, pa.array(values, kind))
        return out


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """The runs of words that stay, with their own white space, joined by a space."""
    spans = [m.span() for m in WORD.finditer(text)]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    return b" ".join(text[spans[a][0]:spans[b - 1][1]] for a, b in zip(edge[::2], edge[1::2]))


def _count_prefixes(group_suffixes: int):
    def count(rows: pa.Table) -> pa.Table:
        keys, position = np.unique(unpack_keys(rows["keys"]), return_inverse=True)
        total = np.bincount(position, unpack(rows["count"], "<u4"))
        spread = np.bincount(position, 1 + unpack(rows["several"], "u1"))  # over 1: in two documents or blocks
        kinds = np.where(spread < 2, UNIQUE, np.where(total > group_suffixes, FREQUENT, SHARED)).astype(np.uint8)
        return replies(rows, kinds[position])

    return count


def deep_nodes(words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each suffix (a row of words) the smallest id below its deep node.

    Sorted suffixes are the leaves of their tree from left to right; the words
    that neighbours have in common are the depth of the node above both.
    """
    padded = np.pad(words, ((0, 0), (0, words.shape[1] % 2))).astype(np.uint64)
    pairs = padded[:, ::2] << np.uint64(32) | padded[:, 1::2]
    order = np.lexsort(pairs.T[::-1])
    leaves = pairs[order]
    new = np.ones(len(order), bool)
    new[1:] = (leaves[1:] != leaves[:-1]).any(axis=1)  # depth below the window
    node = np.cumsum(new) - 1
    smallest = np.minimum.reduceat(ids[order], np.flatnonzero(new)) if len(order) else ids
    out = np.empty(len(order), np.int64)
    out[order] = smallest[node]
    return out


def _grow_subtrees(rows: pa.Table) -> pa.Table:
    words = unpack(rows["words"], "<u4").reshape(-1, SPAN)
    counts, ids = unpack(rows["suffixes"], "u1").astype(np.int64), unpack(rows["ids"], "<i8")
    part = unpack_keys(rows["keys"]) % np.uint64(TREE_PARTS)
    first = np.full((len(counts), PLACES), LAST_ID)
    for own in (np.flatnonzero(part == i) for i in range(TREE_PARTS)):
        run = np.repeat(own, counts[own])
        start = np.arange(len(run)) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
        suffixes = np.stack([words[run, start + i] for i in range(WINDOW)], axis=1)
        first[run, start] = deep_nodes(suffixes, ids[run])
    return replies(rows, first)


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Documents without words in windows that a smaller doc_id also has.

    Adds n_words, n_removed and kept_sha256 (of the kept words joined by single
    spaces); columns of those names are replaced.  Windows are judged on the
    input.  Null texts have no words; a null doc_id counts as the largest.
    """
    docs = docs.drop("block", *REPORT)
    groups = block_count(docs, block_bytes=block_bytes)
    blocks = docs.withColumn("block", block_number(groups, "doc_id", "text"))

    def ask_census(docs: pa.Table) -> pa.Table:
        keys, count, several = Block(docs).census()
        return requests(docs["block"][0].as_py(), groups, keys, count=count, several=several)

    def ask_trees(docs: pa.Table, kinds: pa.Table) -> pa.Table:
        if not len(docs) or not len(kinds):
            return requests(0, groups, np.empty(0, np.uint64), words=np.empty(0), suffixes=np.empty(0), ids=np.empty(0))
        key, words, count, ids, *_ = Block(docs).suffixes(reply_values(kinds, "u1"))
        return requests(docs["block"][0].as_py(), groups, key, words=words, suffixes=count, ids=ids)

    def finish(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(docs)
        edges = np.zeros(len(block.hashes) + 1, np.int64)
        trees = found.filter(pa.compute.equal(found["step"], 2))
        if len(trees):
            kinds = found.filter(pa.compute.equal(found["step"], 1))
            *_, first, count, group = block.suffixes(reply_values(kinds, "u1"))
            smallest = reply_values(trees, "<i8").reshape(-1, PLACES)[group]
            late = smallest < block.ids[block.doc[first]][:, None]
            late &= np.arange(PLACES) < count[:, None]
            run, start = np.nonzero(late)
            np.add.at(edges, first[run] + start, 1)
            np.add.at(edges, first[run] + start + WINDOW, -1)
        return block.without(np.cumsum(edges[:-1]) > 0)

    census = answered(blocks.groupBy("block").applyInArrow(ask_census, f"{REQUEST}, count binary, several binary"),
                      _count_prefixes(group_suffixes))
    asked = blocks.groupBy("block").cogroup(census.groupBy("block")).applyInArrow(
        ask_trees, f"{REQUEST}, words binary, suffixes binary, ids binary")
    trees = answered(asked, _grow_subtrees, REPLY)
    found = census.withColumn("step", F.lit(1)).unionByName(trees.withColumn("step", F.lit(2)))
    kinds = (LongType(), LongType(), StringType())
    schema = StructType([*docs.schema.fields, *(StructField(n, k) for n, k in zip(REPORT, kinds))])
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", *REPORT)
