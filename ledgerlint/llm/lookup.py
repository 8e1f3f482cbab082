"""Lookups of a corpus in its own statistics, in memory-sized pieces.

Documents are dealt into blocks.  A block sends each distinct 64-bit key it
holds once, packed into one binary per bucket of keys; a bucket's task sees all
blocks' keys, works out a value for each and packs the values into replies in
the same order.  However frequent a key is, it costs one entry per block, so no
key can overfill a task, and Spark moves a few rows instead of one per word.
Larger blocks send fewer rows; give executors with more memory larger blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that one block holds, in bytes.
BLOCK_BYTES = 8_000_000
REQUEST = "block int, bucket int, keys binary"
REPLY = "block int, bucket int, reply binary"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks into which the texts are dealt."""
    return 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes


def block_number(blocks: int, *content: str) -> Column:
    """A document's block, by its content."""
    return F.pmod(F.xxhash64(*content), F.lit(blocks)).cast("int")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes, evenly spread, of all runs of ``length`` word hashes."""
    count = max(0, len(hashes) - length + 1)
    keys = np.zeros(count, np.uint64)
    for i in range(length):
        keys = keys * GOLDEN + hashes[i:count + i]
    keys = (keys ^ (keys >> np.uint64(32))) * GOLDEN
    return keys ^ (keys >> np.uint64(29))


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, first bytes first: small numbers then compress well."""
    return values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Packed arrays end to end."""
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(x.as_py(), np.uint8).reshape(size, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate([np.empty((0, size), np.uint8), *parts])).view(dtype).reshape(-1)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next, whose high bytes are mostly 0."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(column: pa.ChunkedArray) -> np.ndarray:
    """Packed keys end to end."""
    parts = [np.cumsum(unpack(column.slice(i, 1), "<u8"), dtype=np.uint64) for i in range(len(column))]
    return np.concatenate([np.empty(0, np.uint64), *parts])


def requests(block: int, buckets: int, keys: np.ndarray, first_bucket: int = 0, **columns: np.ndarray) -> pa.Table:
    """One row per bucket with the block's sorted keys and their further values."""
    bounds = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    edges = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    used = np.flatnonzero(np.diff(edges))
    packed = {name: pa.array([pack_keys(values[edges[b]:edges[b + 1]]) if name == "keys" else
                              pack(values[edges[b]:edges[b + 1]]) for b in used], pa.binary())
              for name, values in {"keys": keys, **columns}.items()}
    return pa.table({"block": pa.array(np.full(len(used), block, np.int32)),
                     "bucket": pa.array((used + first_bucket).astype(np.int32)), **packed})


def replies(rows: pa.Table, values: np.ndarray) -> pa.Table:
    """Answers to the requests ``rows``: one of ``values`` for each of their keys."""
    ends = np.cumsum([len(x.as_py()) // 8 for x in rows["keys"]])
    return pa.table({"block": rows["block"], "bucket": rows["bucket"],
                     "reply": pa.array([pack(x) for x in np.split(values, ends[:-1])], pa.binary())})


def answered(asked: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str = REPLY) -> DataFrame:
    """Replies of all buckets."""
    return asked.groupBy("bucket").applyInArrow(answer, schema)


def reply_values(rows: pa.Table, dtype: str) -> np.ndarray:
    """A block's replies in the order of its sorted keys."""
    order = np.argsort(rows["bucket"].to_numpy(), kind="stable")
    return unpack(rows["reply"].take(pa.array(order)), dtype)
