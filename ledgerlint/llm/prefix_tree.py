"""Prefix tree of conversations: which openings they share, and what sharing saves.

A conversation becomes a key of fixed-width turn ids.  Tasks build adaptive
radix trees over ranges of the sorted keys.  Only the openings of a range's
first and last key can continue in another range: what a task knows of those is
passed on and merged in ever fewer ranges, while all other nodes are final.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.common import join_measured, materialize

#: Bytes of a turn's id: a digest of role and text, and the text's length, big-endian.
DIGEST, WIDTH = 16, 20
#: Bytes of keys from which one task builds a tree, and below which a task isn't worthwhile.
TASK_BYTES, LEAST_BYTES = 8_000_000, 100_000
#: Ids written into one piece of a node's list of conversations.
PIECE_IDS = 100_000
NONE = 2**63 - 1

ITEM = "key binary, convs long, conv_id long, end_id long, children long, leaves long, saved long"
RESULT = f"{ITEM}, depth long, parent_conv_id long, opening binary, parent_opening binary"
COLUMNS = [column.split()[0] for column in RESULT.split(", ")]


class Branches:
    """Children of a tree node by their first byte.

    Up to 4, then up to 16 children lie beside a list of their bytes.  Up to 48
    are found through a table of 256 places, and more have a place each.
    """

    __slots__ = ("room", "labels", "nodes")

    def __init__(self) -> None:
        self.room, self.labels, self.nodes = 4, bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.room == 256:
            return self.nodes[byte]
        at = self.labels[byte] - 1 if self.room == 48 else self.labels.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace that of the same byte."""
        if self.room < 256 and self.get(byte) is None and len(self.nodes) == self.room:
            self._grow()
        if self.room == 256:
            self.nodes[byte] = node
            return
        at = self.labels[byte] - 1 if self.room == 48 else self.labels.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return
        self.nodes.append(node)
        if self.room == 48:
            self.labels[byte] = len(self.nodes)
        else:
            self.labels.append(byte)

    def _grow(self) -> None:
        held = [(child.path[0], child) for child in self]
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            self.labels = bytearray(256)
            for place, (byte, _) in enumerate(held, 1):
                self.labels[byte] = place
        elif self.room == 256:
            self.labels, self.nodes = bytearray(), [None] * 256
            for byte, child in held:
                self.nodes[byte] = child

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """A tree node: the bytes from its parent to it, its children, and what its own key holds."""

    __slots__ = ("path", "branches", "item")

    def __init__(self, path: bytes, item: Item | None = None) -> None:
        self.path, self.branches, self.item = path, Branches(), item


class Item:
    """What is known below one opening: conversations and their smallest id, the
    smallest id of those that end there, and its children, leaves and savings."""

    __slots__ = ("key", "convs", "first", "end", "children", "leaves", "saved")

    def __init__(self, key: bytes | None = None, convs: int = 0, first: int = NONE, end: int | None = None, children: int = 0,
                 leaves: int = 0, saved: int = 0) -> None:
        self.key, self.convs, self.first, self.end = key, convs, first, end
        self.children, self.leaves, self.saved = children, leaves, saved

    def add(self, other: Item) -> None:
        self.key = self.key if self.key is not None else other.key
        self.convs += other.convs
        self.first = min(self.first, other.first)
        self.end = other.end if self.end is None else self.end
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common beginning, by halving the part in doubt."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, item: Item) -> None:
    """Put an item at the end of its key, splitting a compressed path where it leaves it."""
    node, at, key = root, 0, item.key
    while at < len(key):
        child = node.branches.get(key[at])
        if child is None:
            node.branches.put(key[at], Node(key[at:], item))
            return
        common = shared_bytes(child.path, key[at:at + len(child.path)])
        if common < len(child.path):
            middle = Node(child.path[:common])
            node.branches.put(key[at], middle)
            child.path = child.path[common:]
            middle.branches.put(child.path[0], child)
            child = middle
        node, at = child, at + common
    if node.item is None:
        node.item = item
    else:
        node.item.add(item)


def turn_nodes(root: Node, first: bytes, last: bytes, whole: bool) -> Iterator[tuple]:
    """Records of all openings in the tree that end with a turn.

    Openings of ``first`` and ``last`` are passed on as items, unless the tree is
    ``whole``; all others are final nodes.
    """
    order = [(root, -1, 0, 0, 0)]  # node, place of its parent, bytes before it, bytes to its end shared with first and with last
    for place, (node, _, _, with_first, with_last) in enumerate(order):
        end = order[place][2] + len(node.path)
        for child in node.branches:
            size = len(child.path)
            order.append((child, place, end,
                          end + shared_bytes(child.path, first[end:end + size]) if with_first == end else with_first,
                          end + shared_bytes(child.path, last[end:end + size]) if with_last == end else with_last))
    below = [Item() for _ in order]
    orphans: list[list[list]] = [[] for _ in order]  # final nodes whose parent is still to come
    for place in range(len(order) - 1, -1, -1):
        node, parent, start, *shared = order[place]
        total, waiting = below[place], orphans[place]
        known_before = node.item is not None
        if node.item is not None:
            total.add(node.item)
        end = start + len(node.path)
        key = total.key
        stop = start if place else -1
        for depth in range(end - end % WIDTH, stop, -WIDTH):
            opening = key[:depth] if known_before and depth == end else None
            if not whole and depth <= max(shared):
                if total.convs:
                    opening = key[:depth]
                    yield (opening, total.convs, total.first, total.end, total.children, total.leaves, total.saved,
                           None, None, None, None)
                    for record in waiting:
                        record[-1] = md5(opening).digest()
                        yield tuple(record)
                total, waiting = Item(), []
            else:
                total.leaves = total.leaves if total.children else 1
                total.saved += (total.convs - 1) * int.from_bytes(key[depth - WIDTH + DIGEST:depth], "big") if depth else 0
                for record in waiting:
                    record[-3] = total.first
                    yield tuple(record)
                waiting = [[None, total.convs, total.first, total.end, total.children, total.leaves, total.saved,
                            depth // WIDTH, None, md5(opening).digest() if opening is not None else None, None]]
                total = Item(key, total.convs, total.first, None, 1, total.leaves, total.saved)
            known_before = False
        if place:
            below[parent].add(total)
            orphans[parent] += waiting
        else:
            yield from map(tuple, waiting)


def _build(whole: bool):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, first, last = Node(b""), None, b""
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                insert(root, Item(*values))
                first, last = values[0] if first is None else first, values[0]
        if first is None:
            return
        rows = []
        for record in turn_nodes(root, first, last, whole):
            rows.append(record)
            if len(rows) == 10_000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    return build


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary() if kind == "binary" else pa.int64() for kind in (column.split()[1] for column in RESULT.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], COLUMNS)


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn_id = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id.alias("id")).alias("turn"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda x: x["id"]), "")
    keys = rows.groupBy("conv_id").agg(F.unhex(joined).alias("key"))
    if conversations is not None:
        keys = conversations.where("conv_id is not null").select("conv_id").distinct().join(keys, "conv_id", "full").select(
            "conv_id", F.coalesce("key", F.lit(b"")).alias("key"))
    return keys


def _end_digests(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """(end_id, digest) for each key that several conversations have.

    Their ids are written into pieces by many tasks; the digest reads the pieces in
    order and never holds more than one batch of them.
    """
    shared = groups.where("convs > 1").select(F.col("key").alias("shared"), "end_id")
    ids = keys.join(shared, F.col("key") == F.col("shared")).select("end_id", "conv_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, convs = batch["end_id"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(ends)) if not i or ends[i] != ends[i - 1]]
            pieces = [(i, min(i + PIECE_IDS, stop)) for start, stop in zip(starts, [*starts[1:], len(ends)])
                      for i in range(start, stop, PIECE_IDS)]
            yield pa.RecordBatch.from_pydict({"end_id": [ends[i] for i, _ in pieces], "first": [convs[i] for i, _ in pieces],
                                              "ids": [",".join(map(str, convs[i:j])) for i, j in pieces]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["end_id"].to_pylist(), batch["ids"].to_pylist()):
                if at == end:
                    state.update(b",")
                else:
                    done += [(end, state.hexdigest())] if state else []
                    end, state = at, sha256()
                state.update(ids.encode())
            yield row_batch(done)
        yield row_batch([(end, state.hexdigest())] if state else [])

    def row_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                          ["end_id", "digest"])

    pieces = ids.repartitionByRange("end_id", "conv_id").sortWithinPartitions("end_id", "conv_id").mapInArrow(
        write, "end_id long, first long, ids string")
    return pieces.repartition("end_id").sortWithinPartitions("end_id", "first").mapInArrow(digest, "end_id long, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, task_bytes: int = TASK_BYTES,
                least_bytes: int = LEAST_BYTES) -> DataFrame:
    """One row per distinct opening (the first turns' roles and texts) of conversations.

    ``turns`` has conv_id, turn (order; null first), role and text, null counting as
    empty; of turns with the same number the order is fixed but arbitrary.  Rows
    without conv_id and other columns are ignored.  ``conversations`` (conv_id) may
    add conversations without turns.  No conversations give no rows.

    Returns conv_id (the smallest with that opening), depth (its turns), the
    parent's conv_id (null for the root), n_convs, n_children, n_leaves of its
    subtree, saved_tokens (characters that conversations below it needn't store
    again) and ends_sha256 (digest of the comma-joined ids of conversations that
    end there).  A task holds a conversation's turn ids, 20 bytes each, but no texts.
    """
    keys = materialize(_keys(turns, conversations))
    groups = materialize(keys.groupBy("key").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("conv_id")).select(
        "key", "convs", "conv_id", F.col("conv_id").alias("end_id"), *(F.lit(0).cast("long").alias(x) for x in ("children", "leaves", "saved"))))
    items, found, tasks = groups, None, None
    while tasks != 1:
        size = items.agg(F.sum(F.octet_length("key"))).first()[0] or 0
        busy = min(turns.sparkSession.sparkContext.defaultParallelism, size // least_bytes)
        tasks = min(1 + max(size // task_bytes, busy), max(1, tasks // 2) if tasks else NONE)
        ranges = items.coalesce(1) if tasks == 1 else items.repartitionByRange(tasks, "key")
        built = materialize(ranges.sortWithinPartitions("key").mapInArrow(_build(tasks == 1), RESULT))
        nodes, items = built.where("depth is not null"), built.where("depth is null").select(groups.columns)
        found = nodes if found is None else found.unionByName(nodes)
    openings = found.where("opening is not null").select(F.col("opening").alias("known"), F.col("conv_id").alias("known_conv_id"))
    placed = join_measured(found, openings, F.col("parent_opening") == F.col("known"), "left")
    digests = _end_digests(keys, groups).withColumnRenamed("end_id", "at")
    ids = F.coalesce(F.col("end_id").cast("string"), F.lit("")).cast("binary")
    return placed.join(digests, F.col("end_id") == F.col("at"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "known_conv_id").alias("parent_conv_id"), F.col("convs").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(ids, 256)).alias("ends_sha256"))
