"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to integers.  The index holds blocks of vectors, and
of each component every bit as a bitmap over the block's rows.  A query's
scores of a whole block come from adding these slices with AND, OR and XOR;
the best rows are then read off the score's own slices from the highest down.
Rows that are equal in all of them are the boundary: there the smaller id wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.common import materialize, read_table

#: Vectors in a block of the index, and queries that meet a block at once.
BLOCK_ROWS = 16_384
QUERY_ROWS = 256
#: Bytes of index blocks and queries that Spark hands a Python worker at once.
BATCH_BYTES = 64_000_000
ALL = np.uint64(2**64 - 1)


def slice_components(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bit slices of a block, whose rows are integer vectors.

    Each component counts from its smallest value in the block.  Returns these
    values, the component and the bit that each slice belongs to, and the slices.
    """
    low = values.min(axis=0)
    above = (values - low).astype(np.uint64)
    bits = np.array([int(x).bit_length() for x in above.max(axis=0)], np.int64)
    component = np.repeat(np.arange(len(bits)), bits)
    bit = np.concatenate([np.arange(n) for n in bits] or [np.empty(0, np.int64)]).astype(np.int64)
    rows = np.zeros((len(bit), -(-len(values) // 64) * 64), np.uint8)
    for at, (c, b) in enumerate(zip(component, bit)):
        rows[at, :len(values)] = (above[:, c] >> np.uint64(b)) & np.uint64(1)
    return low, component, bit, np.packbits(rows, axis=1, bitorder="little").view(np.uint64)


def add_slices(weighted: dict[int, np.ndarray], words: int) -> list[np.ndarray]:
    """Add bitmaps, each counting 2 to the power of its key, into one slice per power.

    Of three bitmaps of one power, two are left: their sum, and a carry to the next power.
    """
    total, power = [], 0
    while weighted:
        rows, carries = weighted.pop(power, np.empty((0, words), np.uint64)), []
        while len(rows) > 1:
            n = len(rows) // 3
            if n:
                a, b, c, rest = rows[:n], rows[n:2 * n], rows[2 * n:3 * n], rows[3 * n:]
                odd = a ^ b
                carries.append((a & b) | (odd & c))
                rows = np.concatenate([odd ^ c, rest])
            else:
                carries.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
        total.append(rows[0] if len(rows) else np.zeros(words, np.uint64))
        power += 1
        if carries:
            weighted[power] = np.concatenate([*carries, *([weighted[power]] if power in weighted else [])])
    return total


def score_slices(query: np.ndarray, low: np.ndarray, component: np.ndarray, bit: np.ndarray,
                 slices: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Slices of all rows' inner products with ``query``, less a constant that is also returned.

    A negative factor counts how far a component is below the highest value its bits can hold.
    """
    negative, factor = query < 0, np.abs(query)
    signed = slices ^ np.where(negative, ALL, np.uint64(0))[component][:, None]
    weight, rows = [], []
    for power in range(int(factor.max(initial=0)).bit_length()):
        used = np.flatnonzero((factor[component] >> power) & 1)
        weight.append(bit[used] + power)
        rows.append(used)
    weight, rows = np.concatenate([*weight, np.empty(0, np.int64)]), np.concatenate([*rows, np.empty(0, np.int64)])
    total = add_slices({int(p): signed[rows[weight == p].astype(np.int64)] for p in np.unique(weight)}, slices.shape[1])
    highest = np.zeros(len(query), object)
    np.add.at(highest, component, np.array([1 << int(b) for b in bit], object))
    constant = sum(int(q) * int(m) for q, m in zip(query, low)) + sum(int(q) * int(h) for q, h in zip(query, highest) if q < 0)
    return total, constant


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(total: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
    """The k candidates of highest total; of equal ones, those that come first."""
    sure, open_ = np.zeros_like(candidates), candidates
    for rows in reversed(total):
        ahead = sure | (open_ & rows)
        count = int(np.bitwise_count(ahead).sum())
        if count > k:
            open_ = open_ & rows
        else:
            sure, open_ = ahead, open_ & ~rows
            if count == k:
                return _rows_of(sure)
    certain = _rows_of(sure)
    return np.concatenate([certain, _rows_of(open_)[:k - len(certain)]])


def _matrix(column: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of one length as rows of integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(column), -1)


def _build_block(scale: int):
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        low, component, bit, slices = slice_components(_matrix(rows["embedding"], scale))
        packed = {"ids": rows["id"].to_numpy(), "low": low, "component": component, "bit": bit, "slices": slices}
        return pa.table({"length": rows["length"][:1], "block": rows["block"][:1],
                         **{name: pa.array([x.astype("<i8" if name != "slices" else "<u8").tobytes()], pa.binary())
                            for name, x in packed.items()}})

    return build


def _search(k: int, scale: int):
    """The k best rows of the block in each record, for each of its queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at] for name in batch.schema.names}
                ids, low, component, bit = (np.frombuffer(row[name].as_py(), "<i8") for name in ("ids", "low", "component", "bit"))
                words = -(-len(ids) // 64)
                slices = np.frombuffer(row["slices"].as_py(), "<u8").reshape(-1, words)
                every = np.zeros(words * 64, np.uint8)
                every[:len(ids)] = 1
                asked = row["queries"].values
                found = []
                for query_id, query in zip(asked.field("id").to_pylist(), _matrix(asked.field("embedding"), scale)):
                    others = every.copy()
                    others[:len(ids)][ids == query_id] = 0
                    total, constant = score_slices(query, low, component, bit, slices)
                    for best in best_rows(total, np.packbits(others, bitorder="little").view(np.uint64), k).tolist():
                        word, shift = divmod(best, 64)
                        score = constant + sum((int(x[word]) >> shift & 1) << power for power, x in enumerate(total))
                        found.append((query_id, int(ids[best]), score))
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, block_rows: int = BLOCK_ROWS,
                    query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have columns vec_id and embedding; others are ignored.  Components count
    as floor(scale * x).  Of equal scores the smaller vec_id ranks first, and a
    query never finds its own vec_id.  Returns query_id, rank (from 1), vec_id and
    score; fewer than k rows where there are fewer vectors.

    Vectors that are null or hold a null or non-finite component take no part, nor
    do those without vec_id or so long (2 to the power of 30 after scaling) that a
    score might not fit 64 bits.  Only vectors with equally many components have an
    inner product.  Of several rows with one vec_id, that with the lowest vector counts.
    """
    spark = vectors.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def usable(rows: DataFrame) -> DataFrame:
        square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x.cast("double") * scale) ** 2)
        return rows.where(F.col("vec_id").isNotNull() & (square < 2.0**60)).groupBy(F.col("vec_id").alias("id")).agg(
            F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding"))

    rows, asked = materialize(usable(vectors)), materialize(usable(queries))
    blocks, parts = 1 + rows.count() // block_rows, 1 + asked.count() // query_rows
    index = materialize(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                        .groupBy("length", "block").applyInArrow(_build_block(scale), "length int, block int, ids binary, "
                                                                 "low binary, component binary, bit binary, slices binary"))
    # Every group of queries goes to every block; a block meets one group at a time.
    grouped = asked.groupBy("length", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("id", "embedding")).alias("queries"))
    pairs = grouped.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(index, ["length", "block"])
    found = pairs.select("queries", "ids", "low", "component", "bit", "slices").mapInArrow(
        _search(k, scale), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
