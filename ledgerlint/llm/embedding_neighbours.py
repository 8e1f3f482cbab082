"""Embedding near-duplicates by PCA-ordered tiled comparison.

Vectors are turned onto the principal axes of all vectors as long as they are.  Tiles of
vectors are compared on the leading axes first; the norms of what is left bound
the rest of each product, and a pair is dropped as soon as its cosine can no
longer reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.common import materialize, read_table
from ledgerlint.llm.components import component_roots, merge_labels

THRESHOLD = 0.95
TILE_ROWS = 4096
#: Axes by which far tiles are told apart, and axes compared in each step.
CELL_AXES = 2
STEP = 16
#: Products that a task holds at once.
BLOCK_PAIRS = 2_000_000
#: Products this close to the threshold are computed anew from the vectors.
ROUNDING = 1e-9


def _vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The batch's embeddings as unit vectors in double precision."""
    column = batch["embedding"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge or tiny numbers finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each number of components that the batch's vectors have."""
    sizes = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        yield size, batch.take(pa.array(np.flatnonzero(sizes == size)))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components, the axes of all unit vectors that have it, as
    columns by falling share of the vectors' length."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in _by_size(batch):
                rows = _vectors(part)
                totals[size] = totals.get(size, 0.0) + rows.T @ rows
        for size, total in totals.items():
            yield pa.RecordBatch.from_pydict({"size": np.full(total.size, size), "cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("embedding").mapInArrow(moments, "size long, cell long, value double").groupBy("size", "cell").agg(F.sum("value"))
    # The number of components squared, whatever the table's length.
    values = {size: np.array([x[2] for x in rows]) for size, rows in groupby(sorted(cells.collect()), itemgetter(0))}
    return {size: np.linalg.eigh(x.reshape(size, size))[1][:, ::-1] for size, x in values.items()}


def near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of a and b (unit vectors) whose cosine reaches the threshold."""
    ta, tb = a @ axes, b @ axes
    rest = lambda x: np.sqrt(np.maximum(0, np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]))
    ra, rb = rest(ta), rest(tb)
    size, dims = max(1, BLOCK_PAIRS // max(1, len(b))), a.shape[1]
    for start in range(0, len(a), size):
        block = slice(start, start + size)
        dots = ta[block, :STEP] @ tb[:, :STEP].T
        reach = dots if dims <= STEP else dots + np.outer(ra[block, STEP], rb[:, STEP])
        i, j = np.nonzero(reach >= threshold - ROUNDING)
        dots, i = dots[i, j], i + start
        for k in range(STEP, dims, STEP):
            dots = dots + np.einsum("ij,ij->i", ta[i, k:k + STEP], tb[j, k:k + STEP])
            reach = dots if k + STEP >= dims else dots + ra[i, k + STEP] * rb[j, k + STEP]
            near = reach >= threshold - ROUNDING
            i, j, dots = i[near], j[near], dots[near]
        close = dots < threshold + ROUNDING
        dots[close] = np.einsum("ij,ij->i", a[i[close]], b[j[close]])
        yield i[dots >= threshold], j[dots >= threshold]


def _with_cells(vectors: DataFrame, axes: dict[int, np.ndarray], width: float) -> DataFrame:
    """Add the size of each vector and its cell on the leading axes."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in _by_size(batch):
                where = np.floor(_vectors(part) @ axes[size][:, :CELL_AXES] / width).astype(np.int64)
                cell = where @ (1000 ** np.arange(where.shape[1]))
                yield part.append_column("size", pa.array(np.full(len(cell), size))).append_column("cell", pa.array(cell))

    return vectors.mapInArrow(place, "id long, copies long, embedding array<float>, size long, cell long")


def _tile_pairs(parts: dict[tuple[int, int], int]):
    """Repeat each vector for all pairs of tiles in which it can have a link."""
    steps = [x @ (1000 ** np.arange(CELL_AXES)) for x in np.array(list(product((-1, 0, 1), repeat=CELL_AXES)))]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            spread = (batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            sizes = batch["size"].to_numpy()
            for size, cell in np.unique(np.stack([sizes, cells], axis=1), axis=0).tolist():
                rows = np.flatnonzero((sizes == size) & (cells == cell))
                part = spread[rows].astype(np.int64) % parts[size, cell]
                own = np.array([f"{size}/{cell}/{p}" for p in range(parts[size, cell])], object)[part]
                for near in (cell + step for step in steps if (size, cell + step) in parts):
                    for q in range(parts[size, near]):
                        other = f"{size}/{near}/{q}"
                        yield batch.take(pa.array(rows)).select(["id", "copies", "embedding"]).append_column(
                            "tile", pa.array(own, pa.string())).append_column(
                            "first_tile", pa.array([min(x, other) for x in own], pa.string())).append_column(
                            "second_tile", pa.array([max(x, other) for x in own], pa.string()))

    return pair


def _compare_tiles(axes: dict[int, np.ndarray], threshold: float):
    def compare(pair: pa.Table) -> pa.Table:
        ids, copies, tile = pair["id"].to_numpy(), pair["copies"].to_numpy(), pair["tile"].to_pandas()
        units, single = _vectors(pair), pair["first_tile"][0] == pair["second_tile"][0]
        first = np.flatnonzero(tile == pair["first_tile"][0].as_py())
        second = first if single else np.flatnonzero(tile == pair["second_tile"][0].as_py())
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in near_pairs(units[first], units[second], axes[units.shape[1]], threshold):
            i, j = first[i], second[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            if not single:
                links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            labels = merge_labels(labels, i, j)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "to": ids[labels[found]]})

    return compare


def near_duplicate_components(vectors: DataFrame, threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links and component of each row of ``vectors`` (vec_id, embedding).

    Rows are linked if their cosine reaches the threshold, which only vectors with
    equally many components have.  Null, zero and non-finite vectors link with nothing.  Equal vectors are compared once and counted as often as they occur.
    """
    vectors = vectors.select("vec_id", "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    distinct = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    if distinct.isEmpty():
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    distinct = distinct.select("id", "copies", "embedding")
    axes = principal_axes(distinct)
    # Unit vectors that reach the threshold are no further apart than this.
    width = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6
    placed = materialize(_with_cells(distinct, axes, width))
    # Coordinates lie within -1 and 1, so cells are few however long the table.
    parts = {(r["size"], r["cell"]): -(-r["count"] // tile_rows) for r in placed.groupBy("size", "cell").count().collect()}
    pairs = placed.mapInArrow(_tile_pairs(parts), "id long, copies long, embedding array<float>, tile string, "
                              "first_tile string, second_tile string")
    found = materialize(pairs.groupBy("first_tile", "second_tile").applyInArrow(
        _compare_tiles(axes, threshold), "id long, links long, to long"))
    roots = component_roots(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy(F.col("id").alias("counted")).agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, F.col("id") == F.col("counted"), "left").join(roots, F.col("id") == F.col("node"), "left")
             .select(F.col("embedding").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "id").alias("component_id")))
    joined = vectors.join(known, (F.col("embedding") == F.col("of")) & F.col("vec_id").isNotNull(), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and keep flag of every embedding."""
    found = near_duplicate_components(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
