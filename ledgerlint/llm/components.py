"""Connected components, within a task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.common import materialize


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets that ``labels`` names wherever ``a[i]`` is linked to ``b[i]``.

    ``labels[x]`` is the smallest member of x's set, so it starts as arange.
    """
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (node, root), ids being long.

    ``links`` has columns a and b; direction, repeats and self-links do not
    matter, and links with a null end are ignored.  Each round hangs every
    node's neighbours below the smallest one, first for larger neighbours, then
    for smaller ones, until all components are stars.  Rounds grow with the
    logarithm of the component size, and no step gathers a node's links.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = materialize(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        nearest = edges.groupBy(F.col("b").alias("at")).agg(F.first("b").alias("low")).unionByName(
            edges.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))).groupBy("at").agg(F.min("low").alias("low"))
        larger = edges.join(nearest, edges["b"] == nearest["at"]).select("a", F.col("low").alias("b")).distinct()
        lowest = larger.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, larger["a"] == lowest["at"]).select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.distinct())
