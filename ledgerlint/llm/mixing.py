"""Mixing sources to target weights by hierarchical budgeting.

A token budget is handed down a tree (by default domain, language, source) in
proportion to target weights.  A node can take no more than its documents give
in the allowed number of epochs; what it leaves goes to its siblings first and,
once they are full too, to its ancestors' siblings.  Each leaf then fills its
budget with whole epochs and a token-prefix of one more seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.common import join_measured, materialize, read_table

LEVELS = ("domain", "lang", "source")
#: Target weights by path in the tree; a path that is missing weighs 1.
CORPUS_WEIGHTS = {("long",): 3.0, ("short",): 1.0, ("long", "en"): 3.0, ("short", "en"): 3.0}
MAX_EPOCHS = 4
#: Slices of a leaf's random order whose token counts are summed first.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space, as a token count that needs no vocabulary."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equality of path columns in which null is a value like any other."""
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[f"_{c}"]) for c in columns), F.lit(True))


def _weight(columns: Sequence[str], weights: Mapping[tuple, float]) -> Column:
    """The weight of a node at the depth of ``columns``."""
    out = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(columns):
            match = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, path)))
            out = F.when(match, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, budget: float, levels: Sequence[str] = LEVELS,
                 weights: Mapping[tuple, float] | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``budget`` to ``leaves`` (one row per path, with ``tokens``).

    Siblings share their parent's budget in proportion to weight, up to their
    capacity.  Ordered by capacity per weight, the fill level is the largest
    of (what is left) / (weight that is left).  A weight of 0 gets nothing.
    """
    parents = None
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[:depth - 1])
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("_room"))
                 .withColumn("_weight", _weight(path, weights or {}))
                 .withColumn("_room", F.when(F.col("_weight") > 0, F.col("_room")).otherwise(0.0)))
        if parents is None:
            nodes = nodes.withColumn("_given", F.lit(float(budget)))
        else:
            upper = parents.select(*(F.col(c).alias(f"_{c}") for c in above), F.col("budget").alias("_given"))
            nodes = nodes.join(upper, _same(nodes, upper, above)).drop(*(f"_{c}" for c in above))
        siblings = Window.partitionBy(*above)
        by_room = siblings.orderBy(F.col("_room") / F.nullif(F.col("_weight"), F.lit(0.0)), *path)
        so_far = by_room.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("_given") - F.coalesce(F.sum("_room").over(so_far), F.lit(0.0))
        weight_left = F.sum("_weight").over(siblings) - F.coalesce(F.sum("_weight").over(so_far), F.lit(0.0))
        nodes = nodes.withColumn("_level", left / F.nullif(weight_left, F.lit(0.0)))
        nodes = nodes.withColumn("_level", F.max("_level").over(siblings))
        parents = nodes.select(*path, F.greatest(F.lit(0.0), F.least(
            "_room", F.col("_weight") * F.coalesce("_level", F.lit(0.0)))).alias("budget"))
    found = parents.select(*(F.col(c).alias(f"_{c}") for c in levels), "budget")
    return leaves.drop("budget").join(found, _same(leaves, found, levels)).drop(*(f"_{c}" for c in levels))


def mix_documents(docs: DataFrame, levels: Sequence[str], tokens: Column, budget: float | None = None,
                  weights: Mapping[tuple, float] | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 23,
                  id_column: str = "doc_id") -> DataFrame:
    """Documents repeated once per epoch they are drawn for, with ``epoch`` and ``tokens``.

    The budget defaults to the tokens at hand.  A document is drawn for all
    full epochs and for the last one if it lies in the token-prefix of that
    epoch's order.  Rows with equal ids stand at one place of an order and are
    drawn together.  Null levels form leaves of their own.
    """
    docs = docs.drop("epoch").withColumn("tokens", tokens)
    leaves = materialize(docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    shared = leaf_budgets(leaves, budget, levels, weights, max_epochs)
    # Rounding must not turn a budget of whole epochs into one that lacks a token.
    epochs = F.floor(F.col("budget") / F.nullif("tokens", F.lit(0)) + 1e-9)
    plan = materialize(shared.select(
        *(F.col(c).alias(f"_{c}") for c in levels), F.coalesce(epochs, F.lit(0)).alias("_full"),
        (F.col("budget") - F.coalesce(epochs, F.lit(0)) * F.col("tokens")).alias("_rest")))
    drawn = join_measured(docs, plan, _same(docs, plan, levels)).withColumn(
        "_place", F.xxhash64(F.lit(seed), F.col("_full"), F.col(id_column))).withColumn(
        "_slice", F.shiftright("_place", 52))

    # The slice in which each leaf's prefix ends, then the exact place within it.
    leaf = Window.partitionBy(*levels)
    slices = (drawn.groupBy(*levels, "_slice").agg(F.sum("tokens").alias("_sum"), F.first("_rest").alias("_left"))
              .withColumn("_before", F.sum("_sum").over(leaf.orderBy("_slice")) - F.col("_sum"))
              .where((F.col("_before") <= F.col("_left")) & (F.col("_before") + F.col("_sum") > F.col("_left")))
              .select(*(F.col(c).alias(f"_{c}") for c in levels), F.col("_slice").alias("_end"), "_before"))
    slices = materialize(slices)
    slim = drawn.select(*levels, "tokens", "_place", "_slice", "_rest")
    ends = join_measured(slim, slices, _same(slim, slices, levels) & (slim["_slice"] == slices["_end"]))
    running = F.col("_before") + F.sum("tokens").over(leaf.orderBy("_place"))
    beyond = (ends.withColumn("_running", running).where(F.col("_running") > F.col("_rest"))
              .groupBy(*levels).agg(F.min("_place").alias("_stop"))
              .select(*(F.col(c).alias(f"_{c}") for c in levels), "_stop"))
    beyond = materialize(beyond)
    kept = drawn.drop(*(f"_{c}" for c in levels))
    kept = join_measured(kept, beyond, _same(kept, beyond, levels), "left")
    copies = F.col("_full") + F.when(F.col("_stop").isNull() & (F.col("_rest") > 0) | (F.col("_place") < F.col("_stop")),
                                     1).otherwise(0)
    return (kept.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.greatest(copies, F.lit(1))).cast("array<int>")))
            .where(copies > 0)
            .drop("_full", "_rest", "_place", "_slice", "_stop", *(f"_{c}" for c in levels)))


def text_length_domain(tokens: Column) -> Column:
    """Long-form or short-form text, the top level when a corpus names no domains."""
    return F.when(tokens >= 400, "long").otherwise("short")


def mix_corpus(docs: DataFrame, budget: float | None = None) -> DataFrame:
    """A corpus mixed to its production weights."""
    tokens = word_count()
    return mix_documents(docs.withColumn("domain", text_length_domain(tokens)), LEVELS, tokens, budget, CORPUS_WEIGHTS)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every draw of a document for the training mix, without its text."""
    return mix_corpus(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "domain", "lang", "source", "tokens", "epoch")
