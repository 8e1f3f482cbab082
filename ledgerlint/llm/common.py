"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.session import checkpoint_root

#: Rows in an Arrow batch.  Documents can be megabytes long, so batches are
#: kept far below Spark's default to bound what a Python worker holds.
BATCH_ROWS = 500

#: A table is broadcast only if it has no more rows than this.
BROADCAST_ROWS = 100_000


def use_document_settings(spark: SparkSession) -> None:
    """Arrow batches sized for whole documents, and unions whose inputs may
    differ in partitions, as they do once adaptive execution coalesces one."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read with the settings for documents."""
    use_document_settings(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def beside_others(docs: DataFrame, names: Sequence[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` to the columns ``names``; the other columns come back unchanged.

    They wait in one column that the operator passes through, so their names
    can't clash with its own.  The result has the columns of ``docs``.
    """
    others = [c for c in docs.columns if c not in names]
    if not others:
        return operator(docs).select(docs.columns)
    set_aside = F.struct(*(F.col(f"`{c}`") for c in others)).alias("set_aside")
    result = operator(docs.select(*(c for c in docs.columns if c in names), set_aside))
    return result.select(*(F.col("set_aside").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns))


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder below the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_measured(rows: DataFrame, small: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join a materialised summary table, broadcasting it only if it is small."""
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return rows.join(small, condition, how)
