"""Positions within groups that stay balanced when one group is huge.

``row_number().over(Window.partitionBy(group))`` sorts each whole group in a
single task, so one submission or user holding a third of all rows would
serialise the job.  :func:`number_within` instead range-partitions on the
group *and* the ordering columns, so a hot group is spread over many tasks,
numbers rows locally, and adds per-partition offsets computed from a tiny
(group, partition) table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.session import checkpoint_root


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within(df: DataFrame, group_cols: list[str], order_cols: list, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group, following ``order_cols``.

    ``order_cols`` must order each group totally (ties make the numbering
    arbitrary).  They may be column names or sort expressions such as
    ``F.col("x").desc()``.  The tagged rows are checkpointed to the shared
    checkpoint folder, so the ids used for the offsets are stable even if an
    executor is lost and the plan is recomputed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [_as_col(c) for c in order_cols]
    keys = [F.col(g) for g in group_cols] + order
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Range partitioning samples its input before shuffling it; keep the
    # input so it is computed once (lost blocks are recomputed from lineage).
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (source.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    source.unpersist()
    blocks = (tagged.groupBy(*group_cols, "_part")
              .agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (tagged.join(blocks.select(*group_cols, "_part", "_first", "_offset"), [*group_cols, "_part"])
            .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(1))
            .drop("_part", "_mono", "_first", "_offset"))


def top_k_within(df: DataFrame, group_cols: list[str], order_cols: list, k: int, name: str) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so at most ``k`` rows per group leave each map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*[_as_col(c) for c in order_cols])
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
