"""Tables that a stream keeps up to date, batch by batch."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.plans.saves import NumberedSaves

BUCKETS = 64


class KeyedTable:
    """Current rows by key, in hash buckets.

    A batch adds a save with those buckets in which it changes a row; files of
    other buckets stay as they are.  A batch that is repeated after a stop changes
    nothing more.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.schema, self.keys, self.buckets = spark, schema, keys, buckets
        self.saves = NumberedSaves(spark, path, "bucket int", key="bucket")

    def read(self) -> DataFrame:
        if self.saves.headers().isEmpty():
            return self.spark.createDataFrame([], self.schema)
        return self.saves.rows("rows").drop("bucket")

    def merge(self, changed: DataFrame, epoch_id: int | None = None) -> None:
        """Put the rows of ``changed`` in place of those with equal keys."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        changed = changed.withColumn("bucket", bucket).checkpoint(eager=True)
        touched = [row["bucket"] for row in changed.select("bucket").distinct().collect()]  # no more than there are buckets
        if not touched:
            return
        rows = changed
        if not self.saves.headers().isEmpty():
            new = changed.select(*(F.col(k).alias(f"new_{k}") for k in self.keys))
            same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in self.keys))
            rows = self.saves.rows("rows").where(F.col("bucket").isin(touched)).join(new, same, "left_anti").unionByName(changed)
        self.saves.save(changed.select("bucket").distinct(), {"rows": rows})
