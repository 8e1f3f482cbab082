"""Two-pass external shuffle into training shards.

Pass one scatters whole rows over memory-sized buckets by a seeded hash; pass
two shuffles each bucket with Fisher-Yates and writes it.  The buckets laid end
to end are one random order of all rows, which is cut into shards of equal row
counts, so each bucket is a range of slots and several tasks write one shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, MapType, StringType, StructField, StructType

from ledgerlint.llm.common import join_measured, materialize, read_table, shared_folder

#: Buckets are so many that their mean stays within these; a task holds one at a time.
BUCKET_ROWS = 50_000
BUCKET_BYTES = 8_000_000


def fisher_yates(n: int, rng: np.random.Generator) -> np.ndarray:
    """A random order of n rows; numpy's shuffle is Fisher-Yates."""
    order = np.arange(n)
    rng.shuffle(order)
    return order


def _row_bytes(rows: DataFrame) -> Column:
    """Bytes of a row's columns of variable length, nested ones as text."""
    size = F.lit(0).cast("long")
    for field in rows.schema:
        kind, column = field.dataType, F.col(f"`{field.name}`")
        if isinstance(kind, (ArrayType, MapType, StructType)):
            column = column.cast("string")
        elif not isinstance(kind, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(column), F.lit(0))
    return size


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17, bucket_rows: int = BUCKET_ROWS,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0) to all rows.

    Shard sizes differ by one row at most.  The order depends on the seed and
    the rows' content only.  Existing columns of those names are replaced, and
    all others kept whatever they are called and hold.  Equal rows are
    interchangeable, and an empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    total, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(rows)), F.lit(0))).first()
    buckets = max(1, -(-total // bucket_rows), -(-size // bucket_bytes))
    # Maps have no hash of their own; their text does.
    content = (F.col(f"`{f.name}`").cast("string") if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in rows.schema)
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    scattered = rows.select(row, F.xxhash64(F.lit(seed), *content).alias("_hash")).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    # One row per bucket: where its rows begin in the order of all rows.
    sizes = scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = materialize(sizes.select(F.col("_bucket").alias("_of"), F.coalesce(before, F.lit(0)).alias("_start")))
    placed = join_measured(scattered, starts, F.col("_bucket") == F.col("_of")).drop("_of")

    def shuffle(bucket: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, bucket["_bucket"][0].as_py()])
        order = np.argsort(bucket["_hash"].to_numpy(), kind="stable")
        bucket = bucket.take(pa.array(order[fisher_yates(len(bucket), rng)]))
        place = bucket["_start"].to_numpy() + np.arange(len(bucket))
        shard = place * shards // total
        slot = place - -(-shard * total // shards)
        return bucket.select(["row"]).append_column("shard", pa.array(shard, pa.int32())).append_column(
            "slot", pa.array(slot, pa.int64()))

    schema = StructType([placed.schema["row"], StructField("shard", IntegerType()), StructField("slot", LongType())])
    # Neighbouring buckets go to one task, whose rows are then one range of slots.
    return placed.repartitionByRange("_bucket").groupBy("_bucket").applyInArrow(shuffle, schema).select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write all rows below ``folder``/shard=N, each file in slot order.

    Rows stay in the tasks that hold them, so a shard has a file from each.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Write whole documents into shards; shard, slot, size and checksum of each as read back."""
    sharded = shuffle_into_shards(read_table(spark, tables_dir, "documents"), shards)
    folder = shared_folder(spark, "shards")
    write_shards(sharded, folder)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(sharded.schema).parquet(folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
