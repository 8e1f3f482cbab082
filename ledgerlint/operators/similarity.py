"""Nearest master code for unknown extract codes, by Levenshtein distance.

Most submissions are small, and there every unknown code is compared with every
master code of its submission.  The master codes travel in blocks, and a
code leaves a block with the nearest one in it, so no row is made per pair.

In a large submission most pairs are avoided.  Two codes within ``k`` edits
share a string obtained by deleting at most ``k`` characters from
each, so an equi-join on such deletion variants finds every master code
within the radius without enumerating code pairs.  A long code has too many
variants; there the equi-join is on pieces instead: of ``k + 1`` pieces of one
code, ``k`` edits leave at least one whole, moved by at most ``k`` places.
Only codes with no master code inside the radius are then compared with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import checkpoint_root

#: Codes longer than this are matched by pieces, others by deletion variants.
MAX_VARIANT_LENGTH = 24
#: Up to so many pairs of codes, comparing a submission's pairs costs less than making variants.
DIRECT_PAIRS = 1_000_000
#: Master codes in a block, on average.
BLOCK_KEYS = 500
#: Unknown codes of a submission that one task compares, on average.
SLICE_CODES = 2_000


def _deletions(col: str) -> Column:
    """Array of the strings obtained by deleting exactly one character."""
    s = F.col(col)
    n = F.length(s)
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n),
                                     lambda i: F.concat(F.substring(s, F.lit(1), i - 1),
                                                        F.substring(s, i + 1, n)))).otherwise(F.array())


def deletion_variants(df: DataFrame, col: str, radius: int) -> DataFrame:
    """Rows of ``df`` repeated once per distinct variant of ``col`` with at
    most ``radius`` deletions (the code itself included), as ``variant``."""
    out = df.withColumn("variant", F.col(col))
    frontier = out
    for _ in range(radius):
        frontier = (frontier.withColumn("_dels", _deletions("variant"))
                    .select(*df.columns, F.explode("_dels").alias("variant")))
        out = out.unionByName(frontier)
    return out.distinct()


def _pieces(df: DataFrame, col: str, radius: int, total: Column, shift: Column) -> DataFrame:
    """Rows of ``df`` with each of the ``radius + 1`` pieces that a code of
    ``total`` characters has, cut from ``col`` at the piece's place plus ``shift``."""
    start = F.floor(F.col("part") * F.col("total") / (radius + 1)).cast("int")
    stop = F.floor((F.col("part") + 1) * F.col("total") / (radius + 1)).cast("int")
    return (df.withColumn("total", total).withColumn("shift", shift)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(radius))))
            .where(start + F.col("shift") >= 0)
            .select(*df.columns, "total", "part",
                    F.substring(F.col(col), start + F.col("shift") + 1, stop - start).alias("piece")))


def long_candidates(codes: DataFrame, keys: DataFrame, radius: int) -> DataFrame:
    """Pairs of long codes that share a piece; every pair within ``radius`` is among them."""
    offsets = F.explode(F.sequence(F.lit(-radius), F.lit(radius)))
    # A short code can be within the radius of a long one.
    codes = codes.where(F.length("unknown_code") > MAX_VARIANT_LENGTH - radius)
    keys = keys.where(F.length("cons_unit") > MAX_VARIANT_LENGTH - radius)
    cut = _pieces(codes.withColumn("growth", offsets), "unknown_code", radius,
                  F.length("unknown_code") + F.col("growth"), offsets).drop("growth")
    whole = _pieces(keys, "cons_unit", radius, F.length("cons_unit"), F.lit(0))
    return cut.join(whole, ["submission_id", "total", "part", "piece"])


def nearest_of_all(codes: DataFrame, keys: DataFrame, sizes: DataFrame) -> DataFrame:
    """The nearest key of the same submission for each code, as struct ``b`` of distance and key.

    ``sizes``: numbers of ``codes`` and ``keys`` per submission.  Blocks of keys meet
    slices of codes, so the pairs of a large submission are spread over tasks."""
    blocks, slices = F.ceil(F.col("keys") / BLOCK_KEYS), F.ceil(F.col("codes") / SLICE_CODES)
    # Comparing takes long for few bytes, so the number of tasks must not follow the size of the data.
    place = [int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "submission_id", "slice"]
    blocked = (keys.join(sizes, "submission_id")
               .groupBy("submission_id", slices.alias("slices"), F.pmod(F.xxhash64("cons_unit"), blocks).alias("block"))
               .agg(F.collect_list("cons_unit").alias("block_keys"))
               .select("submission_id", "block_keys",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"))
               .repartition(*place))
    sliced = (codes.join(sizes, "submission_id")
              .select("submission_id", "unknown_code", F.pmod(F.xxhash64("unknown_code"), slices).alias("slice"))
              .repartition(*place))
    nearest = F.array_min(F.transform("block_keys", lambda key: F.struct(
        F.levenshtein("unknown_code", key).alias("distance"), key.alias("cons_unit"))))
    return (sliced.join(blocked, ["submission_id", "slice"]).select("submission_id", "unknown_code", nearest.alias("b"))
            .groupBy("submission_id", "unknown_code").agg(F.min("b").alias("b")))


def nearest_within(codes: DataFrame, keys: DataFrame, radius: int) -> DataFrame:
    """Like :func:`nearest_of_all` for codes that have a key within ``radius`` edits."""
    short_codes = codes.where(F.length("unknown_code") <= MAX_VARIANT_LENGTH)
    short_keys = keys.where(F.length("cons_unit") <= MAX_VARIANT_LENGTH)
    cv = deletion_variants(short_codes, "unknown_code", radius)
    kv = deletion_variants(short_keys, "cons_unit", radius)
    pair = ["submission_id", "unknown_code", "cons_unit"]
    cand = (cv.join(kv, ["submission_id", "variant"]).select(*pair)
            .unionByName(long_candidates(codes, keys, radius).select(*pair)).distinct()
            .withColumn("distance", F.levenshtein("unknown_code", "cons_unit"))
            .where(F.col("distance") <= radius))
    return cand.groupBy("submission_id", "unknown_code").agg(F.min(F.struct("distance", "cons_unit")).alias("b"))


def nearest_codes(unknown: DataFrame, master_keys: DataFrame, radius: int = 2,
                  direct_pairs: int = DIRECT_PAIRS) -> DataFrame:
    """``unknown``: (submission_id, dataset, unknown_code); ``master_keys``:
    (submission_id, cons_unit).  Returns one row per unknown code with the
    nearest non-blank master code (ties: smallest code) and its distance."""
    checkpoint_root(unknown.sparkSession)
    unknown = unknown.checkpoint(eager=True)
    keys = master_keys.where(F.col("cons_unit") != "").select("submission_id", "cons_unit").distinct()
    codes = unknown.select("submission_id", "unknown_code").distinct()
    sizes = (codes.groupBy("submission_id").agg(F.count(F.lit(1)).alias("codes"))
             .join(keys.groupBy("submission_id").agg(F.count(F.lit(1)).alias("keys")), "submission_id")
             .checkpoint(eager=True))
    large = sizes.where(F.col("codes") * F.col("keys") > direct_pairs).select("submission_id")
    if large.isEmpty():
        found = nearest_of_all(codes, keys, sizes)
    else:
        near = nearest_within(codes.join(large, "submission_id", "left_semi"),
                              keys.join(large, "submission_id", "left_semi"), radius).checkpoint(eager=True)
        rest = codes.join(near, ["submission_id", "unknown_code"], "left_anti")
        found = near.unionByName(nearest_of_all(rest, keys, sizes))
    return (unknown.join(found, ["submission_id", "unknown_code"], "left")
            .select("submission_id", "dataset", "unknown_code", F.col("b.cons_unit").alias("nearest_code"),
                    F.col("b.distance").cast("int").alias("distance")))
