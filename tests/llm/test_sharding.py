"""Shards are complete, even, gapless and depend on the seed only."""

import zlib
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from ledgerlint.llm.common import checkpoint_root
from ledgerlint.llm.sharding import shard_documents, shuffle_into_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, _rows int"


def _order(df):
    return [r.doc_id for r in sorted(df.collect(), key=lambda r: (r.shard, r.slot))]


def test_even_gapless_shards(spark, scratch):
    rows = [(i if i % 3 else 7, f"text {i % 50}", "old", None) for i in range(1003)] + [(None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    out = shuffle_into_shards(docs, 7, bucket_rows=100)
    got = out.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert _order(out) == _order(shuffle_into_shards(docs.repartition(5), 7, bucket_rows=100))
    assert _order(out) != _order(shuffle_into_shards(docs, 7, seed=18, bucket_rows=100))
    write_shards(out, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "x", None, 1) for i in range(3)], SCHEMA)
    assert sorted(r.slot for r in shuffle_into_shards(docs, 40).collect()) == [0, 0, 0]
    assert shuffle_into_shards(docs.limit(0), 40).count() == 0


def test_long_texts_make_more_buckets(spark, scratch):
    docs = spark.createDataFrame([(i, "long " * 200, None, None) for i in range(200)], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few bytes would end in one task
    try:
        write_shards(shuffle_into_shards(docs, 1, bucket_bytes=10_000), f"{scratch}/shards")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [spark.read.parquet(str(f)).select("slot").collect() for f in Path(scratch).glob("shards/shard=0/*.parquet")]
    slots = [[r.slot for r in f] for f in files]
    assert len(slots) > 1 and sorted(sum(slots, [])) == list(range(200))
    assert all(s == list(range(s[0], s[0] + len(s))) for s in slots)


def test_whole_documents_are_written(spark, scratch):
    rows = [(i, f"text {i} é" if i % 5 else None, "en", "web") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("shards-*"))
    got = {r.doc_id: r for r in shard_documents(spark, scratch, 4).collect()}
    folder, = set(root.glob("shards-*")) - before
    written = spark.read.parquet(str(folder)).collect()
    assert {(r.doc_id, r.text, r.lang, r.source) for r in written} == set(rows) and len(written) == len(rows)
    assert all((got[r.doc_id].shard, got[r.doc_id].slot) == (r.shard, r.slot) for r in written)
    assert all(got[i].text_crc32 == zlib.crc32((text or "").encode()) for i, text, *_ in rows)


def test_any_columns_are_kept(spark):
    names = ["_start", "_hash", "_bucket", "row", "a.b"]
    rows = spark.range(500).select("id", *(F.concat(F.lit(n), "id").alias(n) for n in names), F.create_map("id", F.lit("x")).alias("pairs"),
                                   F.lit(-1).alias("shard"))
    got = shuffle_into_shards(rows, 3, bucket_rows=60).collect()
    assert sorted(r.id for r in got) == list(range(500))
    assert all(r[n] == f"{n}{r.id}" for r in got for n in names) and all(r.pairs == {r.id: "x"} and r.shard in (0, 1, 2) for r in got)
