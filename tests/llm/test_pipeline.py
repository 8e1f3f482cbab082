"""The pipeline on the small tables: every stage has an effect and keeps its contract."""

from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F

from tests.conftest import scale_dir


def test_extra_columns_come_back_unchanged(spark):
    folder = scale_dir("sf0.001")
    extra = {name: F.concat(F.lit(f"{name} of "), "doc_id") for name in
             ("block", "domain", "tokens", "epoch", "n_words", "_hash", "_start", "_quality", "_key", "set_aside", "a.b")}
    extra["pairs"] = F.create_map(F.lit("id"), "doc_id")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(extra)
    for _, stage in STAGES[:4]:
        docs = stage(spark, docs, folder).checkpoint()
        changed = F.lit(False)
        for name, value in extra.items():
            kept = F.col(f"`{name}`")
            changed |= ~(kept["id"].eqNullSafe(F.col("doc_id")) if name == "pairs" else kept.eqNullSafe(value))
        assert not docs.isEmpty() and docs.where(changed).isEmpty()


def test_stages(spark):
    folder = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    tokens = run(spark, folder)
    assert tokens.count() > 0 and tokens.where("n_tokens = 0").count() == 0
