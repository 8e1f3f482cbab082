"""From raw documents to tokens: the corpus pipeline.

Each stage reads what its predecessor wrote, so a lost executor or a restart
costs one stage at most.  All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.byte_bpe import decode_documents, encode_documents, rank_file
from ledgerlint.llm.common import beside_others, read_table, shared_folder, use_document_settings
from ledgerlint.llm.mixing import mix_corpus
from ledgerlint.llm.quality_rules import clean_documents
from ledgerlint.llm.repeated_passages import remove_repeats
from ledgerlint.llm.simhash import without_near_duplicates


#: Columns of documents; stages pass any others through.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with the length of their changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject poor documents and drop poor lines from the others."""
    use_document_settings(spark)
    return beside_others(docs, COLUMNS, lambda own: _measured(clean_documents(own)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    use_document_settings(spark)
    return beside_others(docs, COLUMNS, without_near_duplicates)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that earlier documents have, and documents that are nothing else."""
    use_document_settings(spark)
    return beside_others(docs, COLUMNS, lambda own: _measured(remove_repeats(own).where("n_removed = 0 or n_removed < n_words")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out sources to meet the target weights."""
    use_document_settings(spark)
    return beside_others(docs, COLUMNS, mix_corpus)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids, checked by decoding them: a text that came back changed stops the job.

    The ids are written first, so that a task never runs two Python workers at once.
    """
    use_document_settings(spark)
    path = shared_folder(spark, "corpus-tokens")
    encode_documents(docs, rank_file()).write.parquet(path)
    decoded = decode_documents(spark.read.parquet(path), rank_file())
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sound = F.when(same, F.col("token_ids")).otherwise(
        F.raise_error(F.concat(F.lit("changed by tokens: "), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))))
        .cast("array<int>"))
    return decoded.select("doc_id", "lang", "source", sound.alias("token_ids"), F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality rules", clean),
    ("simhash near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-level tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = shared_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
