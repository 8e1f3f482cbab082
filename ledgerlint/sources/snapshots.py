"""JSON snapshot records: one self-describing JSON object per stored row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MASTER_RECORD_SCHEMA = "row_no bigint, cons_unit string, country string, company_name string, cons_unit_name string"
MASTER_RECORD_FIELDS = ["row_no", "cons_unit", "country", "company_name", "cons_unit_name"]


def to_records(df: DataFrame, key_cols: list[str], fields: list[str]) -> DataFrame:
    """Serialise ``fields`` of each row as a JSON object; nulls stay as JSON null."""
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(*key_cols, record.alias("record"))


def master_records(master: DataFrame) -> DataFrame:
    """(submission_id, row_no, record) for canonical master rows."""
    return to_records(master, ["submission_id", "row_no"], MASTER_RECORD_FIELDS)


def from_records(records: DataFrame, key_cols: list[str], schema: str) -> DataFrame:
    """Restore typed rows from JSON records."""
    parsed = records.select(*key_cols, F.from_json("record", schema).alias("_r"))
    return parsed.select(*key_cols, "_r.*")


def write_records(records: DataFrame, path: str) -> None:
    """Store records in place of all records stored before: a run that is no
    longer among them is gone.

    Files are sorted by run, so that their statistics lead a reader to the runs
    it needs, and few, however many small runs there are.
    """
    (records.repartitionByRange("submission_id", "row_no").sortWithinPartitions("submission_id", "row_no")
     .write.mode("overwrite").parquet(path))


def read_master_records(spark: SparkSession, path: str) -> DataFrame:
    """Typed master rows back from stored records (row_no from the record)."""
    stored = spark.read.schema("submission_id bigint, record string").parquet(path)
    return from_records(stored, ["submission_id"], MASTER_RECORD_SCHEMA).select(
        "submission_id", "row_no", "cons_unit", "country", "company_name", "cons_unit_name")
