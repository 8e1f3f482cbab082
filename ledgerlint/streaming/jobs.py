"""Structured Streaming jobs: review actions, crosswalk edits, submissions.

Each job reads a file stream, keeps its progress (and any aggregation
state) in a checkpoint folder, and maintains a result table under a state
folder.  ``Trigger(availableNow=True)`` processes whatever has arrived and
stops; running the job again resumes from the checkpoint, so nothing is
processed twice.  Results do not depend on how rows are split into
micro-batches: deduplication is by action id / seq in the state store, and
every aggregate is order-insensitive (``max_by`` on the log order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.model import ISSUE_STATUSES
from ledgerlint.functions.text import strip_keep_null, strip_text
from ledgerlint.session import path_exists
from ledgerlint.streaming.sources import stream_table
from ledgerlint.streaming.state import KeyedTable

REF = ["submission_id", "rule_id", "dataset", "record_id"]


def _replace_table(path: str):
    """foreachBatch writer replacing a result table with the batch's rows."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The result table, empty while no batch has run; other errors are raised."""
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def issue_action_state(actions: DataFrame) -> DataFrame:
    """Current state per issue reference from a (streaming or static) log of
    review actions, deduplicated by action id."""
    status_t = strip_text("status")
    owner_t = strip_text("owner")
    valid = (F.col("kind") == "status") & status_t.isin(*ISSUE_STATUSES)
    counted = (F.col("kind") == "comment") & (strip_text("comment") != "")
    latest = F.max_by(F.when(valid, F.struct(status_t.alias("status"),
                                             F.when(owner_t == "", None).otherwise(owner_t).alias("owner"))),
                      F.when(valid, F.col("action_id")))
    return (actions.dropDuplicates(["action_id"])
            .groupBy(*REF).agg(latest.alias("latest"), F.count_if(counted).alias("comments"),
                               F.count(F.lit(1)).alias("actions"), F.max("action_id").alias("last_action_id"))
            .select(*REF, F.col("latest.status").alias("status"), F.col("latest.owner").alias("owner"),
                    "comments", "actions", "last_action_id"))


ACTION_STATE_SCHEMA = ("submission_id bigint, rule_id string, dataset string, record_id string, status string, "
                       "owner string, comments bigint, actions bigint, last_action_id bigint")


def run_issue_action_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                            max_files_per_trigger: int | None = None, source_dir: str | None = None) -> DataFrame:
    """Consume review actions and keep each reference's current state."""
    table = KeyedTable(spark, f"{state_dir}/issue_action_table", ACTION_STATE_SCHEMA, REF)
    stream = stream_table(spark, tables_dir, "issue_actions", max_files_per_trigger, source_dir)
    query = (issue_action_state(stream).writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir}/_checkpoints/issue_action_table")
             .foreachBatch(table.merge).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


def crosswalk_state(edits: DataFrame) -> DataFrame:
    """Current crosswalk from a (streaming or static) log of edits."""
    t = edits.select("seq", "user_id", strip_text("from_cons_unit").alias("from_cons_unit"),
                     strip_text("to_cons_unit").alias("to_cons_unit"), strip_keep_null("note").alias("note"),
                     "created_at")
    ok = t.where((F.col("from_cons_unit") != "") & (F.col("to_cons_unit") != ""))
    latest = F.max_by(F.struct("to_cons_unit", "note", "seq", "created_at"), "seq")
    return (ok.groupBy("user_id", "from_cons_unit").agg(latest.alias("w"))
            .select("user_id", "from_cons_unit", "w.to_cons_unit", "w.note", "w.seq", "w.created_at"))


CROSSWALK_SCHEMA = ("user_id bigint, from_cons_unit string, to_cons_unit string, note string, seq bigint, "
                    "created_at timestamp")


def run_crosswalk_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                         max_files_per_trigger: int | None = None, source_dir: str | None = None) -> DataFrame:
    """Consume crosswalk edits: keep the current crosswalk table and append
    edits with a blank code to a quarantine table."""
    table = KeyedTable(spark, f"{state_dir}/crosswalk_table", CROSSWALK_SCHEMA, ["user_id", "from_cons_unit"])
    stream = stream_table(spark, tables_dir, "unit_code_edits", max_files_per_trigger, source_dir)
    current = (crosswalk_state(stream).writeStream.outputMode("update")
               .option("checkpointLocation", f"{state_dir}/_checkpoints/crosswalk_table")
               .foreachBatch(table.merge).trigger(availableNow=True).start())
    blank = (strip_text("from_cons_unit") == "") | (strip_text("to_cons_unit") == "")
    rejected = (stream.where(blank).dropDuplicates(["seq"]).withColumn("reason", F.lit("blank_code"))
                .writeStream.outputMode("append").format("parquet")
                .option("path", f"{state_dir}/crosswalk_quarantine")
                .option("checkpointLocation", f"{state_dir}/_checkpoints/crosswalk_quarantine")
                .trigger(availableNow=True).start())
    current.awaitTermination()
    rejected.awaitTermination()
    return table.read()


def utc_day(col: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def daily_action_counts(actions: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Distinct actions per (UTC day, kind, status), accepting late rows up
    to ``lateness`` behind the latest time seen."""
    return (actions.withWatermark("acted_at", lateness)
            .dropDuplicates(["action_id", "acted_at"])
            .groupBy(utc_day("acted_at").alias("day"), "kind", "status")
            .agg(F.count(F.lit(1)).alias("actions")))


DAILY_SCHEMA = "day date, kind string, status string, actions bigint"


def run_daily_action_counts(spark: SparkSession, tables_dir: str, state_dir: str,
                            max_files_per_trigger: int | None = None, source_dir: str | None = None) -> DataFrame:
    table = f"{state_dir}/daily_action_counts"
    stream = stream_table(spark, tables_dir, "issue_actions", max_files_per_trigger, source_dir)
    query = (daily_action_counts(stream).writeStream.outputMode("complete")
             .option("checkpointLocation", f"{state_dir}/_checkpoints/daily_action_counts")
             .foreachBatch(_replace_table(table)).trigger(availableNow=True).start())
    query.awaitTermination()
    return _read_or_empty(spark, table, DAILY_SCHEMA)


def run_submission_stream(spark: SparkSession, tables_dir: str, store_dir: str,
                          max_files_per_trigger: int | None = None, source_dir: str | None = None) -> DataFrame:
    """Check submissions as they arrive, each exactly once.

    Each micro-batch checks only its own submissions (all row tables narrowed
    to them) and skips any that already have a stored header, so a replayed
    batch after a restart changes nothing.
    """
    from ledgerlint.plans.store import check_store, save_checks
    from ledgerlint.plans.workspace import Workspace

    store = check_store(spark, f"{store_dir}/checks")

    def check_batch(batch: DataFrame, epoch_id: int) -> None:
        ids = batch.select("submission_id").distinct().join(store.headers(), "submission_id", "left_anti").checkpoint(eager=True)
        if not ids.isEmpty():
            save_checks(Workspace(spark, tables_dir, scope=ids), store)

    stream = stream_table(spark, tables_dir, "submissions", max_files_per_trigger, source_dir)
    query = (stream.writeStream.option("checkpointLocation", f"{store_dir}/_checkpoints/submissions")
             .foreachBatch(check_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.headers()
