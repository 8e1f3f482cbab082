"""Stream results do not depend on batch boundaries, repeats or restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlint.model import SCHEMAS
from ledgerlint.operators.crosswalk import upsert_crosswalk
from ledgerlint.plans.workspace import Workspace
from ledgerlint.sources.tables import read_table
from ledgerlint.streaming.jobs import (issue_action_state, run_crosswalk_stream, run_daily_action_counts,
                                       run_issue_action_stream, run_submission_stream)
from ledgerlint.streaming.state import KeyedTable
from tests.conftest import scale_dir


def _split(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files ordered by ``order``; the last file
    repeats some rows of the first to exercise deduplication."""
    os.makedirs(folder, exist_ok=True)
    rows = df.orderBy(order).collect()
    size = len(rows) // parts + 1
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    chunks[-1] = chunks[-1] + chunks[0][:5]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(len(chunks))]


def _stage(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, os.path.basename(p) + ".parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_issue_action_stream_equals_whole_table(spark, scratch):
    tables = scale_dir("odd")
    actions = read_table(spark, tables, "issue_actions")
    # Arrival order differs from action order: shuffle by a hash.
    parts = _split(spark, actions, f"{scratch}/parts", 4, F.xxhash64("action_id"))
    source, state = f"{scratch}/source", f"{scratch}/state"
    _stage(parts[:2], source)
    run_issue_action_stream(spark, tables, state, max_files_per_trigger=1, source_dir=source)
    _stage(parts[2:], source)
    got = run_issue_action_stream(spark, tables, state, max_files_per_trigger=1, source_dir=source)
    assert _rows(got) == _rows(issue_action_state(actions))
    again = run_issue_action_stream(spark, tables, state, max_files_per_trigger=1, source_dir=source)
    assert _rows(again) == _rows(got)


def test_crosswalk_stream_equals_fold(spark, scratch):
    tables = scale_dir("odd")
    edits = read_table(spark, tables, "unit_code_edits")
    parts = _split(spark, edits, f"{scratch}/parts", 3, F.xxhash64("seq"))
    source = f"{scratch}/source"
    _stage(parts, source)
    got = run_crosswalk_stream(spark, tables, f"{scratch}/state", max_files_per_trigger=1, source_dir=source)
    assert _rows(got) == _rows(upsert_crosswalk(edits))


def test_daily_counts_accept_late_rows(spark, scratch):
    tables = scale_dir("odd")
    actions = read_table(spark, tables, "issue_actions")
    parts = _split(spark, actions, f"{scratch}/parts", 4, "action_id")
    source = f"{scratch}/source"
    _stage(parts, source)
    got = run_daily_action_counts(spark, tables, f"{scratch}/state", max_files_per_trigger=1, source_dir=source)
    whole = (actions.dropDuplicates(["action_id"]).groupBy(F.to_date("acted_at").alias("day"), "kind", "status")
             .agg(F.count(F.lit(1)).alias("actions")))
    assert _rows(got) == _rows(whole)


def test_schemas_declared_for_streamed_tables():
    assert {"issue_actions", "unit_code_edits", "submissions"} <= set(SCHEMAS)


def test_a_batch_leaves_other_buckets_alone(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table", "k long, v string", ["k"], buckets=4)
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v string")
    table.merge(rows(*((k, "old") for k in range(100))))
    files = {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(f"{scratch}/table") for f in names}
    table.merge(rows((7, "new")))
    assert {tuple(r) for r in table.read().collect()} == {(k, "new" if k == 7 else "old") for k in range(100)}
    assert all(os.path.getmtime(f) == t for f, t in files.items())
    bucket = spark.read.parquet(f"{scratch}/table/rows/save=2").select("bucket").distinct().collect()
    assert len(bucket) == 1
    # A batch repeated after a stop changes nothing, and makes its first writing superfluous.
    table.merge(rows((7, "new")))
    assert table.read().count() == 100 and table.saves.superseded() == [2]


def test_submissions_are_checked_once_across_a_restart(spark, scratch):
    tables = scale_dir("sf0.001")
    submissions = read_table(spark, tables, "submissions")
    parts = _split(spark, submissions, f"{scratch}/parts", 2, "submission_id")
    _stage(parts[:1], f"{scratch}/source")
    first = _rows(run_submission_stream(spark, tables, f"{scratch}/state", source_dir=f"{scratch}/source"))
    _stage(parts[1:], f"{scratch}/source")  # repeats some of the first submissions
    second = run_submission_stream(spark, tables, f"{scratch}/state", source_dir=f"{scratch}/source")
    assert 0 < len(first) < submissions.count()
    assert _rows(second) == _rows(Workspace(spark, tables).run_headers)
    stored = spark.read.parquet(f"{scratch}/state/checks/run_headers")
    assert stored.count() == submissions.count()
