"""Saving runs is idempotent and a stopped job resumes without duplicates."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlint.plans import queries
from ledgerlint.plans.saves import NumberedSaves
from ledgerlint.plans.store import RunStore, check_store
from ledgerlint.plans.workspace import HEADER_COLUMNS, Workspace
from tests.conftest import scale_dir
from tests.helpers import write_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_after_partial_run_matches_full_check(spark, scratch):
    tables = scale_dir("sf0.001")
    store_dir = f"{scratch}/store"
    expected = _rows(Workspace(spark, tables).run_headers.select(*HEADER_COLUMNS))
    # A first attempt that only got through part of the submissions.
    first = Workspace(spark, tables).tables.submissions.select("submission_id").orderBy("submission_id").limit(1)
    RunStore(spark, store_dir).save(Workspace(spark, tables, scope=first))
    assert RunStore(spark, store_dir).headers().count() == 1
    resumed = queries.resume_checks_after_stop(spark, tables, store_dir=store_dir)
    assert _rows(resumed) == expected
    # Running again with nothing new changes nothing.
    again = queries.resume_checks_after_stop(spark, tables, store_dir=store_dir)
    assert _rows(again) == expected


def test_saving_twice_replaces_instead_of_duplicating(spark, scratch):
    tables = scale_dir("sf0.001")
    store_dir = f"{scratch}/store"
    first = _rows(queries.save_runs(spark, tables, store_dir=store_dir))
    second = _rows(queries.save_runs(spark, tables, store_dir=store_dir))
    assert first == second
    counts = {(r.submission_id, r.table_name): r.row_count for r in queries.save_runs(spark, tables, store_dir).collect()}
    issues = queries.all_issues(spark, tables).groupBy("submission_id").count().collect()
    runs = {r.submission_id for r in Workspace(spark, tables).run_ids.collect()}
    for r in issues:
        if r.submission_id in runs:
            assert counts[(r.submission_id, "issues")] == r["count"]
    stored = RunStore(spark, store_dir).run_issues()
    assert stored.where(F.col("status") != "OPEN").count() == 0
    assert stored.where(F.col("owner").isNotNull()).count() == 0


def test_snapshot_round_trip_is_exact(spark, scratch):
    tables = scale_dir("odd")
    restored = queries.snapshot_from_json(spark, tables, store_dir=f"{scratch}/store")
    ws = Workspace(spark, tables)
    original = ws.check.master.join(ws.run_ids, "submission_id", "left_semi")
    assert restored.exceptAll(original).count() == 0
    assert original.exceptAll(restored).count() == 0


def test_load_run_snapshot_unknown_gives_empty(spark, scratch):
    tables = scale_dir("sf0.001")
    store_dir = f"{scratch}/store"
    newest = queries.load_run_snapshot(spark, tables, store_dir=store_dir)
    assert newest.count() > 0
    assert queries.load_run_snapshot(spark, tables, run_id=-1, store_dir=store_dir).count() == 0
    unknown = queries.load_run_snapshot(spark, tables, table_name="nope", store_dir=store_dir)
    assert unknown.count() == 0 and unknown.columns == newest.columns


def test_a_run_whose_issues_vanish_loses_the_stored_ones(spark, scratch):
    tables = scale_dir("sf0.001")
    ws = Workspace(spark, tables)
    store = RunStore(spark, f"{scratch}/store")
    headers = ws.run_headers.where("not blocked").orderBy("submission_id").limit(1).cache()
    issues = ws.run_issues
    store._write_snapshot(issues, headers, "issues")
    store._write_snapshot(issues.limit(0), headers, "issues")
    assert store.run_issues().count() == 0


def test_resume_after_a_save_that_stopped_inside_a_write(spark, scratch):
    tables = scale_dir("sf0.001")
    expected = _rows(Workspace(spark, tables).run_headers.select(*HEADER_COLUMNS))
    store = RunStore(spark, f"{scratch}/store")
    # A killed first save: staging folders in the headers and in one snapshot, no file in place yet.
    for folder in ("run_headers", "snapshots/issues"):
        os.makedirs(f"{scratch}/store/{folder}/.spark-staging-1/submission_id=1")
    assert store.headers().isEmpty() and store.run_issues() is None
    assert _rows(queries.resume_checks_after_stop(spark, tables, store_dir=f"{scratch}/store")) == expected
    assert store.run_issues().count() == Workspace(spark, tables).run_issues.count()


def test_a_run_that_becomes_blocked_leaves_the_json_snapshots(spark, scratch):
    # Made-up submissions: both are checked at first, then the second one's headers lose a required field.
    now = dt.datetime(2026, 1, 1)
    header = lambda run, *names: [(run, 0, "consolidation_units", i, name) for i, name in enumerate(names)]
    tables = {"submissions": [(1, 1, "a.xlsx", None, now), (2, 1, "b.xlsx", None, now)],
              "entity_master": [(1, 0, "A", "DE", "Alpha", None), (2, 0, "B", "FR", "Beta", None)]}
    full = header(1, "cons_unit", "country", "company_name")
    write_tables(spark, f"{scratch}/before", {**tables, "sheet_headers": full + header(2, "cons_unit", "country", "company_name")})
    write_tables(spark, f"{scratch}/after", {**tables, "sheet_headers": full + header(2, "cons_unit", "country")})
    restored = [[r.submission_id for r in queries.snapshot_from_json(spark, f"{scratch}/{t}", f"{scratch}/store").collect()]
                for t in ("before", "after")]
    assert [sorted(ids) for ids in restored] == [[1, 2], [1]]


def test_blocked_submissions_store_a_header_only(spark, scratch):
    tables = scale_dir("sf0.01")
    headers = queries.check_submissions(spark, tables, store_dir=scratch)
    blocked = headers.where("blocked").select("submission_id")
    assert not blocked.isEmpty()
    store = check_store(spark, f"{scratch}/submission_checks")
    for name in ("issues", "coverage_matrix", "summary"):
        assert store.rows(name).join(blocked, "submission_id", "left_semi").isEmpty()
    counts = store.rows("issues").groupBy("submission_id").count()
    assert headers.where("issues_count > 0").join(counts, "submission_id", "left").where("issues_count <> coalesce(count, 0)").isEmpty()


NOW = dt.datetime(2026, 1, 1)


def _three_runs(**tables):
    """Made-up submissions of user 7 with one master unit each; runs 1 and 2 lease under an old code."""
    headers = [(run, 0, "consolidation_units", i, name) for run in (1, 2, 3)
               for i, name in enumerate(("cons_unit", "country", "company_name"))]
    return {"submissions": [(run, 7, "x.xlsx", None, NOW) for run in (1, 2, 3)], "sheet_headers": headers,
            "entity_master": [(run, 0, "A", "DE", "Alpha", None) for run in (1, 2, 3)],
            "lease_rows": [(run, 0, code, "DE", None, "L", None, None, "Office") for run, code in ((1, "OLD"), (2, "OLD"), (3, "A"))],
            **tables}


def test_only_runs_that_use_an_edited_code_are_checked_again(spark, scratch):
    before = write_tables(spark, f"{scratch}/before", _three_runs())
    after = write_tables(spark, f"{scratch}/after", _three_runs(unit_code_edits=[(1, 7, "OLD", "A", None, NOW)]))
    store = f"{scratch}/store"
    first = _rows(queries.update_checks(spark, before, store_dir=store))
    assert _rows(queries.update_checks(spark, before, store_dir=store)) == first
    updated = _rows(queries.update_checks(spark, after, store_dir=store))
    assert updated != first and updated == _rows(Workspace(spark, after).run_headers.select(*HEADER_COLUMNS))
    saves = spark.read.parquet(f"{store}/submission_checks/run_headers").select("save", "submission_id").collect()
    assert sorted(map(tuple, saves)) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]
    issues = check_store(spark, f"{store}/submission_checks").rows("issues")
    assert issues.where("rule_id = 'DS_001'").isEmpty()


def test_small_runs_share_folders_and_files(spark, scratch):
    tables = write_tables(spark, f"{scratch}/in", _three_runs())
    queries.save_runs(spark, tables, store_dir=f"{scratch}/store")
    queries.snapshot_from_json(spark, tables, store_dir=f"{scratch}/store")
    folders = [folder for folder, _, files in os.walk(f"{scratch}/store") if any(f.endswith(".parquet") for f in files)]
    # Five snapshots (no run has employees or sites), the headers and the JSON records.
    assert len(folders) == 7
    store = RunStore(spark, f"{scratch}/store")
    assert [(r.submission_id, r.cons_unit) for r in store.snapshot("leases", 2).collect()] == [(2, "OLD")]


def test_saving_again_replaces_rows_and_a_stopped_save_stays_invisible(spark, scratch):
    before = write_tables(spark, f"{scratch}/before", _three_runs())
    after = write_tables(spark, f"{scratch}/after", _three_runs(unit_code_edits=[(1, 7, "OLD", "A", None, NOW)]))
    store, unknown = RunStore(spark, f"{scratch}/store"), "rule_id = 'DS_001'"
    queries.save_runs(spark, before, store_dir=store.store_dir)
    assert store.run_issues().where(unknown).count() == 2
    queries.save_runs(spark, after, store_dir=store.store_dir)
    assert store.run_issues().where(unknown).isEmpty()
    # Issues of a third save that never came to its headers.
    ws = Workspace(spark, before)
    store._write_snapshot(ws.check.all_issues, ws.run_headers, "issues")
    assert store.run_issues().where(unknown).isEmpty()


def test_snapshot_rows_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        computed.add(1)
        return n

    rows = spark.range(500).select((F.col("id") % 5).alias("submission_id"), (F.col("id") % 2).cast("int").alias("run_group"),
                                   counted("id").alias("row_no"))
    NumberedSaves(spark, scratch, "submission_id long, run_group int", part="run_group").write(rows, "leases", 1)
    assert computed.value == 500
    assert spark.read.parquet(f"{scratch}/leases/save=1").agg(F.sum("row_no")).first()[0] == 499 * 250
