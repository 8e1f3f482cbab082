"""Unit versions, dropped leases, scope and crosswalk proposals on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint.operators.compare import sequence_runs
from ledgerlint.operators.crosswalk import propose_entries
from ledgerlint.operators.periods import (detail_versions, dropped_leases, extract_facts, runs_that_count,
                                          scope_by_country)
from ledgerlint.operators.scoping import calendar_day

DAY = dt.datetime(2024, 1, 1)


def test_versions_end_when_details_change_or_a_run_is_skipped(spark):
    runs = spark.createDataFrame([(i * 10, 1, DAY + dt.timedelta(days=i)) for i in range(1, 7)],
                                 "submission_id long, user_id long, uploaded_at timestamp")
    # Made-up units: A changes its name and back, B skips a run, C's name is missing, then empty.
    names = {"A": ["x", "x", "y", "x", "x", "x"], "B": ["b", "b", 0, "b", 0, 0], "C": [None, None, "", "", 0, None]}
    rows = [((i + 1) * 10, unit, "DE", name) for unit, seen in names.items() for i, name in enumerate(seen) if name != 0]
    details = spark.createDataFrame(rows, "submission_id long, cons_unit string, country string, company_name string")
    got = {(r.cons_unit, r.from_submission_id, r.ended_by_submission_id, r.company_name, r.runs)
           for r in detail_versions(sequence_runs(runs), details).collect()}
    assert got == {("A", 10, 30, "x", 2), ("A", 30, 40, "y", 1), ("A", 40, None, "x", 3),
                   ("B", 10, 30, "b", 2), ("B", 40, 50, "b", 1),
                   ("C", 10, 30, None, 2), ("C", 30, 50, "", 2), ("C", 60, None, None, 1)}


LEASE = "submission_id long, cons_unit string, contract_name string, start_date string, end_date string"


def test_dropped_leases(spark):
    runs = spark.createDataFrame([(1, dt.date(2023, 12, 31)), (2, dt.date(2024, 12, 31)), (3, None), (4, dt.date(2024, 12, 31))],
                                 "submission_id long, reporting_date date")
    pairs = spark.createDataFrame([(2, 1), (3, 1), (4, 1)], "submission_id long, previous_submission_id long")
    # Made-up contracts; run 4 has no lease at all, run 3 no reporting date.
    leases = spark.createDataFrame([
        (1, "A", "gone", None, "2020-01-01"), (1, "A", "gone ", None, "31/12/2024"), (1, "A", "ended", None, "2024-12-30"),
        (1, "A", "moved", None, "2030-01-01"), (1, "A", "kept", None, "2030-01-01"), (1, "A", "open", None, "tbd"),
        (1, "A", " ", None, "2030-01-01"), (2, "B", "moved", None, None), (2, "A", " kept", None, "tbd"),
        (3, "A", "kept", None, None)], LEASE)
    got = {tuple(r) for r in dropped_leases(pairs, runs, leases).collect()}
    assert got == {(2, 1, "A", "gone", dt.date(2024, 12, 31), False), (2, 1, "A", "moved", dt.date(2030, 1, 1), True)}


def test_only_leases_that_one_code_does_not_settle_are_translated(spark):
    runs = spark.createDataFrame([(1, None), (2, dt.date(2024, 12, 31))], "submission_id long, reporting_date date")
    pairs = spark.createDataFrame([(2, 1)], "submission_id long, previous_submission_id long")
    # Made-up contracts; the crosswalk turns "old" into "A".
    leases = spark.createDataFrame([
        (1, "A", "kept", None, "2030-01-01"), (2, "A", "kept", None, None), (2, "old", "new", None, "2030-01-01"),
        (1, "old", "renamed", None, "2030-01-01"), (2, "A", "renamed", None, None),
        (1, "old", "gone", None, "2030-01-01"), (1, "A", "gone", None, "2031-01-01"),
        (1, "old", "moved", None, "2030-01-01"), (2, "B", "moved", None, None),
        (1, "old", "split", None, "2030-01-01"), (1, "B", "split", None, "2032-01-01"), (2, "B", "split", None, None)], LEASE)
    translated = []

    def translate(rows):
        translated.extend(r.contract_name for r in rows.collect())
        return rows.withColumn("cons_unit", F.when(F.col("raw_code") == "old", "A").otherwise(F.col("raw_code")))

    got = {tuple(r) for r in dropped_leases(pairs, runs, leases, translate).collect()}
    assert got == {(2, 1, "A", "gone", dt.date(2031, 1, 1), False), (2, 1, "A", "moved", dt.date(2030, 1, 1), True),
                   (2, 1, "A", "split", dt.date(2030, 1, 1), True)}
    assert sorted(translated) == ["gone", "gone", "moved", "moved", "renamed", "renamed", "split", "split"]


def test_days_are_read_in_their_stated_forms_only(spark):
    cells = {"2024-02-29": dt.date(2024, 2, 29), " 2024-02-29\n": dt.date(2024, 2, 29), "31/12/2024": dt.date(2024, 12, 31),
             "2024-01-02 10:00:00": dt.date(2024, 1, 2), "2024-02-30": None, "2024-1-2": None, "2024-01": None, "2024": None,
             "0000-01-01": None, "+10000-01-01": None, "-0001-01-01": None, "2024-01-02T10:00:00": None, "": None, "tbd": None}
    rows = spark.createDataFrame([(c,) for c in cells], "end_date string")
    assert {r[0]: r[1] for r in rows.select("end_date", calendar_day("end_date")).collect()} == cells


def test_scope_counts_the_last_run_of_a_period(spark):
    end = dt.date(2024, 12, 31)
    runs = runs_that_count(spark.createDataFrame([(1, 7, end), (2, 7, end), (3, 7, None)],
                                                 "submission_id long, user_id long, reporting_date date"))
    details = spark.createDataFrame([(1, "A", "DE"), (2, "A", "DE"), (2, "B", "DE"), (2, "", "")],
                                    "submission_id long, cons_unit string, country string")
    # Made-up lease terms of run 2: two in force, one over, one without a start.
    leases = spark.createDataFrame([(2, "A", "", "2024-12-31", "2024-12-31"), (2, "A", "", "2020-01-01", "2030-01-01"),
                                    (2, "A", "", "2020-01-01", "2024-12-30"), (2, "lost", "", None, "2030-01-01"),
                                    (1, "A", "", "2020-01-01", "2030-01-01")], LEASE)
    staff = spark.createDataFrame([(2, "B", 1.5), (2, "B", 2.0)], "submission_id long, cons_unit string, fte_total double")
    sites = spark.createDataFrame([(2, "lost"), (2, "")], "submission_id long, cons_unit string")
    facts = extract_facts(leases, staff, sites, runs).selectExpr("*", "raw_code as cons_unit")
    got = {tuple(r) for r in scope_by_country(runs, details, facts).collect()}
    assert got == {(7, end, "DE", 2, 2, 3.5, 0, 2, 0), (7, end, "", 2, 1, 0.0, 1, 0, 0), (7, end, None, 2, 0, 0.0, 1, 0, 1)}


def test_proposals_need_a_name_of_one_code(spark):
    submissions = spark.createDataFrame([(1, 7), (2, 7)], "submission_id long, user_id long")
    # Made-up companies: two codes share a name, and "valid" is right in the other submission.
    master = spark.createDataFrame([(1, "A", "Alpha AG", None), (1, "B", "Twin", "Beta"), (1, "C", "twin ", ""),
                                    (2, "A", "Alpha", "Alpha"), (2, "valid", "Delta", "Delta")],
                                   "submission_id long, cons_unit string, company_name string, cons_unit_name string")
    staff = spark.createDataFrame([(1, "old", " ALPHA ag"), (1, "old", "alpha ag"), (1, "old", "beta"), (1, "old", "Twin"),
                                   (1, "valid", "Beta"), (1, "", "Beta"), (1, "A", "Beta"), (2, "old", None)],
                                  "submission_id long, cons_unit string, cons_unit_name string")
    unknown = spark.createDataFrame([("employees", 1, "old", 4), ("leases", 1, "old", 5), ("leases", 2, "old", 10),
                                     ("employees", 2, "old", 1), ("employees", 1, "valid", 1), ("employees", 1, "", 1)],
                                    "dataset string, submission_id long, raw_code string, rows long")
    got = {tuple(r) for r in propose_entries(unknown, staff, master, submissions).collect()}
    assert got == {(7, "old", "A", 2, 20), (7, "old", "B", 1, 9)}
