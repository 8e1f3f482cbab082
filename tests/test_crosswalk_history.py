"""Checks under the crosswalk at upload and under the current one; all rows are invented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint.operators.crosswalk import current_targets, remap_codes
from ledgerlint.plans import queries
from ledgerlint.plans.check import ReconciliationCheck
from ledgerlint.sources.tables import SubmissionTables
from tests.conftest import scale_dir
from tests.helpers import write_tables


def day(number: int) -> dt.datetime:
    return dt.datetime(2025, 1, number)


def test_later_edits_fix_and_break(spark, tmp_path):
    headers = [(s, 0, "consolidation_units", i, h) for s in (1, 2, 3)
               for i, h in enumerate(("cons_unit", "country", "company_name"))]
    tables = {
        "submissions": [(1, 7, "early.xlsx", None, day(5)), (2, 7, "late.xlsx", None, day(20)),
                        (3, 8, "other.xlsx", None, day(5))],
        "sheet_headers": headers,
        "entity_master": [(s, 0, "A", "DE", None, None) for s in (1, 2, 3)],
        "lease_rows": [(s, i, code, None, None, "L", None, None, "office")
                       for s in (1, 2, 3) for i, code in enumerate(("OLD", "A", "TIE"))],
        "unit_code_edits": [
            (5, 7, "OLD", "A", None, day(10)),    # fixes the early upload
            (4, 7, " OLD ", "B", None, day(12)),  # created later, but its lower seq loses
            (6, 7, "A", "GONE", None, day(21)),   # replaces a valid code
            (1, 7, "TIE", "A", None, day(5)), (1, 7, "TIE", "A", None, day(5)),
            (7, 7, "", "A", None, day(11)), (8, 7, "OLD", None, None, day(13))],
    }
    rows = queries.recheck_after_crosswalk_edits(spark, write_tables(spark, str(tmp_path), tables)).collect()
    unknown = {r.submission_id: (r.unknown_before, r.unknown_after) for r in rows}
    assert unknown == {1: (1, 1), 2: (0, 1), 3: (2, 2)}
    other = next(r for r in rows if r.submission_id == 3)
    assert (other.issues_before, other.risk_before) == (other.issues_after, other.risk_after)


def test_each_run_equals_a_check_with_only_its_earlier_edits(spark):
    folder = scale_dir("sf0.001")
    got = {r.submission_id: r for r in queries.recheck_after_crosswalk_edits(spark, folder).collect()}
    now = {r.submission_id: r for r in queries.run_metrics(spark, folder).collect()}
    assert got and all((r.issues_after, r.risk_after) == (now[s].issues_count, now[s].risk_score)
                       for s, r in got.items())
    changed = [s for s, r in got.items() if r.issues_before != r.issues_after]
    for run in sorted(changed)[:1] + sorted(set(got) - set(changed))[:1]:
        tables = SubmissionTables(spark, folder, spark.createDataFrame([(run,)], "submission_id long"))
        uploaded = tables.submissions.first().uploaded_at
        earlier = tables.unit_code_edits.where(F.col("created_at") <= F.lit(uploaded))
        check = ReconciliationCheck(tables)
        check.translate_codes = lambda pairs: remap_codes(pairs, tables.submissions, current_targets(earlier))
        alone = check.scores.first()
        assert (got[run].issues_before, got[run].risk_before) == (alone.issues_count, alone.risk_score)
