"""A small hand-made submission with every rule firing, checked row by row.

The rows are invented for the test: a master with a padded duplicate code,
leases with an old code translated by the crosswalk and an unknown code,
employees with unparsable and negative FTE text, and a site without a name.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlint.plans import queries
from tests.helpers import write_tables

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    tables = {
        "submissions": [(10, 1, "golden.xlsx", dt.date(2024, 12, 31), T0)],
        "entity_master": [(10, 0, "A", "DE", "Alpha", None), (10, 1, " B ", "FR", "Beta", None),
                          (10, 2, "B", "ES", "Beta Two", None), (10, 3, "C", "NA", "Gamma", None),
                          (10, 4, "D", "US", "Delta", None)],
        "lease_rows": [(10, 0, "A", None, None, "L1", None, None, "office"),
                       (10, 1, "OLD_B", None, None, "L2", None, None, "  "),
                       (10, 2, "X", None, None, "L3", None, None, "depot"),
                       (10, 3, "X", None, None, "L4", None, None, None)],
        "headcount_rows": [(10, 0, "A", None, "3", None, None, "1.5", None),
                           (10, 1, "B", None, "tbd", None, None, None, None),
                           (10, 2, "D", None, "-2", None, None, "1", None)],
        "site_rows": [(10, 0, "A", None, "North"), (10, 1, "a", None, None)],
        "unit_code_edits": [(1, 1, "OLD_B", "B", None, T0), (2, 1, "Y", "Z", None, T0)],
    }
    return write_tables(spark, folder, tables)


def test_issues_in_emission_order(spark, golden):
    rows = queries.all_issues(spark, golden).orderBy("issue_no").collect()
    got = [(r.issue_no, r.rule_id, r.severity, r.dataset, r.cons_unit, r.record_id, r.country) for r in rows]
    assert got == [
        (1, "CU_001", "HIGH", "consolidation_units", "B", "B", "FR"),
        (2, "CU_001", "HIGH", "consolidation_units", "B", "B", "ES"),
        (3, "DS_001", "HIGH", "leases", "X", "X", ""),
        (4, "DS_001", "HIGH", "production_sites", "a", "a", ""),
        (5, "COV_001", "MEDIUM", "consolidation_units", "C", "C", "NA"),
        (6, "EMP_001", "LOW", "employees", "B", "B", ""),
        (7, "EMP_001", "LOW", "employees", "D", "D", ""),
        (8, "LEASE_001", "LOW", "leases", "B", "L2", ""),
        (9, "LEASE_001", "LOW", "leases", "X", "L4", ""),
        (10, "SITE_001", "LOW", "production_sites", "a", "row_1", ""),
    ]
    assert all(r.title and r.details and r.suggested_action for r in rows)


def test_coverage_and_score(spark, golden):
    cov = {r.dataset: (r.master_total, r.matched, r.unknown) for r in queries.extract_coverage(spark, golden).collect()}
    assert cov == {"leases": (4, 2, 1), "employees": (4, 3, 0), "production_sites": (4, 1, 1)}
    score = queries.risk_score(spark, golden).first()
    assert score.issue_points == 50.0
    assert score.coverage_points == pytest.approx(15.0)
    assert score.risk_score == pytest.approx(65.0)


def test_coverage_matrix(spark, golden):
    rows = queries.coverage_matrix(spark, golden).orderBy("row_no").collect()
    got = [(r.cons_unit, r.in_leases, r.in_employees, r.in_sites, r.country, r.datasets_present) for r in rows]
    assert got == [("A", True, True, True, "DE", 3), ("B", True, True, False, "FR", 2),
                   ("B", True, True, False, "ES", 2), ("C", False, False, False, "NA", 0),
                   ("D", False, True, False, "US", 1)]


def test_remap_is_one_hop_and_flags_matches(spark, golden):
    rows = {(r.dataset, r.row_no): (r.raw_code, r.cons_unit, r.remapped)
            for r in queries.remap_unit_codes(spark, golden).collect()}
    assert rows[("leases", 1)] == ("OLD_B", "B", True)
    assert rows[("leases", 2)] == ("X", "X", False)
    assert len(rows) == 9
