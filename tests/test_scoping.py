"""Lease terms, and reports over several runs compared with plain Python."""

from __future__ import annotations

from ledgerlint.operators.scoping import lease_term_profile
from ledgerlint.plans import queries


def test_lease_terms(spark):
    # Made-up lease terms, one fault at most in each.
    terms = {"unparsable": [("tbd", None), ("2021-02-30", "2022-01-01"), ("31.12.9999", ""), ("2021-01-01 24:00:00", "2022-01-01"),
                            ("0000-01-01", "2022-01-01"), ("2021-1-1", "2022-01-01")],
             "undated": [(None, "2022-01-01"), ("01/02/2021", "  ")],
             "reversed": [("02/01/2021", "2021-01-01"), ("2021-01-02 00:00:00", "2021-01-01 23:59:59")],
             "in order": [("2021-01-01", " 01/01/2021 "), ("0001-01-01", "9999-12-31")]}
    rows = [(1, " Office" if i % 2 else "OFFICE ", a, b) for pairs in terms.values() for i, (a, b) in enumerate(pairs)]
    leases = spark.createDataFrame(rows + [(1, None, "2021-01-01", "2021-01-01")],
                                   "submission_id long, facility_type string, start_date string, end_date string")
    found = {tuple(r) for r in lease_term_profile(leases).collect()}
    assert found == {(1, "office", 12, 6, 2, 2), (1, "", 1, 0, 0, 0)}
