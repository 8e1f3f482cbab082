"""Column mapping and templates of a hand-made submission, row by row."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerlint.plans import queries
from tests.helpers import write_tables

NOW = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One made-up upload of user 3 whose master isn't named as such, with one extract."""
    sheets = {(0, "Einheiten"): ["Unit-Code", " Land ", "COMPANY", "Company", None], (1, "leases"): ["cons_unit", "Type", "TYPE", "end"],
              (2, "Employees"): ["cons_unit"]}
    headers = [(1, pos, name, i, h) for (pos, name), row in sheets.items() for i, h in enumerate(row)]
    save = lambda seq, name, mapping: (seq, 3, name, mapping if isinstance(mapping, str) else json.dumps(mapping), NOW)
    templates = [
        save(1, " main ", {"leases": {"end_date": "Type"}}),
        save(4, "main", {"consolidation_units": {"country": "Land", "company_name": "(none)"}, "leases": {"end_date": "gone", "start_date": 5}}),
        save(2, "old", {"leases": {"contract_name": "end"}}), save(5, " ", {}), save(6, "old", "{broken")]
    return write_tables(spark, str(tmp_path_factory.mktemp("mapping")), {
        "submissions": [(1, 3, "a.xlsx", None, NOW)], "sheet_headers": headers, "template_edits": templates})


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sheets_and_suggestions(spark, folder):
    assert rows(queries.bind_sheets(spark, folder)) == [(1, "consolidation_units", 0, "Einheiten"), (1, "leases", 1, "leases")]
    assert rows(queries.suggest_column_mapping(spark, folder)) == [
        (1, "consolidation_units", "company_name", "Company", 3), (1, "consolidation_units", "cons_unit", "Unit-Code", 0),
        (1, "leases", "cons_unit", "cons_unit", 0), (1, "leases", "end_date", "end", 3), (1, "leases", "facility_type", "TYPE", 2)]


def test_templates(spark, folder):
    assert [(r.list_pos, r.template_name) for r in queries.list_templates(spark, folder).orderBy("list_pos").collect()] == [(1, "main"), (2, "old")]
    assert rows(queries.load_template_fields(spark, folder)) == [
        (3, "main", "consolidation_units", "company_name", "(none)"), (3, "main", "consolidation_units", "country", "Land"),
        (3, "main", "leases", "end_date", "gone"), (3, "old", "leases", "contract_name", "end")]
