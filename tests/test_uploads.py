"""Uploaded workbooks from bytes to checked runs; stored checks survive a stop at any point."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlint.plans import queries
from ledgerlint.plans.saves import NumberedSaves
from ledgerlint.plans.uploads import upload_store
from tests.helpers import write_tables, xlsx

NOW = dt.datetime(2026, 1, 5)
UPLOADS = "workbook_id long, user_id long, filename string, reporting_date date, uploaded_at timestamp, content binary"
MASTER = [["Unit Code", "country", "Company", "remark"], ["A1", "DE", "Alpha", "ok"], [" B2 ", "FR", "Beta"]]


def upload_folder(spark, folder, workbooks, choices=(), **tables):
    """Made-up uploads of user 7: workbook id to content."""
    write_tables(spark, folder, tables)
    rows = [(i, 7, f"{i}.xlsx", None, NOW, content) for i, content in workbooks.items()]
    spark.createDataFrame(rows, UPLOADS).write.parquet(os.path.join(folder, "workbook_files.parquet"))
    spark.createDataFrame(list(choices), "workbook_id long, dataset string, sheet_name string").write.parquet(
        os.path.join(folder, "sheet_choices.parquet"))
    return folder


@pytest.fixture(scope="module")
def checked(spark, tmp_path_factory):
    """Each outcome once, an empty row among the leases, and an old code that the crosswalk knows."""
    folder = str(tmp_path_factory.mktemp("uploads"))
    full = xlsx({"README": [["notes"]], "consolidation_units": MASTER,
                 "Mietobjekte": [["cons_unit", "contract", "type"], ["OLD", "L-1", "Office"], [], ["C3", "L-3", None]],
                 "employees": [["cons_unit", "admin_FTEs"], ["B2", "2"], ["B2", "0"]]})
    upload_folder(
        spark, folder,
        {1: full, 2: None, 3: bytearray(b"no workbook"), 4: xlsx({"consolidation_units": MASTER}),
         5: xlsx({"consolidation_units": MASTER, "leases": []}), 6: xlsx({"units": MASTER})},
        [(1, "leases", "Mietobjekte"), (4, "consolidation_units", "Consolidation_Units"), (5, "employees", "(none)")],
        unit_code_edits=[(1, 7, "OLD", "A1", None, NOW)])
    return folder, queries.check_workbooks(spark, folder, store_dir=f"{folder}/store").collect()


def test_every_outcome(checked):
    found = {r.workbook_id: (r.outcome, r.master_units, r.issues_count, r.risk_score) for r in checked[1]}
    # 1: codes C3 and '' are unknown (2 HIGH), B2 has a row without staff and two leases have
    # no type (3 LOW); leases and staff each cover one unit of two, sites none.
    assert found.pop(1) == ("checked", 2, 5, 2 * 10 + 3 * 1 + 5 + 5 + 10)
    # 6: the only sheet serves as master; neither unit has data.
    assert found.pop(6) == ("checked", 2, 2, 2 * 5 + 30)
    assert found == {2: ("unreadable", None, None, None), 3: ("unreadable", None, None, None),
                     4: ("no_master", None, None, None), 5: ("missing_field", None, None, None)}


def test_everything_is_stored(spark, checked):
    store = upload_store(spark, f"{checked[0]}/store")
    mapped = store.run_rows("mapped_rows", 1).where("dataset = 'leases'").orderBy("row_no").collect()
    assert [(r.row_no, r.cons_unit, r.contract_name, r.facility_type) for r in mapped] == [
        (0, "OLD", "L-1", "Office"), (1, "", None, None), (2, "C3", "L-3", None)]
    units = store.run_rows("mapped_rows", 1).where("dataset = 'consolidation_units'").orderBy("row_no").collect()
    assert [(r.cons_unit, r.cons_unit_name, [tuple(x) for x in r.other_columns]) for r in units] == [
        ("A1", "Alpha", [(3, "remark", "ok")]), ("B2", "Beta", [])]
    assert {tuple(r) for r in store.rows("missing_fields").collect()} == {
        (5, "leases", "cons_unit"), *((4, "consolidation_units", f) for f in ("cons_unit", "country", "company_name"))}
    assert {r.workbook_id for r in store.rows("quarantine").collect()} == {2, 3}
    issues = store.run_rows("issues", 1).orderBy("issue_no").collect()
    assert [(r.rule_id, r.cons_unit, r.status, r.owner) for r in issues] == [
        ("DS_001", "", "OPEN", None), ("DS_001", "C3", "OPEN", None), ("EMP_001", "B2", "OPEN", None),
        ("LEASE_001", "", "OPEN", None), ("LEASE_001", "C3", "OPEN", None)]
    matrix = store.run_rows("coverage_matrix", 1).orderBy("row_no").collect()
    assert [(r.cons_unit, r.in_leases, r.in_employees, r.in_sites) for r in matrix] == [
        ("A1", True, False, False), ("B2", False, True, False)]
    assert sum(r["count"] for r in store.run_rows("summary", 1).collect()) == 5
    assert store.rows("issues").where("workbook_id in (2, 3, 4, 5)").isEmpty()


def test_a_checked_workbook_is_not_checked_again(spark, checked):
    again = queries.check_workbooks(spark, checked[0], store_dir=f"{checked[0]}/store")
    assert sorted(again.collect()) == sorted(checked[1])
    assert len(os.listdir(f"{checked[0]}/store/workbook_checks/run_headers")) == 1


def test_two_fields_share_a_column(spark, scratch):
    template = '{"consolidation_units": {"company_name": "Name", "cons_unit_name": "Name", "country": "nowhere"}}'
    folder = upload_folder(spark, scratch, {1: xlsx({"units": [["cons_unit", "Name", "country"], ["A1", "Alpha", "DE"]]})},
                           template_edits=[(1, 7, "t", template, NOW)])
    row = queries.apply_column_mapping(spark, folder).first()
    # The template names no column for the country, so the one of that name serves.
    assert (row.company_name, row.cons_unit_name, row.country, row.other_columns) == ("Alpha", "Alpha", "DE", [])


def test_a_stopped_save_leaves_nothing_and_a_later_one_replaces(spark, scratch):
    store = NumberedSaves(spark, f"{scratch}/store", "submission_id long, outcome string")
    rows = lambda *r: spark.createDataFrame(list(r), "submission_id long, value string")
    headers = lambda *ids: spark.createDataFrame([(i, "checked") for i in ids], "submission_id long, outcome string")
    # The first save stops while it writes its headers: one table is whole, the headers have a staging folder only.
    store.write(rows((1, "stopped")), "issues", 1)
    os.makedirs(f"{scratch}/store/run_headers/save=1/_temporary/0")
    assert store.headers().isEmpty() and store.rows("issues").isEmpty()
    store.save(headers(1, 2), {"issues": rows((1, "a"), (2, "b"))})
    store.save(headers(1), {"issues": rows().limit(0)})
    assert [tuple(r) for r in store.rows("issues").collect()] == [(2, "b")]
    assert store.run_rows("issues", 1).isEmpty() and store.run_rows("issues", 2).count() == 1
    assert store.headers().count() == 2


def test_many_small_runs_share_files(spark, scratch):
    store = NumberedSaves(spark, f"{scratch}/store", "submission_id long")
    runs = spark.range(10_000).withColumnRenamed("id", "submission_id")
    store.save(runs, {"issues": runs.selectExpr("submission_id", "explode(sequence(1, 3)) as issue_no")})
    files = [f for _, _, names in os.walk(f"{scratch}/store/issues") for f in names if f.endswith(".parquet")]
    assert len(files) <= 20
    assert store.run_rows("issues", 4321).count() == 3
