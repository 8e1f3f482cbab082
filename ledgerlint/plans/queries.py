"""Named jobs over a folder of submission tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one Parquet file per table (``submissions.parquet``,
``entity_master.parquet``, ...).  Functions that store results also take an
optional ``store_dir`` (default: a folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.model import EMPLOYEES, LEASES, SITES
from ledgerlint.operators import normalize as norm
from ledgerlint.operators import periods, scoping
from ledgerlint.operators.crosswalk import upsert_crosswalk as fold_crosswalk
from ledgerlint.operators.ordering import number_within, top_k_within
from ledgerlint.operators.templates import template_fields, upsert_templates as fold_templates
from ledgerlint.plans.check import CheckAtUpload
from ledgerlint.plans.workspace import Workspace
from ledgerlint.session import apply_job_conf, checkpoint_root
from ledgerlint.sources.tables import SubmissionTables, read_table
from ledgerlint.sources.workbooks import sheet_rows, standard_sheet_rows as canonical_sheet_rows, workbook_cells


def _ws(spark: SparkSession, tables_dir: str) -> Workspace:
    return Workspace(spark, tables_dir)


# ---- canonical rows -------------------------------------------------------------
def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = SubmissionTables(spark, tables_dir)
    return norm.normalize_keys(t.entity_master, t.lease_rows, t.headcount_rows, t.site_rows)


def normalize_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_master(SubmissionTables(spark, tables_dir).entity_master)


def normalize_leases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_leases(SubmissionTables(spark, tables_dir).lease_rows)


def normalize_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_headcount(SubmissionTables(spark, tables_dir).headcount_rows)


def normalize_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_sites(SubmissionTables(spark, tables_dir).site_rows)


def remap_unit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.remapped_rows.select(
        "dataset", "submission_id", "row_no", "raw_code", "cons_unit", "remapped")


# ---- uploaded workbooks -----------------------------------------------------------
def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell table of every uploaded workbook; ``source`` is its workbook_id."""
    apply_job_conf(spark)
    files = read_table(spark, tables_dir, "workbook_files")
    return workbook_cells(files.select(F.col("workbook_id").cast("string").alias("path"), "content"))


def workbook_cell_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the cells under each header of every upload are stored, to spot columns
    that are numbers in one file and text in another."""
    from ledgerlint.sources.workbooks import cell_types
    counts = cell_types(ingest_workbooks(spark, tables_dir))
    return counts.select(F.col("source").cast("bigint").alias("workbook_id"), *counts.columns[1:])


def apply_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every uploaded workbook under the canonical column names of
    the dataset that its sheet supplies, with the cells no field takes beside them."""
    from ledgerlint.plans.uploads import UploadPlan
    return UploadPlan(spark, tables_dir).mapped


def check_workbooks(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take uploaded workbooks from their bytes to a checked run, or to the
    reason why there is none.  Workbooks that have a stored header keep it."""
    from ledgerlint.plans.uploads import check_uploads
    return check_uploads(spark, tables_dir, _state_dir(spark, tables_dir, store_dir)).headers()


# ---- mapping ----------------------------------------------------------------------
def clean_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).mapping.headers


def bind_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).mapping.bound


def suggest_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).mapping.suggestions


def missing_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).mapping.missing_required


def unmatched_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).mapping.unmatched_headers


def mapping_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    master = norm.normalize_master(SubmissionTables(spark, tables_dir).entity_master)
    top = top_k_within(master, ["submission_id"], ["row_no"], rows, "preview_pos")
    return top.select("submission_id", F.col("preview_pos").cast("int").alias("preview_pos"), "row_no",
                      "cons_unit", "country", "company_name", "cons_unit_name")


# ---- rules and issues -------------------------------------------------------------
def rule_duplicate_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.rule("CU_001")


def rule_unknown_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.rule("DS_001")


def rule_no_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.rule("COV_001")


def rule_zero_fte(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.rule("EMP_001")


def rule_lease_type_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.rule("LEASE_001")


def rule_site_name_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.rule("SITE_001")


def all_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.all_issues


def issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.issue_summary


# ---- coverage and scores ----------------------------------------------------------
def extract_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.extract_coverage


def coverage_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.coverage_matrix


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.scores.select("submission_id", "issue_points", "coverage_points",
                                                       "risk_score")


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ws(spark, tables_dir).check.scores.select("submission_id", "master_units", "issues_count",
                                                       "risk_score")


def rule_count_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    check = _ws(spark, tables_dir).check
    rules = ["cu_001", "ds_001", "cov_001", "emp_001", "lease_001", "site_001"]
    counts = check.issue_counts.select("submission_id", *rules)
    return (check.scores.select("submission_id", "risk_score").join(counts, "submission_id", "left")
            .select("submission_id", *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in rules],
                    "risk_score"))


def recheck_after_crosswalk_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What later crosswalk edits fixed or broke: issues, unknown codes and risk
    of every run under the crosswalk at its upload and under the current one.

    Only runs with a code that has another meaning now are checked a second time."""
    ws = _ws(spark, tables_dir)
    past = CheckAtUpload(ws.tables)
    past.share_presence()
    used = past.remap_pairs.select("submission_id", "raw_code", F.col("cons_unit").alias("taken_for"))
    edited = ws.check.translate_codes(used).where(F.col("cons_unit") != F.col("taken_for")).select("submission_id").distinct()
    edited = edited.checkpoint(eager=True)
    out = ws.run_ids
    for check, when in ((past, "before"), (Workspace(spark, tables_dir, scope=edited).check, "after")):
        counts = check.issue_counts.select("submission_id", F.col("ds_001").alias("unknown"))
        result = check.scores.join(counts, "submission_id", "left").select(
            "submission_id", F.col("issues_count").alias(f"issues_{when}"),
            F.coalesce("unknown", F.lit(0)).cast("bigint").alias(f"unknown_{when}"),
            F.col("risk_score").alias(f"risk_{when}"))
        out = out.join(result, "submission_id", "left")
    return out.select("submission_id", "user_id", *(
        F.coalesce(f"{name}_{when}", f"{name}_before").alias(f"{name}_{when}")
        for name in ("issues", "unknown", "risk") for when in ("before", "after")))


def crosswalk_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    cw = fold_crosswalk(SubmissionTables(spark, tables_dir).unit_code_edits)
    listed = number_within(cw, ["user_id"], [F.col("seq").desc()], "list_pos")
    return listed.select("user_id", "list_pos", "from_cons_unit", "to_cons_unit", "note")


def list_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    tpl = fold_templates(SubmissionTables(spark, tables_dir).template_edits)
    listed = number_within(tpl, ["user_id"], ["template_name"], "list_pos")
    return listed.select("user_id", "list_pos", "template_name", "created_at")


def load_template_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    tpl = fold_templates(SubmissionTables(spark, tables_dir).template_edits)
    return template_fields(tpl.select("user_id", "template_name", "mapping_json"))



# ---- stored runs -------------------------------------------------------------------
def check_submissions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Check every submission and store its issues (status OPEN, no owner),
    coverage matrix, issue summary and run header; returns the stored headers.
    Checks keep their own store, apart from fully saved runs."""
    from ledgerlint.plans.store import check_store, save_checks
    store = check_store(spark, _state_dir(spark, tables_dir, store_dir) + "/submission_checks")
    save_checks(_ws(spark, tables_dir), store)
    return store.headers().join(SubmissionTables(spark, tables_dir).submissions, "submission_id", "left_semi")


def update_checks(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the stored checks up to date and return their headers.  Only new
    submissions are checked, and those that later crosswalk or template edits affect."""
    from ledgerlint.plans.store import check_store, update_checks as update
    store = check_store(spark, _state_dir(spark, tables_dir, store_dir) + "/submission_checks")
    update(_ws(spark, tables_dir), store)
    return store.headers().join(SubmissionTables(spark, tables_dir).submissions, "submission_id", "left_semi")


def save_runs(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store every run (snapshots, issues, header); returns rows per snapshot."""
    from ledgerlint.plans.store import open_store
    store = open_store(spark, tables_dir, store_dir)
    store.save(_ws(spark, tables_dir))
    return store.snapshot_counts()


def resume_checks_after_stop(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Check only submissions without a stored header; returns all headers."""
    from ledgerlint.plans.store import ensure_saved
    return ensure_saved(spark, tables_dir, store_dir).headers()


def load_run_snapshot(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                      table_name: str = "coverage_matrix", store_dir: str | None = None) -> DataFrame:
    """Rows of one stored table of one run (default: the newest run's
    coverage matrix).  Unknown runs or tables give an empty result."""
    from ledgerlint.plans.store import ensure_saved
    store = ensure_saved(spark, tables_dir, store_dir)
    empty_cols = _ws(spark, tables_dir).check.coverage_matrix.limit(0)
    if run_id is None:
        run_id = store.headers().where(~F.col("blocked")).agg(F.max("submission_id")).first()[0]
    snap = store.snapshot(table_name, -1 if run_id is None else run_id)
    if snap is None:
        return empty_cols
    return snap.select(*empty_cols.columns) if table_name == "coverage_matrix" else snap


def snapshot_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.sources.snapshots import master_records
    ws = _ws(spark, tables_dir)
    return master_records(ws.check.master.join(ws.run_ids, "submission_id", "left_semi"))


def snapshot_from_json(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the JSON records of every run's master rows and restore them."""
    from ledgerlint.plans.store import open_store
    from ledgerlint.sources.snapshots import read_master_records, write_records
    ws = _ws(spark, tables_dir)
    records = snapshot_to_json(spark, tables_dir)
    path = open_store(spark, tables_dir, store_dir).path("json_snapshots", "consolidation_units")
    write_records(records, path)
    return read_master_records(spark, path)


# ---- run comparison and history ---------------------------------------------------
def baseline_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.compare import baseline_pairs
    return baseline_pairs(_ws(spark, tables_dir).run_ids)


def compare_runs_with_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.compare import baseline_pairs, diff_matrices
    ws = _ws(spark, tables_dir)
    pairs = baseline_pairs(ws.run_ids)
    matrix = ws.check.coverage_matrix.join(ws.run_ids, "submission_id", "left_semi")
    return diff_matrices(pairs, matrix, "baseline_submission_id")


def diff_with_previous_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.compare import diff_matrices, previous_pairs, sequence_runs
    ws = _ws(spark, tables_dir)
    pairs = previous_pairs(sequence_runs(ws.run_ids))
    matrix = ws.check.coverage_matrix.join(ws.run_ids, "submission_id", "left_semi")
    return diff_matrices(pairs, matrix, "previous_submission_id")


def units_added_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.compare import previous_pairs, sequence_runs, units_added_removed as added
    ws = _ws(spark, tables_dir)
    pairs = previous_pairs(sequence_runs(ws.run_ids)).select("submission_id", "previous_submission_id")
    return added(pairs, ws.check.master, "previous_submission_id")


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.history import run_history as history
    return history(_ws(spark, tables_dir).runs)


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.history import latest_run as latest
    return latest(_ws(spark, tables_dir).run_ids)


def coverage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.compare import sequence_runs
    from ledgerlint.operators.history import coverage_trend as trend
    ws = _ws(spark, tables_dir)
    seq = sequence_runs(ws.runs.select("user_id", "submission_id", "risk_score"))
    return trend(seq, ws.check.extract_coverage)


def persistent_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.compare import sequence_runs
    from ledgerlint.operators.history import persistent_issues as persistent
    ws = _ws(spark, tables_dir)
    return persistent(sequence_runs(ws.run_ids), ws.run_issues)


def unit_presence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.history import latest_run as latest, unit_presence_history as presence
    ws = _ws(spark, tables_dir)
    return presence(ws.run_ids, ws.check.master, latest(ws.run_ids))


def stale_crosswalk_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.history import latest_run as latest, stale_crosswalk_entries as stale
    ws = _ws(spark, tables_dir)
    return stale(ws.check.crosswalk, ws.check.remap_pairs, ws.tables.submissions, latest(ws.run_ids),
                 ws.check.master)


# ---- issue review -------------------------------------------------------------------
def _review(spark: SparkSession, tables_dir: str):
    from ledgerlint.operators import review as rv
    ws = _ws(spark, tables_dir)
    classified = rv.classify_actions(rv.distinct_actions(ws.tables.issue_actions))
    return ws, rv, classified


def run_issue_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws, rv, classified = _review(spark, tables_dir)
    issues = ws.run_issues
    reviewed = rv.review_issues(issues, rv.reference_state(classified)).select(
        "submission_id", "issue_no", "status", "owner")
    counts = issues.groupBy("submission_id").agg(F.max("issue_no").alias("_n"))
    return (issues.join(counts, "submission_id").join(reviewed, ["submission_id", "issue_no"])
            .select("submission_id", (F.col("_n") - F.col("issue_no") + 1).alias("list_pos"), "issue_no",
                    "severity", "rule_id", "title", "cons_unit", "dataset", "status", "owner"))


def issue_comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws, rv, classified = _review(spark, tables_dir)
    return rv.comment_threads(rv.comment_outcomes(classified, rv.issues_per_reference(ws.run_issues)))


def issue_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws, rv, classified = _review(spark, tables_dir)
    updates = rv.status_updates(classified, rv.issues_per_reference(ws.run_issues))
    return rv.resolution_times(updates, ws.tables.submissions)


def owner_open_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws, rv, classified = _review(spark, tables_dir)
    reviewed = rv.review_issues(ws.run_issues, rv.reference_state(classified))
    return rv.owner_workload(reviewed, ws.run_issues)


# ---- streams ------------------------------------------------------------------------
def _state_dir(spark: SparkSession, tables_dir: str, store_dir: str | None) -> str:
    from ledgerlint.session import default_store
    return store_dir or default_store(spark, tables_dir)


def stream_issue_actions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    from ledgerlint.streaming.jobs import run_issue_action_stream
    return run_issue_action_stream(spark, tables_dir, _state_dir(spark, tables_dir, store_dir) + "/streams")


def stream_crosswalk_edits(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    from ledgerlint.streaming.jobs import run_crosswalk_stream
    return run_crosswalk_stream(spark, tables_dir, _state_dir(spark, tables_dir, store_dir) + "/streams")


def stream_daily_action_counts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    from ledgerlint.streaming.jobs import run_daily_action_counts
    return run_daily_action_counts(spark, tables_dir, _state_dir(spark, tables_dir, store_dir) + "/streams")


def stream_submission_checks(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Check submissions from a stream into a run store of its own."""
    from ledgerlint.streaming.jobs import run_submission_stream
    return run_submission_stream(spark, tables_dir, _state_dir(spark, tables_dir, store_dir) + "/stream_checks")


# ---- crosswalk graphs ---------------------------------------------------------------
def crosswalk_chain_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.graph import resolve_chains
    return resolve_chains(fold_crosswalk(SubmissionTables(spark, tables_dir).unit_code_edits))


def unit_code_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.graph import alias_groups
    return alias_groups(fold_crosswalk(SubmissionTables(spark, tables_dir).unit_code_edits))


def nearest_master_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.similarity import nearest_codes
    check = _ws(spark, tables_dir).check
    unknown = (check.rule("DS_001").where(F.col("cons_unit") != "")
               .select("submission_id", "dataset", F.col("cons_unit").alias("unknown_code")))
    return nearest_codes(unknown, check.master.select("submission_id", "cons_unit"))


def _lease_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlint.operators.classify import facility_label
    check = _ws(spark, tables_dir).check
    leases = check.translate(check.leases, LEASES)
    owners = check.submissions.select("submission_id", "user_id")
    return leases.join(owners, "submission_id").select(
        "submission_id", "row_no", "user_id", "cons_unit", facility_label().alias("label"))


def facility_type_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a facility type for every lease without one, learned from the
    labelled leases of the same unit."""
    from ledgerlint.operators.classify import predict_facility, train_facility_model
    rows = _lease_labels(spark, tables_dir)
    model = train_facility_model(rows.where(F.col("label") != ""))
    return predict_facility(model, rows.where(F.col("label") == ""))


# ---- scoping ------------------------------------------------------------------------
def lease_term_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases with unusable terms per submission and facility type."""
    return scoping.lease_term_profile(SubmissionTables(spark, tables_dir).lease_rows)


def master_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master codes listed under several countries of one submission."""
    return scoping.country_conflicts(_ws(spark, tables_dir).check.master).select(
        "submission_id", "cons_unit", "country", "master_rows", "first_row_no", "countries")


def issue_backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's unresolved issues of the latest run and how long they have been open."""
    from ledgerlint.operators.history import latest_run as latest
    ws, rv, classified = _review(spark, tables_dir)
    reviewed = rv.review_issues(ws.run_issues, rv.reference_state(classified))
    return scoping.backlog_age(reviewed, ws.tables.submissions, latest(ws.run_ids))


def carry_reviews_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and owner proposed for issues that an earlier run had reviewed."""
    ws, rv, classified = _review(spark, tables_dir)
    return scoping.reviews_to_carry(ws.run_issues, rv.reference_state(classified), ws.run_ids)


def unit_scope_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases, staff, sites and unresolved issues of every unit of every run."""
    ws, rv, classified = _review(spark, tables_dir)
    check = ws.check
    reviewed = rv.review_issues(ws.run_issues, rv.reference_state(classified))
    unresolved = ws.run_issues.select("submission_id", "issue_no", "cons_unit").join(
        reviewed.where(F.col("status").isin(*scoping.UNRESOLVED)), ["submission_id", "issue_no"], "left_semi")
    staff = check.headcount.groupBy("submission_id", "cons_unit").agg(F.sum("fte_total").alias("fte_total"))
    master = check.master.join(ws.run_ids, "submission_id", "left_semi")
    return scoping.unit_register(master, check.remap_pairs, check.translate(staff, EMPLOYEES), unresolved)


def _dated_runs(ws: Workspace) -> DataFrame:
    return ws.tables.submissions.select("submission_id", "user_id", "uploaded_at", "reporting_date").join(
        ws.run_ids, "submission_id", "left_semi")


def scope_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, staff, sites and leases in force at each period's end, by country.
    A period that was submitted again counts once, as its last run has it."""
    ws = _ws(spark, tables_dir)
    check = ws.check
    checkpoint_root(spark)
    runs = periods.runs_that_count(_dated_runs(ws)).checkpoint(eager=True)
    facts = periods.extract_facts(check.leases, check.headcount, check.sites, runs)
    return periods.scope_by_country(runs, periods.unit_details(check.master), check.translate_codes(facts))


def leases_dropped_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leases that the user's previous run had and this run lacks, although by their
    end date they were still running.  A lease that moved to another unit is marked."""
    from ledgerlint.operators.compare import previous_pairs, sequence_runs
    ws = _ws(spark, tables_dir)
    pairs = previous_pairs(sequence_runs(ws.run_ids)).drop("user_id")
    return periods.dropped_leases(pairs, ws.tables.submissions, ws.check.leases, ws.check.translate_codes)


def unit_detail_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a unit's country and company name with the time it held,
    to look up the group as of any date."""
    from ledgerlint.operators.compare import sequence_runs
    ws = _ws(spark, tables_dir)
    runs = sequence_runs(_dated_runs(ws).drop("reporting_date"))
    return periods.detail_versions(runs, periods.unit_details(ws.check.master))


def crosswalk_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk entries for unknown codes, from the unit names in employee rows,
    with the number of extract rows that each would fix."""
    from ledgerlint.operators.crosswalk import propose_entries
    check = _ws(spark, tables_dir).check
    checkpoint_root(spark)
    unknown = check.remap_pairs.join(check.master, ["submission_id", "cons_unit"], "left_anti").checkpoint(eager=True)
    return propose_entries(unknown, check.headcount, check.master, check.submissions)
