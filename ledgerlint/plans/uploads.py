"""From raw uploaded workbooks to checked runs.

An upload is decoded once into sheet rows.  Its headers then go through the
same binding and column mapping as a submission's, with the sheets that the
uploader picked by hand, and the mapped rows through the same rules.  Until the
mapped rows are written nothing but headers is shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.model import DATASETS, EMPLOYEES, LEASES, MASTER, SITES
from ledgerlint.plans.check import ReconciliationCheck
from ledgerlint.plans.mapping import MappingPlan
from ledgerlint.plans.saves import NumberedSaves
from ledgerlint.session import apply_job_conf, checkpoint_root
from ledgerlint.sources.tables import SubmissionTables, read_table
from ledgerlint.sources.workbooks import apply_column_mapping, header_catalogue, sheet_rows

TABLE_OF = {MASTER: "entity_master", LEASES: "lease_rows", EMPLOYEES: "headcount_rows", SITES: "site_rows"}
HEADER_COLUMNS = ["workbook_id", "user_id", "uploaded_at", "reporting_date", "filename", "outcome", "master_units",
                  "issues_count", "risk_score"]
HEADER_SCHEMA = ("workbook_id bigint, user_id bigint, uploaded_at timestamp, reporting_date date, filename string, "
                 "outcome string, master_units bigint, issues_count bigint, risk_score double")


class UploadPlan:
    """Reading, mapping and checking of the uploads in ``workbook_files``.

    A workbook counts as a submission whose id is the workbook id.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, scope: DataFrame | None = None):
        """``scope``: workbook ids to which the plan is restricted."""
        apply_job_conf(spark)
        checkpoint_root(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.files = read_table(spark, tables_dir, "workbook_files")
        if scope is not None:
            self.files = self.files.join(scope, "workbook_id", "left_semi")

    @cached_property
    def rows(self) -> DataFrame:
        """Rows of all sheets, decoded once."""
        named = self.files.select(F.col("workbook_id").cast("string").alias("path"), "content")
        return sheet_rows(named).checkpoint(eager=True)

    @cached_property
    def submissions(self) -> DataFrame:
        return self.files.select(F.col("workbook_id").alias("submission_id"), "user_id", "filename", "reporting_date",
                                 "uploaded_at")

    @cached_property
    def mapping(self) -> MappingPlan:
        headers = header_catalogue(self.rows).withColumn("submission_id", F.col("source").cast("bigint")).drop("source")
        tables = SubmissionTables(self.spark, self.tables_dir,
                                  _cache={"submissions": self.submissions, "sheet_headers": headers})
        choices = read_table(self.spark, self.tables_dir, "sheet_choices").withColumnRenamed("workbook_id", "submission_id")
        return MappingPlan(tables, choices, by_name=True)

    @cached_property
    def chosen(self) -> DataFrame:
        """The column chosen for each field of each bound dataset, worked out once."""
        return self.mapping.bound.join(self.mapping.chosen.select("submission_id", "dataset", "field", "col_pos"),
                                       ["submission_id", "dataset"], "left").checkpoint(eager=True)

    @cached_property
    def mapped(self) -> DataFrame:
        """Canonical rows of all datasets with the cells that no field takes."""
        mapping = self.chosen.withColumn("source", F.col("submission_id").cast("string"))
        rows = apply_column_mapping(self.rows, mapping)
        return rows.select(F.col("source").cast("bigint").alias("workbook_id"), *rows.columns[1:])

    @cached_property
    def unreadable(self) -> DataFrame:
        """Workbooks that are none, with the reason."""
        return self.rows.where("sheet_pos is null").select(F.col("source").cast("bigint").alias("workbook_id"), "error")

    @cached_property
    def missing_fields(self) -> DataFrame:
        """Required fields without a column, per readable workbook and bound
        dataset; all of the master's where no sheet is bound to it.  Written once."""
        from ledgerlint.operators.mapping import missing_required_fields
        readable = self.submissions.join(self.unreadable, F.col("submission_id") == F.col("workbook_id"), "left_anti")
        bound = self.chosen.select("submission_id", "dataset").distinct()
        return missing_required_fields(bound, self.chosen.where("field is not null"), readable).withColumnRenamed(
            "submission_id", "workbook_id").checkpoint(eager=True)

    @cached_property
    def outcomes(self) -> DataFrame:
        """(workbook_id, outcome): the first thing that stops a check, else 'checked'."""
        has_master = self.chosen.where(F.col("dataset") == MASTER).select(F.col("submission_id").alias("workbook_id")).distinct()
        flags = [(self.unreadable.select("workbook_id"), "_unreadable"), (has_master, "_master"),
                 (self.missing_fields.select("workbook_id").distinct(), "_missing")]
        out = self.files.select("workbook_id")
        for ids, flag in flags:
            out = out.join(ids.withColumn(flag, F.lit(True)), "workbook_id", "left")
        return out.select("workbook_id", F.when(F.col("_unreadable"), "unreadable").when(F.col("_master").isNull(), "no_master")
                          .when(F.col("_missing"), "missing_field").otherwise("checked").alias("outcome"))

    def check(self, mapped: DataFrame) -> ReconciliationCheck:
        """The rules over mapped rows, with each uploader's current crosswalk."""
        tables = {TABLE_OF[dataset]: mapped.where(F.col("dataset") == dataset).withColumnRenamed("workbook_id", "submission_id")
                  for dataset in DATASETS}
        return ReconciliationCheck(SubmissionTables(self.spark, self.tables_dir,
                                                    _cache={"submissions": self.submissions, **tables}))


def upload_store(spark: SparkSession, store_dir: str) -> NumberedSaves:
    return NumberedSaves(spark, f"{store_dir}/workbook_checks", HEADER_SCHEMA, key="workbook_id")


def check_uploads(spark: SparkSession, tables_dir: str, store_dir: str) -> NumberedSaves:
    """Check every workbook that has no stored header yet.

    Stores the mapped rows, issues (status OPEN, no owner), coverage matrix and
    issue summary of the checked ones, the missing fields of blocked ones and the
    reason why others can't be read; then a header for each.
    """
    store = upload_store(spark, store_dir)
    checkpoint_root(spark)
    pending = read_table(spark, tables_dir, "workbook_files").select("workbook_id").join(
        store.headers(), "workbook_id", "left_anti").checkpoint(eager=True)
    if pending.isEmpty():
        return store
    plan = UploadPlan(spark, tables_dir, scope=pending)
    outcomes = plan.outcomes.checkpoint(eager=True)
    mapped = plan.mapped.join(outcomes.where("outcome = 'checked'"), "workbook_id", "left_semi").checkpoint(eager=True)
    check = plan.check(mapped)
    check.share_issues()
    ids = {"submission_id": "workbook_id"}
    issues = check.all_issues.withColumns({"status": F.lit("OPEN"), "owner": F.lit(None).cast("string")})
    scores = check.scores.withColumnsRenamed(ids).select("workbook_id", "master_units", "issues_count", "risk_score")
    headers = (plan.files.drop("content").join(outcomes, "workbook_id")
               .join(scores.join(outcomes.where("outcome = 'checked'"), "workbook_id", "left_semi"), "workbook_id", "left"))
    store.save(headers.select(*HEADER_COLUMNS), {
        "mapped_rows": mapped,
        "missing_fields": plan.missing_fields,
        "quarantine": plan.unreadable,
        "issues": issues.withColumnsRenamed(ids),
        "coverage_matrix": check.coverage_matrix.withColumnsRenamed(ids),
        "summary": check.issue_summary.withColumnsRenamed(ids),
    })
    return store
