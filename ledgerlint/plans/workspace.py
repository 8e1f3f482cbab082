"""One folder of submission tables with its check, mapping and run plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.plans.check import ReconciliationCheck
from ledgerlint.plans.mapping import MappingPlan
from ledgerlint.sources.tables import SubmissionTables

HEADER_COLUMNS = ["submission_id", "user_id", "uploaded_at", "reporting_date", "filename", "blocked",
                  "master_units", "issues_count", "risk_score"]


class Workspace:
    """Entry point to every plan over one folder of submission tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, scope: DataFrame | None = None):
        """``scope``: optional DataFrame of submission_id values to restrict
        every submission table to (user-owned edit tables stay whole)."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = SubmissionTables(spark, tables_dir, scope)
        self.check = ReconciliationCheck(self.tables)
        self.mapping = MappingPlan(self.tables)

    @cached_property
    def run_headers(self) -> DataFrame:
        """One header per submission: blocked flag and, when not blocked,
        distinct master units, issue count and risk score."""
        s = self.tables.submissions
        scores = self.check.scores.select("submission_id", "master_units", "issues_count", "risk_score")
        joined = s.join(self.mapping.blocked, "submission_id", "left").join(scores, "submission_id", "left")
        blocked = F.coalesce(F.col("blocked"), F.lit(False))
        return joined.select(
            "submission_id", "user_id", "uploaded_at", "reporting_date", "filename",
            blocked.alias("blocked"),
            *[F.when(~blocked, F.col(c)).alias(c) for c in ("master_units", "issues_count", "risk_score")])

    @cached_property
    def runs(self) -> DataFrame:
        """Checked (not blocked) submissions; the run id is the submission id."""
        return self.run_headers.where(~F.col("blocked")).drop("blocked")

    @cached_property
    def run_ids(self) -> DataFrame:
        """(submission_id, user_id) of runs: needs only the mapping, not the check."""
        ok = self.mapping.blocked.where(~F.col("blocked")).select("submission_id")
        return self.tables.submissions.select("submission_id", "user_id").join(ok, "submission_id", "left_semi")

    @cached_property
    def run_issues(self) -> DataFrame:
        """all_issues rows of runs only."""
        return self.check.all_issues.join(self.run_ids.select("submission_id"), "submission_id", "left_semi")
