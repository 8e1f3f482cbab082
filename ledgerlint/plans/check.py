"""The full reconciliation check of every submission as one lazy plan.

Stages (all DataFrame operations, keyed by submission):

1. canonical rows of the master and the extracts (narrow projections);
2. the distinct (extract, submission, raw code) pairs, translated once
   through the owner's crosswalk -- rows are never joined to the crosswalk
   directly, so a hot code costs one pre-aggregated row;
3. the presence table, from which the key-set rules, coverage and the
   coverage matrix are read;
4. row rules on the canonical extract rows, with translated codes looked up
   from the remapped pairs only;
5. issue numbering, summaries and the risk score.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.model import EMPLOYEES, LEASES, SITES
from ledgerlint.functions.text import strip_text
from ledgerlint.operators import coverage as cov
from ledgerlint.operators import rules
from ledgerlint.operators.crosswalk import (current_targets, remap_codes, remap_codes_at_upload, target_history,
                                            upsert_crosswalk)
from ledgerlint.operators.normalize import (normalize_headcount, normalize_leases, normalize_master,
                                            normalize_sites)
from ledgerlint.session import checkpoint_root
from ledgerlint.sources.tables import SubmissionTables


class ReconciliationCheck:
    """Lazily composed check plan over a folder of submission tables."""

    def __init__(self, tables: SubmissionTables):
        self.tables = tables
        self._shared = False

    # ---- inputs -------------------------------------------------------------
    @cached_property
    def submissions(self) -> DataFrame:
        return self.tables.submissions

    @cached_property
    def crosswalk(self) -> DataFrame:
        return upsert_crosswalk(self.tables.unit_code_edits)

    @cached_property
    def master(self) -> DataFrame:
        return normalize_master(self.tables.entity_master)

    @cached_property
    def leases(self) -> DataFrame:
        return normalize_leases(self.tables.lease_rows)

    @cached_property
    def headcount(self) -> DataFrame:
        return normalize_headcount(self.tables.headcount_rows)

    @cached_property
    def sites(self) -> DataFrame:
        return normalize_sites(self.tables.site_rows)

    def extract(self, dataset: str) -> DataFrame:
        return {LEASES: self.leases, EMPLOYEES: self.headcount, SITES: self.sites}[dataset]

    # ---- code translation ---------------------------------------------------
    @cached_property
    def extract_codes(self) -> DataFrame:
        """(dataset, submission_id, row_no, raw_code) of every extract row."""
        parts = [self.extract(ds).select(F.lit(ds).alias("dataset"), "submission_id", "row_no",
                                         F.col("cons_unit").alias("raw_code"))
                 for ds in (LEASES, EMPLOYEES, SITES)]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    @cached_property
    def remap_pairs(self) -> DataFrame:
        """Distinct (dataset, submission_id, raw_code) with row count and
        translated ``cons_unit``."""
        pairs = (self.extract_codes.groupBy("dataset", "submission_id", "raw_code")
                 .agg(F.count(F.lit(1)).alias("rows")))
        return self.translate_codes(pairs)

    def translate_codes(self, pairs: DataFrame) -> DataFrame:
        return remap_codes(pairs, self.submissions, current_targets(self.tables.unit_code_edits))

    def translate(self, rows: DataFrame, dataset: str) -> DataFrame:
        """Replace ``cons_unit`` of canonical extract rows by its translation."""
        moved = (self.remap_pairs.where((F.col("dataset") == dataset) & F.col("remapped"))
                 .select(F.col("submission_id").alias("_sid"), F.col("raw_code").alias("_raw"),
                         F.col("cons_unit").alias("_to")))
        return (rows.join(moved, (F.col("submission_id") == F.col("_sid")) & (F.col("cons_unit") == F.col("_raw")),
                          "left")
                .withColumn("cons_unit", F.coalesce(F.col("_to"), F.col("cons_unit")))
                .drop("_sid", "_raw", "_to"))

    @cached_property
    def remapped_rows(self) -> DataFrame:
        """Every extract row with raw and translated code (one row per row)."""
        pairs = self.remap_pairs.select("dataset", "submission_id", "raw_code", "cons_unit", "remapped")
        return self.extract_codes.join(pairs, ["dataset", "submission_id", "raw_code"], "left")

    # ---- presence and coverage ----------------------------------------------
    def share_presence(self) -> None:
        """Write the translated codes and the presence table once, for every
        rule, matrix and score that is planned after this call."""
        if not self._shared:
            checkpoint_root(self.tables.spark)
            self.remap_pairs = self.remap_pairs.checkpoint(eager=True)
            self.presence = self.presence.checkpoint(eager=True)
            self._shared = True

    @cached_property
    def presence(self) -> DataFrame:
        keys = self.remap_pairs.select("dataset", "submission_id", "cons_unit")
        return cov.presence_table(self.master, keys)

    @cached_property
    def master_presence(self) -> DataFrame:
        return cov.master_with_presence(self.master, self.presence)

    @cached_property
    def coverage_matrix(self) -> DataFrame:
        return cov.coverage_matrix(self.master_presence)

    @cached_property
    def coverage_counts(self) -> DataFrame:
        return cov.coverage_counts(self.presence)

    @cached_property
    def extract_coverage(self) -> DataFrame:
        return cov.extract_coverage(self.coverage_counts, self.submissions)

    # ---- rules --------------------------------------------------------------
    def rule(self, rule_id: str) -> DataFrame:
        if rule_id == "CU_001":
            return rules.duplicate_master(self.master_presence)
        if rule_id == "DS_001":
            return rules.unknown_units(self.presence)
        if rule_id == "COV_001":
            return rules.no_signal(self.presence)
        if rule_id == "EMP_001":
            flagged = self.headcount.where(F.col("fte_total") <= 0)
            return rules.zero_fte(self.translate(flagged, EMPLOYEES))
        if rule_id == "LEASE_001":
            flagged = self.leases.where(strip_text("facility_type") == "")
            return rules.lease_type_missing(self.translate(flagged, LEASES))
        if rule_id == "SITE_001":
            flagged = self.sites.where(strip_text("site_name") == "")
            return rules.site_name_missing(self.translate(flagged, SITES))
        raise KeyError(rule_id)

    @cached_property
    def issue_union(self) -> DataFrame:
        """Findings of the six rules in the shared issue layout, unnumbered.

        All but one of the rules need translated codes or the presence table, so
        these are written first: each row table is then read twice, not per rule."""
        self.share_presence()
        outs = [self.rule(r) for r in ("CU_001", "DS_001", "COV_001", "EMP_001", "LEASE_001", "SITE_001")]
        return rules.issue_union(outs)

    def share_issues(self) -> None:
        """Write the findings of all rules once, for the issue table, the summary and
        the scores that are planned after this call."""
        self.issue_union = self.issue_union.checkpoint(eager=True)

    @cached_property
    def all_issues(self) -> DataFrame:
        return rules.all_issues(self.issue_union)

    @cached_property
    def issue_summary(self) -> DataFrame:
        return cov.issue_summary(self.issue_union)

    @cached_property
    def issue_counts(self) -> DataFrame:
        return cov.issue_counts(self.issue_union)

    @cached_property
    def scores(self) -> DataFrame:
        """Per submission: issue_points, coverage_points, risk_score,
        master_units and issues_count (every submission gets a row)."""
        self.share_presence()
        return cov.risk_score(self.coverage_counts, self.issue_counts, self.submissions)


class CheckAtUpload(ReconciliationCheck):
    """The same check with each user's crosswalk as it stood when they uploaded."""

    def translate_codes(self, pairs: DataFrame) -> DataFrame:
        return remap_codes_at_upload(pairs, self.submissions, target_history(self.tables.unit_code_edits))
