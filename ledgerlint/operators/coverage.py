"""Presence table, coverage, coverage matrix, issue summary and risk score.

The presence table has one row per (submission, unit code) seen in the
master or in any extract, with the number of master rows, the country of
the first master row and one flag per extract.  It is built by a single
aggregation over the union of master rows and the distinct translated
extract codes; partial aggregation collapses hot codes (a group parent on a
tenth of all rows, blank codes) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.model import (COVERAGE_POINTS_PER_EXTRACT, EMPLOYEES, EXTRACTS, LEASES, RISK_CAP,
                                  SEVERITY_POINTS, SITES)

FLAG_OF = {LEASES: "in_leases", EMPLOYEES: "in_employees", SITES: "in_sites"}


def presence_table(master: DataFrame, extract_keys: DataFrame) -> DataFrame:
    """One row per (submission_id, cons_unit) with ``master_rows``,
    ``master_country`` and ``in_leases``/``in_employees``/``in_sites``.

    ``master``: canonical master rows.  ``extract_keys``: rows of
    (dataset, submission_id, cons_unit) of translated extract codes; repeats
    are fine.
    """
    m = master.select(
        "submission_id", "cons_unit",
        F.lit(1).alias("_m"),
        F.struct("row_no", "country").alias("_first"),
        *[F.lit(False).alias(f) for f in FLAG_OF.values()],
    )
    e = extract_keys.select(
        "submission_id", "cons_unit",
        F.lit(0).alias("_m"),
        F.lit(None).cast("struct<row_no:bigint,country:string>").alias("_first"),
        *[(F.col("dataset") == ds).alias(f) for ds, f in FLAG_OF.items()],
    )
    return (m.unionByName(e)
            .groupBy("submission_id", "cons_unit")
            .agg(F.sum("_m").cast("bigint").alias("master_rows"),
                 F.min("_first").alias("_first"),
                 *[F.bool_or(f).alias(f) for f in FLAG_OF.values()])
            .select("submission_id", "cons_unit", "master_rows",
                    F.col("_first.country").alias("master_country"), *FLAG_OF.values()))


def master_with_presence(master: DataFrame, presence: DataFrame) -> DataFrame:
    """Master rows with their code's presence flags and master row count."""
    p = presence.where(F.col("master_rows") > 0).select(
        "submission_id", "cons_unit", "master_rows", *FLAG_OF.values())
    return master.join(p, ["submission_id", "cons_unit"], "left")


def coverage_matrix(master_presence: DataFrame) -> DataFrame:
    """One row per master row: in which extracts its code appears."""
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAG_OF.values()]
    out = master_presence.select("submission_id", "row_no", "cons_unit", *flags, "country", "company_name")
    present = sum(F.col(f).cast("int") for f in FLAG_OF.values())
    return out.withColumn("datasets_present", present.cast("int"))


def coverage_counts(presence: DataFrame) -> DataFrame:
    """Per submission: distinct master codes, and per extract the distinct
    codes that are (``matched_*``) or are not (``unknown_*``) master codes."""
    is_master = F.col("master_rows") > 0
    aggs = [F.count_if(is_master).alias("master_total")]
    for ds, f in FLAG_OF.items():
        aggs.append(F.count_if(is_master & F.col(f)).alias(f"matched_{ds}"))
        aggs.append(F.count_if(~is_master & F.col(f)).alias(f"unknown_{ds}"))
    return presence.groupBy("submission_id").agg(*aggs)


def extract_coverage(counts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Three rows per submission (leases, employees, production_sites) with
    master_total, matched and unknown; submissions without rows count 0."""
    base = submissions.select("submission_id").join(counts, "submission_id", "left")
    rows = F.array(*[F.struct(F.lit(ds).alias("dataset"),
                              F.coalesce(F.col(f"matched_{ds}"), F.lit(0)).cast("bigint").alias("matched"),
                              F.coalesce(F.col(f"unknown_{ds}"), F.lit(0)).cast("bigint").alias("unknown"))
                     for ds in EXTRACTS])
    return (base.select("submission_id", F.coalesce("master_total", F.lit(0)).cast("bigint").alias("master_total"),
                        F.inline(rows))
            .select("submission_id", "dataset", "master_total", "matched", "unknown"))


def issue_summary(issues: DataFrame) -> DataFrame:
    """Issue counts per (submission, severity, dataset)."""
    return (issues.groupBy("submission_id", "severity", "dataset")
            .agg(F.count(F.lit(1)).alias("count")))


def issue_counts(issues: DataFrame) -> DataFrame:
    """Per submission: issue count, count per rule and severity points."""
    sev = F.upper(F.col("severity"))
    points = F.lit(0.0)
    for s, p in SEVERITY_POINTS.items():
        points = F.when(sev == s, F.lit(p)).otherwise(points)
    rules = ["CU_001", "DS_001", "COV_001", "EMP_001", "LEASE_001", "SITE_001"]
    return issues.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("issues_count"),
        F.sum(points).alias("issue_points"),
        *[F.count_if(F.col("rule_id") == r).alias(r.lower()) for r in rules])


def risk_score(counts: DataFrame, per_issue: DataFrame, submissions: DataFrame) -> DataFrame:
    """Risk score 0..100 per submission (higher is worse).

    issue_points = 10 per HIGH + 5 per MEDIUM + 1 per LOW issue;
    coverage_points = sum over extracts of 10 * (1 - matched / max(master_total, 1));
    risk_score = min(100, issue_points + coverage_points).
    """
    base = (submissions.select("submission_id")
            .join(counts, "submission_id", "left")
            .join(per_issue.select("submission_id", "issue_points", "issues_count"), "submission_id", "left"))
    denom = F.greatest(F.coalesce(F.col("master_total"), F.lit(0)), F.lit(1)).cast("double")
    cov = F.lit(0.0)
    for ds in EXTRACTS:
        matched = F.coalesce(F.col(f"matched_{ds}"), F.lit(0)).cast("double")
        cov = cov + F.lit(COVERAGE_POINTS_PER_EXTRACT) * (F.lit(1.0) - matched / denom)
    issue_points = F.coalesce(F.col("issue_points"), F.lit(0.0))
    return base.select(
        "submission_id",
        issue_points.alias("issue_points"),
        cov.alias("coverage_points"),
        F.least(F.lit(RISK_CAP), issue_points + cov).alias("risk_score"),
        F.coalesce(F.col("master_total"), F.lit(0)).cast("bigint").alias("master_units"),
        F.coalesce(F.col("issues_count"), F.lit(0)).cast("bigint").alias("issues_count"),
    )
