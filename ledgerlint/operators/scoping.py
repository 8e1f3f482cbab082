"""Reports that decide what a reporting scope needs: lease terms, countries,
open issues over several runs, and everything known about a unit.

A reference (rule, dataset, record) names the same finding in every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.text import strip_text

FINDING = ["rule_id", "dataset", "record_id"]
UNRESOLVED = ("OPEN", "IN_REVIEW")
_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
_ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def calendar_day(column: str) -> Column:
    """The day that a cell names as YYYY-MM-DD (a time may follow) or DD/MM/YYYY, else null."""
    # Most cells are a bare YYYY-MM-DD; these are read without trimming and patterns.
    day = F.col(column).try_cast("date")
    bare = (day.cast("string") == F.col(column)) & day.between(F.lit("0001-01-01").cast("date"),
                                                               F.lit("9999-12-31").cast("date"))
    text = F.regexp_replace(strip_text(column), _DAY_FIRST, "$3-$2-$1")
    return F.when(bare, day).when(text.rlike(_ISO_DAY), F.substring(text, 1, 10).try_cast("date"))


def lease_term_profile(leases: DataFrame) -> DataFrame:
    """Leases per submission and facility type, and how many have unusable terms:
    a date that does not parse, else a missing one, else an end before the start."""
    start, end = calendar_day("start_date"), calendar_day("end_date")
    no_start, no_end = strip_text("start_date") == "", strip_text("end_date") == ""
    fault = (F.when((~no_start & start.isNull()) | (~no_end & end.isNull()), "unparsable")
             .when(no_start | no_end, "undated").when(end < start, "reversed"))
    return (leases.select("submission_id", F.lower(strip_text("facility_type")).alias("facility_type"),
                          fault.alias("fault"))
            .groupBy("submission_id", "facility_type")
            .agg(F.count(F.lit(1)).alias("leases"),
                 *(F.count_if(F.col("fault") == name).alias(name) for name in ("unparsable", "undated", "reversed"))))


def country_conflicts(master: DataFrame) -> DataFrame:
    """Master codes that one submission lists under several countries, by country."""
    code = ["submission_id", "cons_unit"]
    rows = master.groupBy(*code, "country").agg(F.count(F.lit(1)).alias("master_rows"),
                                                F.min("row_no").alias("first_row_no"))
    several = rows.groupBy(*code).agg(F.count(F.lit(1)).alias("countries")).where("countries > 1")
    return rows.join(several, code)


def backlog_age(reviewed: DataFrame, submissions: DataFrame, latest: DataFrame) -> DataFrame:
    """Unresolved findings of each user's latest run, and since which run they are open."""
    found = (reviewed.where(F.col("status").isin(*UNRESOLVED)).groupBy("submission_id", *FINDING)
             .agg(F.count(F.lit(1)).alias("open_issues"))
             .join(submissions.select("submission_id", "user_id", "uploaded_at"), "submission_id"))
    run = F.struct("submission_id", "uploaded_at", "open_issues")
    spans = found.groupBy("user_id", *FINDING).agg(F.min_by(run, "submission_id").alias("first"),
                                                   F.max_by(run, "submission_id").alias("last"))
    return (spans.withColumn("submission_id", F.col("last.submission_id"))
            .join(latest, ["user_id", "submission_id"], "left_semi")
            .select("user_id", "submission_id", *FINDING, "last.open_issues",
                    F.col("first.submission_id").alias("first_submission_id"),
                    F.expr("(unix_micros(last.uploaded_at) - unix_micros(first.uploaded_at)) div 86400000000")
                    .alias("age_days")))


def reviews_to_carry(issues: DataFrame, state: DataFrame, runs: DataFrame) -> DataFrame:
    """For findings not reviewed in a run, the review they got in the user's last earlier run.

    Findings known only by a row position, or by an empty name, are not the
    same from run to run and are left out.
    """
    lasting = (F.col("rule_id") != "SITE_001") & ~((F.col("rule_id") == "LEASE_001") & (F.col("record_id") == ""))
    reviews = state.where(F.col("latest").isNotNull()).select("submission_id", *FINDING, "latest")
    found = (issues.where(lasting).groupBy("submission_id", *FINDING).agg(F.count(F.lit(1)).alias("issues"))
             .join(reviews, ["submission_id", *FINDING], "left").join(runs, "submission_id"))
    earlier = Window.partitionBy("user_id", *FINDING).orderBy("submission_id").rowsBetween(
        Window.unboundedPreceding, -1)
    review = F.when(F.col("latest").isNotNull(), F.struct("submission_id", "latest.status", "latest.owner"))
    return (found.withColumn("before", F.last(review, ignorenulls=True).over(earlier))
            .where(F.col("latest").isNull() & F.col("before").isNotNull())
            .select("submission_id", *FINDING, "issues", F.col("before.submission_id").alias("from_submission_id"),
                    "before.status", "before.owner"))


def unit_register(master: DataFrame, extract_rows: DataFrame, staff: DataFrame, unresolved: DataFrame) -> DataFrame:
    """One row per master code with its leases, staff, sites and unresolved issues.

    ``extract_rows``: (dataset, submission_id, cons_unit, rows); ``staff``:
    (submission_id, cons_unit, fte_total); ``unresolved``: issues of that kind.
    All may repeat codes.  The master row with the smallest number names the unit.
    """
    code = ["submission_id", "cons_unit"]
    counts = {"leases": "leases", "employee_rows": "employees", "sites": "production_sites"}
    parts = [extract_rows.select(*code, *(F.when(F.col("dataset") == ds, F.col("rows")).alias(name)
                                          for name, ds in counts.items())),
             staff.select(*code, "fte_total"), unresolved.select(*code, F.lit(1).alias("unresolved_issues"))]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = ["leases", "employee_rows", "fte_total", "sites", "unresolved_issues"]
    facts = facts.groupBy(*code).agg(*(F.sum(c).alias(c) for c in columns))
    units = master.groupBy(*code).agg(F.min_by(F.struct("country", "company_name"), "row_no").alias("unit"))
    return units.join(facts, code, "left").select(
        *code, "unit.country", "unit.company_name",
        *(F.coalesce(c, F.lit(0)).cast("double" if c == "fte_total" else "bigint").alias(c) for c in columns))
