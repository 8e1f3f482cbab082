"""Run history reports: listings, trends, streaks and crosswalk audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.ordering import number_within


def run_history(runs: DataFrame) -> DataFrame:
    """Every user's runs, ``run_rank`` 1 for the newest."""
    ranked = number_within(runs, ["user_id"], [F.col("submission_id").desc()], "run_rank")
    return ranked.select("user_id", F.col("run_rank").cast("int").alias("run_rank"), "submission_id",
                         "uploaded_at", "reporting_date", "filename", "master_units", "issues_count", "risk_score")


def latest_run(runs: DataFrame) -> DataFrame:
    """Each user's highest run id."""
    return runs.groupBy("user_id").agg(F.max("submission_id").alias("submission_id"))


def coverage_trend(sequenced: DataFrame, coverage: DataFrame) -> DataFrame:
    """Coverage ratios and risk score per run with the change since the
    user's previous run.  ``sequenced``: runs with ``run_seq``."""
    ratio = F.col("matched") / F.greatest(F.col("master_total"), F.lit(1)).cast("double")
    ratios = coverage.groupBy("submission_id").agg(
        *[F.max(F.when(F.col("dataset") == ds, ratio)).alias(f"{short}_ratio")
          for ds, short in (("leases", "leases"), ("employees", "employees"), ("production_sites", "sites"))])
    prev = sequenced.select("user_id", (F.col("run_seq") + 1).alias("run_seq"),
                            F.col("risk_score").alias("_prev_score"))
    j = (sequenced.join(ratios, "submission_id", "left")
         .join(prev, ["user_id", "run_seq"], "left"))
    return j.select("user_id", F.col("run_seq").cast("int").alias("run_seq"), "submission_id",
                    "leases_ratio", "employees_ratio", "sites_ratio", "risk_score",
                    (F.col("risk_score") - F.col("_prev_score")).alias("score_delta"))


def persistent_issues(sequenced: DataFrame, issues: DataFrame) -> DataFrame:
    """Per run and distinct issue reference: how many consecutive runs of the
    user (ending with this one) contain it, and where the streak started.

    Gaps and islands: within a (user, reference), ``run_seq`` minus the
    reference's own occurrence number is constant along a streak.
    """
    ref = ["rule_id", "dataset", "record_id"]
    refs = (issues.select("submission_id", *ref).distinct()
            .join(sequenced.select("submission_id", "user_id", "run_seq"), "submission_id"))
    numbered = number_within(refs, ["user_id", *ref], ["run_seq"], "_occ")
    numbered = numbered.withColumn("_island", F.col("run_seq") - F.col("_occ"))
    starts = numbered.groupBy("user_id", *ref, "_island").agg(
        F.min("run_seq").alias("_start"), F.min("submission_id").alias("first_submission_id"))
    return (numbered.join(starts, ["user_id", *ref, "_island"])
            .select("submission_id", *ref, (F.col("run_seq") - F.col("_start") + 1).cast("int").alias("streak"),
                    "first_submission_id"))


def unit_presence_history(runs: DataFrame, master_keys: DataFrame, latest: DataFrame) -> DataFrame:
    """Per (user, master code): first and last run listing it, how many runs
    list it, the user's run count and whether the latest run lists it."""
    keys = (master_keys.select("submission_id", "cons_unit").distinct()
            .join(runs.select("submission_id", "user_id"), "submission_id"))
    totals = runs.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("runs_total"))
    per = keys.groupBy("user_id", "cons_unit").agg(
        F.min("submission_id").alias("first_submission_id"),
        F.max("submission_id").alias("last_submission_id"),
        F.count(F.lit(1)).cast("int").alias("runs_present"))
    latest_keys = (keys.join(latest.select("user_id", F.col("submission_id").alias("_latest")), "user_id")
                   .where(F.col("submission_id") == F.col("_latest"))
                   .select("user_id", "cons_unit", F.lit(True).alias("_in_latest")))
    return (per.join(totals, "user_id").join(latest_keys, ["user_id", "cons_unit"], "left")
            .select("user_id", "cons_unit", "first_submission_id", "last_submission_id", "runs_present",
                    "runs_total", F.coalesce("_in_latest", F.lit(False)).alias("in_latest")))


def stale_crosswalk_entries(crosswalk: DataFrame, code_rows: DataFrame, submissions: DataFrame,
                            latest: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Audit current crosswalk entries: extract rows still using the old code
    (before translation) and whether the target is in the latest master.

    ``code_rows``: (submission_id, raw_code, rows) of extract codes.
    """
    owners = submissions.select("submission_id", "user_id")
    used = (code_rows.join(owners, "submission_id")
            .groupBy("user_id", "raw_code").agg(F.sum("rows").alias("_used"))
            .withColumnRenamed("raw_code", "from_cons_unit"))
    latest_keys = (master_keys.select("submission_id", "cons_unit").distinct()
                   .join(latest, "submission_id")
                   .select("user_id", F.col("cons_unit").alias("to_cons_unit"), F.lit(True).alias("_hit")))
    has_run = latest.select("user_id", F.lit(True).alias("_has_run"))
    j = (crosswalk.join(used, ["user_id", "from_cons_unit"], "left")
         .join(latest_keys, ["user_id", "to_cons_unit"], "left")
         .join(has_run, "user_id", "left"))
    target = F.when(F.col("_has_run").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_hit"), F.lit(False)))
    return j.select("user_id", "from_cons_unit", "to_cons_unit",
                    F.coalesce(F.col("_used"), F.lit(0)).cast("bigint").alias("used_rows"),
                    target.alias("target_in_latest_master"))
