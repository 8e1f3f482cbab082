"""Run-to-run comparison: baselines, predecessors and coverage diffs.

Positions within a user's runs come from :func:`number_within`, and the
"previous run" is an equi-join on (user, position - 1) instead of a
``lag`` over a window partitioned by user, so a user with a huge number of
runs does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.ordering import number_within

DIFF_FIELDS = ["in_leases", "in_employees", "in_sites", "datasets_present"]


def baseline_pairs(runs: DataFrame) -> DataFrame:
    """(user_id, submission_id, baseline_submission_id): the newest run
    compares with the second newest, every other run with the newest.
    Users with a single run give no rows."""
    r = runs.select("user_id", "submission_id")
    newest = r.groupBy("user_id").agg(F.max("submission_id").alias("_newest"))
    second = (r.join(newest, "user_id").where(F.col("submission_id") < F.col("_newest"))
              .groupBy("user_id").agg(F.max("submission_id").alias("_second")))
    tops = newest.join(second, "user_id")
    return (r.join(tops, "user_id")
            .select("user_id", "submission_id",
                    F.when(F.col("submission_id") == F.col("_newest"), F.col("_second"))
                    .otherwise(F.col("_newest")).alias("baseline_submission_id")))


def sequence_runs(runs: DataFrame) -> DataFrame:
    """Runs with ``run_seq`` 1, 2, ... in ascending submission_id per user."""
    return number_within(runs, ["user_id"], ["submission_id"], "run_seq")


def previous_pairs(sequenced: DataFrame) -> DataFrame:
    """(user_id, submission_id, previous_submission_id) for every run but a
    user's first; ``sequenced`` comes from :func:`sequence_runs`."""
    cur = sequenced.select("user_id", "submission_id", "run_seq")
    prev = sequenced.select("user_id", F.col("submission_id").alias("previous_submission_id"),
                            (F.col("run_seq") + 1).alias("run_seq"))
    return cur.join(prev, ["user_id", "run_seq"]).select("user_id", "submission_id", "previous_submission_id")


def diff_matrices(pairs: DataFrame, matrix: DataFrame, other_col: str) -> DataFrame:
    """Per-unit changes of coverage flags between two runs' matrices.

    ``pairs``: (submission_id, ``other_col``) where ``other_col`` names the
    run compared with.  Matrix rows of both runs are fully outer-joined on
    cons_unit (repeated keys pair m x n), a missing side counts 0, and one
    row per pair and changed field is returned.  A pair where either matrix
    is empty gives no rows.  Repeated rows are counted before the join and
    written out again only for fields that changed.
    """
    if "cons_unit" not in matrix.columns:
        raise ValueError(f"a coverage matrix needs a cons_unit column; has {matrix.columns}")
    m = matrix.select("submission_id", "cons_unit",
                      *[F.col(f).cast("int").alias(f) for f in DIFF_FIELDS])
    m = m.groupBy(*m.columns).agg(F.count(F.lit(1)).cast("int").alias("n"))
    with_rows = m.select("submission_id").distinct()
    p = (pairs.select("submission_id", other_col)
         .join(with_rows, "submission_id", "left_semi")
         .join(with_rows.withColumnRenamed("submission_id", other_col), other_col, "left_semi"))
    curr = p.join(m, "submission_id").select(
        "submission_id", other_col, "cons_unit", *[F.col(f).alias(f"c_{f}") for f in [*DIFF_FIELDS, "n"]])
    prev = (p.join(m.withColumnRenamed("submission_id", other_col), other_col)
            .select("submission_id", other_col, "cons_unit",
                    *[F.col(f).alias(f"p_{f}") for f in [*DIFF_FIELDS, "n"]]))
    joined = curr.join(prev, ["submission_id", other_col, "cons_unit"], "full_outer")
    changes = F.array(*[F.struct(F.lit(f).alias("field"),
                                 F.coalesce(F.col(f"p_{f}"), F.lit(0)).alias("prev"),
                                 F.coalesce(F.col(f"c_{f}"), F.lit(0)).alias("curr"))
                        for f in DIFF_FIELDS])
    def repeated(n: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.coalesce(F.col(n), F.lit(1))))

    return (joined.select("submission_id", other_col, "cons_unit", "c_n", "p_n", F.inline(changes))
            .where(F.col("prev") != F.col("curr"))
            .withColumn("_c", repeated("c_n")).withColumn("_p", repeated("p_n"))
            .select("submission_id", other_col, "cons_unit", "field",
                    F.col("prev").cast("int").alias("prev"), F.col("curr").cast("int").alias("curr")))


def units_added_removed(pairs: DataFrame, master_keys: DataFrame, other_col: str) -> DataFrame:
    """Distinct master codes present in exactly one of the two runs."""
    keys = master_keys.select("submission_id", "cons_unit").distinct()
    cur = pairs.join(keys, "submission_id").select("submission_id", other_col, "cons_unit",
                                                   F.lit(True).alias("_in_cur"))
    prev = (pairs.join(keys.withColumnRenamed("submission_id", other_col), other_col)
            .select("submission_id", other_col, "cons_unit", F.lit(True).alias("_in_prev")))
    j = cur.join(prev, ["submission_id", other_col, "cons_unit"], "full_outer")
    return (j.where(F.col("_in_cur").isNull() | F.col("_in_prev").isNull())
            .select("submission_id", other_col, "cons_unit",
                    F.when(F.col("_in_cur").isNotNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change")))
