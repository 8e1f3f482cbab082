"""Facility-type suggestion for leases that lack one.

A back-off majority model built from aggregates: the most frequent label of
the lease's unit within its submission, else of the unit across the user's
submissions, else the most frequent label overall.  Training is three
``groupBy`` counts (partially aggregated, so a hot unit code costs one row
per task); prediction is two equi-joins.  Confidence is the winning label's
share of its group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.text import strip_text


def facility_label(col: str = "facility_type") -> F.Column:
    """Training label: trimmed, lower-cased facility type ('' = unlabelled)."""
    return F.lower(strip_text(col))


def _majority(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    counts = df.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy(*keys)
            .agg(F.max(F.struct("_n", "label")).alias("_best"), F.sum("_n").alias("_total"))
            .select(*keys, F.col("_best.label").alias(f"{prefix}_label"),
                    (F.col("_best._n") / F.col("_total")).alias(f"{prefix}_conf")))


@dataclass
class FacilityModel:
    by_submission_unit: DataFrame
    by_user_unit: DataFrame
    fallback_label: str | None
    fallback_conf: float


def train_facility_model(labelled: DataFrame) -> FacilityModel:
    """``labelled``: rows of (submission_id, user_id, cons_unit, label), label non-blank."""
    overall = (labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.max(F.struct("_n", "label")).alias("b"), F.sum("_n").alias("t"))
               .select("b.label", (F.col("b._n") / F.col("t")).alias("conf")).first())
    label, conf = (overall["label"], float(overall["conf"])) if overall and overall["label"] else (None, 0.0)
    return FacilityModel(_majority(labelled, ["submission_id", "cons_unit"], "su"),
                         _majority(labelled, ["user_id", "cons_unit"], "uu"), label, conf)


def predict_facility(model: FacilityModel, rows: DataFrame) -> DataFrame:
    """``rows``: (submission_id, row_no, user_id, cons_unit); adds
    ``predicted_type`` and ``confidence``."""
    j = (rows.join(model.by_submission_unit, ["submission_id", "cons_unit"], "left")
         .join(model.by_user_unit, ["user_id", "cons_unit"], "left"))
    return j.select(
        "submission_id", "row_no",
        F.coalesce("su_label", "uu_label", F.lit(model.fallback_label)).alias("predicted_type"),
        F.coalesce("su_conf", "uu_conf", F.lit(model.fallback_conf)).cast("double").alias("confidence"))
