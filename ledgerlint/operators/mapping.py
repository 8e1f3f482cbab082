"""Sheet binding and column mapping over the header catalogue of all submissions.

The header catalogue has one row per header cell: (submission_id,
sheet_pos, sheet_name, col_pos, header).  Binding, alias suggestion,
template merging and required-field validation are joins of that catalogue
with small constant tables (datasets, fields, aliases), so every submission
is mapped in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.model import (CANONICAL_FIELDS, DATASETS, HEADER_ALIASES, MASTER, REQUIRED_FIELDS,
                                  UNMAPPED_CHOICES)
from ledgerlint.functions.text import header_norm, strip_text


def clean_headers(sheet_headers: DataFrame) -> DataFrame:
    """Header catalogue with trimmed header text ('' for null or blank)."""
    return sheet_headers.select("submission_id", "sheet_pos", "col_pos", "sheet_name",
                                strip_text("header").alias("header"))


def bind_sheets(sheet_headers: DataFrame, choices: DataFrame | None = None) -> DataFrame:
    """Which sheet supplies each dataset of each submission.

    A dataset binds to the lowest-positioned sheet named exactly like it;
    without one, the master binds to the first sheet (position 0) and an
    extract stays unbound.  ``choices`` (submission_id, dataset, sheet_name)
    are explicit picks that win over names; a pick naming a sheet the
    submission lacks leaves that dataset unbound.
    """
    sheets = sheet_headers.select("submission_id", "sheet_pos", "sheet_name").distinct()
    if choices is not None:
        picked = (choices.select("submission_id", "dataset", "sheet_name")
                  .join(sheets, ["submission_id", "sheet_name"], "left")
                  .groupBy("submission_id", "dataset").agg(F.min(F.struct("sheet_pos", "sheet_name")).alias("b"))
                  .select("submission_id", "dataset", "b.sheet_pos", "b.sheet_name"))
        named = bind_sheets(sheet_headers).join(picked.select("submission_id", "dataset"),
                                                ["submission_id", "dataset"], "left_anti")
        return named.unionByName(picked.where(F.col("sheet_pos").isNotNull()))
    exact = (sheets.where(F.col("sheet_name").isin(*DATASETS))
             .select("submission_id", F.col("sheet_name").alias("dataset"), F.lit(0).alias("_prio"),
                     "sheet_pos", "sheet_name"))
    first = (sheets.where(F.col("sheet_pos") == 0)
             .select("submission_id", F.lit(MASTER).alias("dataset"), F.lit(1).alias("_prio"),
                     "sheet_pos", "sheet_name"))
    best = F.min(F.struct("_prio", "sheet_pos", "sheet_name"))
    return (exact.unionByName(first).groupBy("submission_id", "dataset").agg(best.alias("b"))
            .select("submission_id", "dataset", "b.sheet_pos", "b.sheet_name"))


def bound_headers(sheet_headers: DataFrame, bound: DataFrame) -> DataFrame:
    """Trimmed headers of bound sheets, tagged with their dataset."""
    return (clean_headers(sheet_headers)
            .join(bound.select("submission_id", "dataset", "sheet_pos"), ["submission_id", "sheet_pos"]))


def field_table(spark: SparkSession) -> DataFrame:
    """Constant table (dataset, field, field_pos, required) of canonical fields."""
    rows = [(ds, f, i, f in REQUIRED_FIELDS[ds]) for ds in DATASETS for i, f in enumerate(CANONICAL_FIELDS[ds])]
    return spark.createDataFrame(rows, "dataset string, field string, field_pos int, required boolean")


def candidate_table(spark: SparkSession) -> DataFrame:
    """Constant table (dataset, field, cand_rank, cand_norm): the normalised
    field name first, then its aliases in priority order."""
    rows = []
    for ds in DATASETS:
        for f in CANONICAL_FIELDS[ds]:
            own = "".join(ch.lower() for ch in f if ch.isalnum())
            for rank, cand in enumerate([own] + HEADER_ALIASES.get(f, [])):
                rows.append((ds, f, rank, cand))
    return spark.createDataFrame(rows, "dataset string, field string, cand_rank int, cand_norm string")


def suggest_column_mapping(headers: DataFrame) -> DataFrame:
    """Suggested header per (submission, dataset, field): the first candidate
    spelling matching some header's normalised form; among equal headers the
    highest col_pos.  ``headers`` comes from :func:`bound_headers`."""
    cands = F.broadcast(candidate_table(headers.sparkSession))
    h = headers.withColumn("_norm", header_norm("header"))
    best = F.min(F.struct("cand_rank", (-F.col("col_pos")).alias("_neg_pos"), "header", "col_pos"))
    return (h.join(cands, (h["dataset"] == cands["dataset"]) & (h["_norm"] == cands["cand_norm"]))
            .drop(cands["dataset"])
            .groupBy("submission_id", "dataset", "field").agg(best.alias("b"))
            .select("submission_id", "dataset", "field", "b.header", "b.col_pos"))


def choose_columns(headers: DataFrame, suggestions: DataFrame, submissions: DataFrame,
                   user_templates: DataFrame) -> DataFrame:
    """Final header per (submission, dataset, field).

    ``user_templates``: decoded (user_id, dataset, field, header) rows of each
    user's template.  A template choice other than '' or '(none)' wins; if it
    names no trimmed header of the bound sheet the field stays unmapped.
    Fields without such a choice take the suggestion.
    """
    spark = headers.sparkSession
    fields = F.broadcast(field_table(spark))
    bound = headers.select("submission_id", "dataset").distinct()
    slots = bound.join(fields, "dataset")
    choice = (user_templates.where(~F.col("header").isin(*UNMAPPED_CHOICES))
              .select("user_id", "dataset", "field", F.col("header").alias("_choice")))
    owners = submissions.select("submission_id", "user_id")
    slots = (slots.join(owners, "submission_id", "left")
             .join(choice, ["user_id", "dataset", "field"], "left"))
    last_pos = (headers.groupBy("submission_id", "dataset", "header")
                .agg(F.max("col_pos").alias("_pos")))
    by_template = (slots.where(F.col("_choice").isNotNull())
                   .join(last_pos, (slots["submission_id"] == last_pos["submission_id"])
                         & (slots["dataset"] == last_pos["dataset"]) & (slots["_choice"] == last_pos["header"]))
                   .select(slots["submission_id"], slots["dataset"], "field", F.col("_choice").alias("header"),
                           F.col("_pos").alias("col_pos"), F.lit("template").alias("source"), "required"))
    by_suggestion = (slots.where(F.col("_choice").isNull())
                     .join(suggestions, ["submission_id", "dataset", "field"])
                     .select("submission_id", "dataset", "field", "header", "col_pos",
                             F.lit("suggested").alias("source"), "required"))
    return by_template.unionByName(by_suggestion)


def fill_by_name(headers: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` with every unmapped field given the first column whose trimmed
    header equals the field's name, case included; its source is 'own_name'."""
    fields = F.broadcast(field_table(headers.sparkSession).select("dataset", "field", "required"))
    named = (headers.withColumnRenamed("header", "field").join(fields, ["dataset", "field"])
             .groupBy("submission_id", "dataset", "field", "required").agg(F.min("col_pos").alias("col_pos"))
             .join(chosen.select("submission_id", "dataset", "field"), ["submission_id", "dataset", "field"], "left_anti"))
    return chosen.unionByName(named.select("submission_id", "dataset", "field", F.col("field").alias("header"), "col_pos",
                                           F.lit("own_name").alias("source"), "required"))


def missing_required_fields(bound: DataFrame, chosen: DataFrame, submissions: DataFrame) -> DataFrame:
    """Required fields no header supplies, per bound dataset; a submission
    without a bound master misses every required master field."""
    spark = bound.sparkSession
    req = F.broadcast(field_table(spark).where("required").select("dataset", "field"))
    need = bound.select("submission_id", "dataset").join(req, "dataset")
    missing = need.join(chosen.select("submission_id", "dataset", "field"),
                        ["submission_id", "dataset", "field"], "left_anti")
    master_fields = F.array(*[F.lit(f) for f in REQUIRED_FIELDS[MASTER]])
    no_master = (submissions.select("submission_id")
                 .join(bound.where(F.col("dataset") == MASTER), "submission_id", "left_anti")
                 .select("submission_id", F.lit(MASTER).alias("dataset"), F.explode(master_fields).alias("field")))
    return missing.unionByName(no_master)


def unmatched_headers(headers: DataFrame, chosen: DataFrame) -> DataFrame:
    """Non-blank headers of bound sheets whose column no field takes."""
    taken = chosen.select("submission_id", "dataset", "col_pos")
    return (headers.where(F.col("header") != "")
            .join(taken, ["submission_id", "dataset", "col_pos"], "left_anti")
            .select("submission_id", "dataset", "col_pos", "header"))
