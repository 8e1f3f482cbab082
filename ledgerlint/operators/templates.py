"""Saved column-mapping templates: fold saves, decode mappings.

A template maps dataset -> {canonical field -> sheet header}.  Saves arrive
as a change log; the latest accepted save of a (user, name) replaces the
whole mapping.  JSON is decoded with Spark's VARIANT functions, so a value
that is not a JSON object, or a header that is not a string, is recognised
exactly without Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.text import strip_text


def _is_object(text_col) -> F.Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text_col)).startswith("OBJECT"), F.lit(False))


def _checked_saves(edits: DataFrame) -> DataFrame:
    return edits.select(
        "seq", "user_id", strip_text("template_name").alias("template_name"), "mapping_json", "created_at",
        _is_object(F.col("mapping_json")).alias("_valid"))


def rejected_template_saves(edits: DataFrame) -> DataFrame:
    """Saves with a blank name or a mapping that is not a JSON object."""
    t = _checked_saves(edits)
    return (t.where((F.col("template_name") == "") | ~F.col("_valid"))
            .withColumn("reason", F.when(F.col("template_name") == "", F.lit("blank_name"))
                        .otherwise(F.lit("invalid_mapping")))
            .drop("_valid")
            .dropDuplicates(["seq"]))


def upsert_templates(edits: DataFrame) -> DataFrame:
    """Current templates: per (user, trimmed name) the accepted save with the
    highest seq, its mapping replacing earlier ones entirely."""
    t = _checked_saves(edits).where((F.col("template_name") != "") & F.col("_valid"))
    latest = F.max_by(F.struct("mapping_json", "seq", "created_at"), "seq")
    return (t.groupBy("user_id", "template_name").agg(latest.alias("w"))
            .select("user_id", "template_name", "w.mapping_json", "w.seq", "w.created_at"))


def template_fields(templates: DataFrame) -> DataFrame:
    """Decode templates into (dataset, field, header) rows.

    Only entries whose dataset value is an object and whose field value is a
    string give rows; the header is kept exactly, '' and '(none)' included.
    """
    keep = [c for c in templates.columns if c != "mapping_json"]
    ds = templates.select(*keep, F.explode(F.variant_get(F.try_parse_json("mapping_json"), "$",
                                                          "map<string,variant>")).alias("dataset", "_dv"))
    ds = ds.where(F.schema_of_variant("_dv").startswith("OBJECT"))
    fields = ds.select(*keep, "dataset",
                       F.explode(F.variant_get("_dv", "$", "map<string,variant>")).alias("field", "_hv"))
    return (fields.where(F.schema_of_variant("_hv") == "STRING")
            .select(*keep, "dataset", "field", F.variant_get("_hv", "$", "string").alias("header")))


def latest_template_per_user(templates: DataFrame) -> DataFrame:
    """Each user's most recently saved current template (highest seq)."""
    latest = F.max_by(F.struct("template_name", "mapping_json", "seq"), "seq")
    return (templates.groupBy("user_id").agg(latest.alias("w"))
            .select("user_id", "w.template_name", "w.mapping_json", "w.seq"))
