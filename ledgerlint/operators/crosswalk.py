"""Unit-code crosswalks: fold edits into the current mapping and translate codes.

A crosswalk belongs to a user and maps old (legacy or mistyped) unit codes
to master codes.  Edits arrive as a change log ordered by ``seq``; the
latest accepted edit per (user, old code) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.text import strip_keep_null, strip_text
from ledgerlint.model import EMPLOYEES

CROSSWALK_COLUMNS = ["user_id", "from_cons_unit", "to_cons_unit", "note", "seq", "created_at"]


def _trimmed_edits(edits: DataFrame) -> DataFrame:
    return edits.select(
        "seq", "user_id",
        strip_text("from_cons_unit").alias("from_cons_unit"),
        strip_text("to_cons_unit").alias("to_cons_unit"),
        strip_keep_null("note").alias("note"),
        "created_at",
    )


def rejected_crosswalk_edits(edits: DataFrame) -> DataFrame:
    """Edits with a blank old or new code (once per seq), kept for review."""
    t = _trimmed_edits(edits)
    return (t.where((F.col("from_cons_unit") == "") | (F.col("to_cons_unit") == ""))
            .withColumn("reason", F.lit("blank_code"))
            .dropDuplicates(["seq"]))


def upsert_crosswalk(edits: DataFrame) -> DataFrame:
    """Current crosswalk: per (user, trimmed old code) the accepted edit with
    the highest seq.  Repeated deliveries of a seq are identical, so the
    fold is a single ``max_by`` aggregate (partially aggregated map-side)."""
    t = _trimmed_edits(edits).where((F.col("from_cons_unit") != "") & (F.col("to_cons_unit") != ""))
    latest = F.max_by(F.struct("to_cons_unit", "note", "seq", "created_at"), "seq")
    return (t.groupBy("user_id", "from_cons_unit").agg(latest.alias("w"))
            .select("user_id", "from_cons_unit", "w.to_cons_unit", "w.note", "w.seq", "w.created_at"))


def current_targets(edits: DataFrame) -> DataFrame:
    """(user_id, from_cons_unit, to_cons_unit) of the current crosswalk only;
    reads just the code columns, which is all that code translation needs."""
    t = edits.select("seq", "user_id", strip_text("from_cons_unit").alias("from_cons_unit"),
                     strip_text("to_cons_unit").alias("to_cons_unit"))
    t = t.where((F.col("from_cons_unit") != "") & (F.col("to_cons_unit") != ""))
    return t.groupBy("user_id", "from_cons_unit").agg(F.max_by("to_cons_unit", "seq").alias("to_cons_unit"))


def target_history(edits: DataFrame) -> DataFrame:
    """What each old code stood for over time: (user_id, from_cons_unit,
    to_cons_unit, valid_from, valid_to), with ``valid_to`` excluded and null
    while the entry is in force.  At any moment the highest seq created so far
    wins, so an edit created late with a low seq opens no new period."""
    t = _trimmed_edits(edits).where((F.col("from_cons_unit") != "") & (F.col("to_cons_unit") != "")
                                    & F.col("created_at").isNotNull())
    moments = t.groupBy("user_id", "from_cons_unit", "created_at").agg(
        F.max(F.struct("seq", "to_cons_unit")).alias("latest"))
    code = Window.partitionBy("user_id", "from_cons_unit").orderBy("created_at")
    earlier = F.max("latest.seq").over(code.rowsBetween(Window.unboundedPreceding, -1))
    changes = (moments.withColumn("_earlier", earlier)
               .where(F.col("_earlier").isNull() | (F.col("latest.seq") > F.col("_earlier"))))
    return changes.select("user_id", "from_cons_unit", "latest.to_cons_unit", F.col("created_at").alias("valid_from"),
                          F.lead("created_at").over(code).alias("valid_to"))


def remap_codes_at_upload(pairs: DataFrame, submissions: DataFrame, history: DataFrame,
                          code_col: str = "raw_code") -> DataFrame:
    """Like ``remap_codes``, with the entries in force when a submission was
    uploaded.  Periods of a code do not overlap, so rows never multiply."""
    owners = submissions.select("submission_id", "user_id", "uploaded_at")
    past = history.select(F.col("user_id").alias("_user"), F.col("from_cons_unit").alias("_from"),
                          F.col("to_cons_unit").alias("_to"), "valid_from", "valid_to")
    in_force = ((F.col("uploaded_at") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("uploaded_at") < F.col("valid_to"))))
    return (pairs.join(owners, "submission_id", "left")
            .join(past, (F.col("user_id") == F.col("_user")) & (F.col(code_col) == F.col("_from")) & in_force, "left")
            .withColumn("remapped", F.col("_to").isNotNull())
            .withColumn("cons_unit", F.coalesce(F.col("_to"), F.col(code_col)))
            .drop("_user", "_from", "_to", "valid_from", "valid_to", "user_id", "uploaded_at"))


def remap_codes(pairs: DataFrame, submissions: DataFrame, crosswalk: DataFrame,
                code_col: str = "raw_code") -> DataFrame:
    """Translate ``code_col`` of (submission_id, code) rows through the
    crosswalk of each submission's user: one hop, exact match, never
    multiplying rows (the crosswalk is unique per user and old code).

    Adds ``cons_unit`` (translated code) and ``remapped`` (an entry matched).
    """
    owners = submissions.select("submission_id", "user_id")
    cw = crosswalk.select(F.col("user_id").alias("_user"), F.col("from_cons_unit").alias("_from"),
                          F.col("to_cons_unit").alias("_to"))
    return (pairs.join(owners, "submission_id", "left")
            .join(cw, (F.col("user_id") == F.col("_user")) & (F.col(code_col) == F.col("_from")), "left")
            .drop("_user")
            .withColumn("remapped", F.col("_to").isNotNull())
            .withColumn("cons_unit", F.coalesce(F.col("_to"), F.col(code_col)))
            .drop("_from", "_to", "user_id"))


def propose_entries(unknown: DataFrame, staff: DataFrame, master: DataFrame, submissions: DataFrame) -> DataFrame:
    """Entries that would turn unknown codes into the units their employee rows name.

    ``unknown``: (dataset, submission_id, raw_code, rows) of codes that their
    submission's master lacks.  A name counts only if one master code of the
    submission has it.  Codes that are a valid master code in any of the user's
    submissions are left out, as an entry would break rows that are right.
    """
    owners = submissions.select("submission_id", "user_id")
    keys = master.select("submission_id", F.col("cons_unit").alias("to_cons_unit")).distinct()

    def folded(name: str) -> Column:
        return F.lower(strip_text(name))

    names = (master.select("submission_id", "cons_unit",
                           F.explode(F.array(folded("company_name"), folded("cons_unit_name"))).alias("name"))
             .where("name != ''").groupBy("submission_id", "name")
             .agg(F.min("cons_unit").alias("to_cons_unit"), F.max("cons_unit").alias("_last"))
             .where("to_cons_unit = _last and to_cons_unit != ''").drop("_last"))
    code = ["submission_id", "raw_code"]
    pointing = (staff.groupBy("submission_id", F.col("cons_unit").alias("raw_code"), folded("cons_unit_name").alias("name"))
                .agg(F.count(F.lit(1)).alias("matching_rows")).where("raw_code != ''")
                .join(unknown.where(F.col("dataset") == EMPLOYEES), code, "left_semi")
                .join(names, ["submission_id", "name"]).join(owners, "submission_id"))
    valid = keys.join(owners, "submission_id").select("user_id", F.col("to_cons_unit").alias("raw_code")).distinct()
    entry = ["user_id", "raw_code", "to_cons_unit"]
    proposals = (pointing.groupBy(*entry).agg(F.sum("matching_rows").alias("matching_rows"))
                 .join(valid, ["user_id", "raw_code"], "left_anti"))
    affected = unknown.groupBy(*code).agg(F.sum("rows").alias("rows")).join(owners, "submission_id")
    fixed = (proposals.join(affected, ["user_id", "raw_code"]).join(keys, ["submission_id", "to_cons_unit"], "left_semi")
             .groupBy(*entry, "matching_rows").agg(F.sum("rows").alias("fixed_rows")))
    return fixed.select("user_id", F.col("raw_code").alias("from_cons_unit"), "to_cons_unit", "matching_rows", "fixed_rows")
