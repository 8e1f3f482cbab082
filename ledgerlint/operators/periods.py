"""Reports that follow a group from period to period: what was in force at a
period's end, which leases went missing, and how unit details changed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.text import strip_text
from ledgerlint.operators.ordering import number_within
from ledgerlint.operators.scoping import calendar_day
from ledgerlint.session import checkpoint_root

CODE = ["submission_id", "cons_unit"]


def unit_details(master: DataFrame) -> DataFrame:
    """Country and company name of each master code, from its first row."""
    return (master.groupBy(*CODE).agg(F.min_by(F.struct("country", "company_name"), "row_no").alias("unit"))
            .select(*CODE, "unit.country", "unit.company_name"))


def runs_that_count(runs: DataFrame) -> DataFrame:
    """The last run of each user and reporting date; runs without a date are left out."""
    return (runs.where(F.col("reporting_date").isNotNull()).groupBy("user_id", "reporting_date")
            .agg(F.max("submission_id").alias("submission_id")))


def extract_facts(leases: DataFrame, staff: DataFrame, sites: DataFrame, runs: DataFrame) -> DataFrame:
    """Staff, sites and leases at the reporting date, per run and code as delivered.

    A lease whose start or end names no day is unclear, whatever the other says.
    """
    dates = runs.select("submission_id", "reporting_date")
    start, end = calendar_day("start_date"), calendar_day("end_date")
    unclear = start.isNull() | end.isNull()
    in_force = ~unclear & F.col("reporting_date").between(start, end)
    parts = [staff.join(dates, "submission_id").select(*CODE, "fte_total"),
             sites.join(dates, "submission_id").select(*CODE, F.lit(1).alias("sites")),
             leases.join(dates, "submission_id").select(*CODE, in_force.cast("int").alias("leases_in_force"),
                                                        unclear.cast("int").alias("leases_unclear"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("submission_id", F.col("cons_unit").alias("raw_code")).agg(
        *(F.sum(c).alias(c) for c in ("fte_total", "sites", "leases_in_force", "leases_unclear")))


def scope_by_country(runs: DataFrame, details: DataFrame, facts: DataFrame) -> DataFrame:
    """Units of each run and what belongs to them, by the unit's country.

    ``facts``: rows of :func:`extract_facts` with the translated ``cons_unit``.
    Codes that the master lacks have no country and count under null.
    """
    units = details.join(runs, "submission_id", "left_semi").select(*CODE, "country")
    placed = facts.join(units, CODE, "left").drop("cons_unit", "raw_code")
    both = units.select("submission_id", "country", F.lit(1).alias("units")).unionByName(
        placed, allowMissingColumns=True)
    kinds = {"units": "bigint", "fte_total": "double", "sites": "bigint", "leases_in_force": "bigint",
             "leases_unclear": "bigint"}
    totals = both.groupBy("submission_id", "country").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()))
    return totals.join(runs, "submission_id").select("user_id", "reporting_date", "country", "submission_id", *kinds)


def dropped_leases(pairs: DataFrame, runs: DataFrame, leases: DataFrame,
                   translate: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Leases of the previous run that a run lacks although they had not ended.

    ``pairs``: runs with their previous run; ``leases``: canonical rows.  A lease
    is a code and a contract name; repeated lines are one lease, which ends on the
    latest day they name.  ``translate`` adds the translated ``cons_unit`` to rows
    of submission_id and raw_code; without it codes count as they are.

    Both runs of a pair have the same user and so the same crosswalk: a lease that
    both list under one raw code needs no translation.  Only the others get one,
    with the run's own leases of the same contract names.
    """
    checkpoint_root(leases.sparkSession)
    contract = ["submission_id", "contract_name"]
    compared = (pairs.join(runs.select("submission_id", "reporting_date"), "submission_id")
                .where(F.col("reporting_date").isNotNull())
                .join(leases.select("submission_id").distinct(), "submission_id", "left_semi").checkpoint(eager=True))
    # The rows of a run are read for the run itself and for the one that follows it.
    itself = compared.select(F.col("submission_id").alias("_source"), "submission_id")
    before = compared.withColumn("_source", F.col("previous_submission_id"))
    named = leases.select(F.col("submission_id").alias("_source"), F.col("cons_unit").alias("raw_code"),
                          strip_text("contract_name").alias("contract_name"), calendar_day("end_date").alias("end_day"))
    rows = (named.where(F.col("contract_name") != "")
            .join(before.unionByName(itself, allowMissingColumns=True), "_source")
            .where(F.col("previous_submission_id").isNull() | (F.col("end_day") >= F.col("reporting_date"))))
    ends = F.when(F.col("previous_submission_id").isNotNull(), F.col("end_day"))
    found = rows.groupBy(*contract, "raw_code").agg(
        F.max("previous_submission_id").alias("previous_submission_id"), F.max(ends).alias("end_day"),
        F.bool_or(F.col("previous_submission_id").isNull()).alias("listed"))
    # A window holds the different codes that one contract name has in two runs.
    settled = F.bool_and("listed").over(Window.partitionBy(*contract))
    unclear = found.withColumn("_settled", settled).where(~F.col("_settled")).drop("_settled").checkpoint(eager=True)
    units = translate(unclear) if translate else unclear.withColumn("cons_unit", F.col("raw_code"))
    dropped = units.groupBy(*contract, "cons_unit").agg(
        F.max("previous_submission_id").alias("previous_submission_id"), F.max("end_day").alias("end_day"),
        F.bool_or("listed").alias("listed")).where(~F.col("listed"))
    elsewhere = unclear.where("listed").select(*contract).distinct().withColumn("in_other_unit", F.lit(True))
    return (dropped.join(elsewhere, contract, "left")
            .select("submission_id", "previous_submission_id", "cons_unit", "contract_name", "end_day",
                    F.coalesce("in_other_unit", F.lit(False)).alias("in_other_unit")))


def detail_versions(sequenced: DataFrame, details: DataFrame) -> DataFrame:
    """How long each unit kept its country and company name, run by run.

    ``sequenced``: runs with run_seq and uploaded_at.  Within equal details of a
    unit, a run's number among the user's runs less its number among those
    runs stays the same until a run is skipped.  So a version is a plain group,
    and no task needs to see all runs of a unit.
    """
    # A missing company name differs from an empty one and must survive joins on it.
    unit = ["user_id", "cons_unit", "country", "company", "named"]
    rows = details.join(sequenced, "submission_id").select(
        "user_id", "cons_unit", "country", F.coalesce("company_name", F.lit("")).alias("company"),
        F.col("company_name").isNotNull().alias("named"), "submission_id", "uploaded_at", "run_seq")
    numbered = number_within(rows, unit, ["run_seq"], "nth")
    versions = numbered.groupBy(*unit, (F.col("run_seq") - F.col("nth")).alias("skipped")).agg(
        F.min(F.struct("run_seq", "submission_id", "uploaded_at")).alias("first"),
        (F.max("run_seq") + 1).alias("run_seq"), F.count(F.lit(1)).alias("runs"))
    after = sequenced.select("user_id", "run_seq", F.col("submission_id").alias("ended_by_submission_id"),
                             F.col("uploaded_at").alias("valid_to"))
    return versions.join(after, ["user_id", "run_seq"], "left").select(
        "user_id", "cons_unit", F.col("first.submission_id").alias("from_submission_id"), "ended_by_submission_id",
        F.col("first.uploaded_at").alias("valid_from"), "valid_to", "country",
        F.when(F.col("named"), F.col("company")).alias("company_name"), "runs")
