"""Canonical rows of the master and the three extracts.

Every function is a narrow projection (no shuffle): it trims unit codes and
countries with one shared expression, keeps other cells as delivered, and
keeps repeated rows.  Fallback columns apply only when a column is absent
from the input schema, never per null value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.model import EMPLOYEES, FTE_COLUMNS, LEASES, MASTER, SITES
from ledgerlint.functions.text import lenient_double, strip_text


def _first_present(df: DataFrame, names: list[str], default=None):
    cols = {c.lower(): c for c in df.columns}
    for n in names:
        if n.lower() in cols:
            return F.col(cols[n.lower()])
    return F.lit(default).cast("string")


def normalize_master(master: DataFrame) -> DataFrame:
    """Canonical master rows; ``cons_unit_name`` falls back to the company
    name only when the column is missing."""
    missing = [c for c in ("cons_unit", "country", "company_name") if c not in master.columns]
    if missing:
        raise ValueError(f"consolidation_units lacks required columns {missing}; has {master.columns}")
    unit_name = F.col("cons_unit_name") if "cons_unit_name" in master.columns else F.col("company_name")
    return master.select(
        "submission_id", "row_no",
        strip_text("cons_unit").alias("cons_unit"),
        strip_text("country").alias("country"),
        F.col("company_name"),
        unit_name.alias("cons_unit_name"),
    )


def normalize_leases(leases: DataFrame) -> DataFrame:
    """Canonical lease rows: trimmed code and country, dates as trimmed text."""
    def opt(name):
        return F.col(name) if name in leases.columns else F.lit("")
    return leases.select(
        "submission_id", "row_no",
        strip_text("cons_unit").alias("cons_unit"),
        strip_text(opt("country")).alias("country"),
        opt("company_code").alias("company_code"),
        opt("contract_name").alias("contract_name"),
        strip_text(opt("start_date").cast("string")).alias("start_date"),
        strip_text(opt("end_date").cast("string")).alias("end_date"),
        opt("facility_type").alias("facility_type"),
    )


def normalize_headcount(headcount: DataFrame) -> DataFrame:
    """Canonical employee rows with the five FTE values parsed leniently.

    ``r_and_d`` is read from ``r_and_d_ftes`` if present, else ``rd_ftes``;
    a missing FTE column counts 0.  ``fte_total`` adds the five values in
    declared order; negative values stay.
    """
    name = _first_present(headcount, ["cons_unit_name", "unit_name"], "")
    sources = {
        "admin_ftes": ["admin_ftes"],
        "service_production_ftes": ["service_production_ftes"],
        "legal_ftes": ["legal_ftes"],
        "r_and_d_ftes": ["r_and_d_ftes", "rd_ftes"],
        "sales_mkt_ftes": ["sales_mkt_ftes"],
    }
    values = [lenient_double(_first_present(headcount, srcs)).alias(out) for out, srcs in sources.items()]
    out = headcount.select(
        "submission_id", "row_no",
        strip_text("cons_unit").alias("cons_unit"),
        name.alias("cons_unit_name"),
        *values,
    )
    total = F.col(FTE_COLUMNS[0])
    for c in FTE_COLUMNS[1:]:
        total = total + F.col(c)
    return out.withColumn("fte_total", total)


def normalize_sites(sites: DataFrame) -> DataFrame:
    """Canonical site rows; ``site_name`` falls back to facility, plant or
    location name only when the column is missing."""
    name = _first_present(sites, ["site_name", "facility_name", "plant_name", "location_name"], "")
    country = F.col("country") if "country" in sites.columns else F.lit("")
    return sites.select(
        "submission_id", "row_no",
        strip_text("cons_unit").alias("cons_unit"),
        strip_text(country).alias("country"),
        name.alias("site_name"),
    )


def normalize_keys(master: DataFrame, leases: DataFrame, headcount: DataFrame, sites: DataFrame) -> DataFrame:
    """The shared key form of every master and extract row."""
    def keys(df, dataset, with_country=True):
        country = strip_text("country") if with_country else F.lit(None).cast("string")
        return df.select(F.lit(dataset).alias("dataset"), "submission_id", "row_no",
                         strip_text("cons_unit").alias("cons_unit"), country.alias("country"))
    return (keys(master, MASTER)
            .unionByName(keys(leases, LEASES))
            .unionByName(keys(headcount, EMPLOYEES, with_country=False))
            .unionByName(keys(sites, SITES)))
