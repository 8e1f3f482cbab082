"""The six data-quality rules and the ordered issue table.

Rules are expressed over two shared inputs rather than re-scanning the
master per rule:

* the *presence table* (one row per submission and unit code, see
  :mod:`ledgerlint.operators.coverage`) answers the key-set rules
  (unknown codes, dormant master units), and
* master rows joined to the presence table answer duplicate detection.

Row rules (zero FTE, missing facility type, missing site name) are filters
on the canonical extract rows with their translated codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.model import EMPLOYEES, EXTRACTS, LEASES, MASTER, RULES, SITES
from ledgerlint.functions.text import strip_text
from ledgerlint.operators.ordering import number_within

ISSUE_FIELDS = ["submission_id", "rule_id", "severity", "dataset", "cons_unit", "record_id", "country", "row_no"]


def _issue(df: DataFrame, rule_id: str, severity: str, dataset, cons_unit, record_id, country, row_no) -> DataFrame:
    ds = F.lit(dataset) if isinstance(dataset, str) else dataset
    return df.select(
        "submission_id",
        F.lit(rule_id).alias("rule_id"),
        F.lit(severity).alias("severity"),
        ds.alias("dataset"),
        cons_unit.alias("cons_unit"),
        record_id.alias("record_id"),
        country.alias("country"),
        row_no.cast("bigint").alias("row_no"),
    )


def duplicate_master(master_presence: DataFrame) -> DataFrame:
    """CU_001: every master row whose code occurs on two or more master rows."""
    dup = master_presence.where(F.col("master_rows") > 1)
    return _issue(dup, "CU_001", "HIGH", MASTER, F.col("cons_unit"), F.col("cons_unit"),
                  F.col("country"), F.col("row_no"))


def unknown_units(presence: DataFrame) -> DataFrame:
    """DS_001: each distinct (extract, code) whose code the master lacks."""
    flags = F.array(*[F.when(F.col(f"in_{short}"), F.lit(ds))
                      for ds, short in zip(EXTRACTS, ("leases", "employees", "sites"))])
    unknown = (presence.where(F.col("master_rows") == 0)
               .select("submission_id", "cons_unit", F.explode(flags).alias("dataset"))
               .where(F.col("dataset").isNotNull()))
    return _issue(unknown, "DS_001", "HIGH", F.col("dataset"), F.col("cons_unit"), F.col("cons_unit"),
                  F.lit(""), F.lit(None))


def no_signal(presence: DataFrame) -> DataFrame:
    """COV_001: each distinct master code found in none of the extracts."""
    dormant = presence.where((F.col("master_rows") > 0) & ~F.col("in_leases") & ~F.col("in_employees")
                             & ~F.col("in_sites"))
    return _issue(dormant, "COV_001", "MEDIUM", MASTER, F.col("cons_unit"), F.col("cons_unit"),
                  F.col("master_country"), F.lit(None))


def zero_fte(headcount: DataFrame) -> DataFrame:
    """EMP_001: every employee row whose five FTE values add up to <= 0.

    ``headcount`` holds canonical employee rows with translated ``cons_unit``."""
    rows = headcount.where(F.col("fte_total") <= 0)
    return _issue(rows, "EMP_001", "LOW", EMPLOYEES, F.col("cons_unit"), F.col("cons_unit"),
                  F.lit(""), F.col("row_no"))


def lease_type_missing(leases: DataFrame) -> DataFrame:
    """LEASE_001: every lease row with a blank facility type."""
    rows = leases.where(strip_text("facility_type") == "")
    return _issue(rows, "LEASE_001", "LOW", LEASES, F.col("cons_unit"), strip_text("contract_name"),
                  strip_text("country"), F.col("row_no"))


def site_name_missing(sites: DataFrame) -> DataFrame:
    """SITE_001: every production-site row with a blank site name."""
    rows = sites.where(strip_text("site_name") == "")
    return _issue(rows, "SITE_001", "LOW", SITES, F.col("cons_unit"),
                  F.concat(F.lit("row_"), F.col("row_no").cast("string")),
                  strip_text("country"), F.col("row_no"))


def _rule_texts() -> tuple:
    title = F.lit(None).cast("string")
    action = F.lit(None).cast("string")
    for r in reversed(RULES):
        title = F.when(F.col("rule_id") == r["rule_id"], F.lit(r["title"])).otherwise(title)
        action = F.when(F.col("rule_id") == r["rule_id"], F.lit(r["suggested_action"])).otherwise(action)
    return title, action


def _details() -> F.Column:
    rid = F.col("rule_id")
    key = F.col("cons_unit")
    return (F.when(rid == "CU_001", F.format_string("Unit code '%s' occurs on more than one master row.", key))
            .when(rid == "DS_001", F.format_string("Unit code '%s' is used in %s but missing from the master.",
                                                   key, F.col("dataset")))
            .when(rid == "COV_001", F.format_string(
                "Master unit '%s' has no rows in leases, employees or production sites.", key))
            .when(rid == "EMP_001", F.format_string("Employee row of unit '%s' has a total FTE of zero or less.", key))
            .when(rid == "LEASE_001", F.format_string("Lease of unit '%s' has no facility type.", key))
            .otherwise(F.format_string("Production site of unit '%s' has no site name.", key)))


def issue_sort_columns() -> list:
    """Emission order of issues within a submission: rule order; then row
    order for row rules, dataset then code for unknown codes, code for
    dormant units (codes by code point)."""
    rule_rank = F.lit(len(RULES))
    for i, r in reversed(list(enumerate(RULES))):
        rule_rank = F.when(F.col("rule_id") == r["rule_id"], F.lit(i)).otherwise(rule_rank)
    ds_rank = (F.when(F.col("dataset") == LEASES, 0).when(F.col("dataset") == EMPLOYEES, 1)
               .when(F.col("dataset") == SITES, 2).otherwise(3))
    keyed = F.col("rule_id").isin("DS_001", "COV_001")
    return [rule_rank, ds_rank, F.when(keyed, F.col("cons_unit")).otherwise(F.lit("")), F.col("row_no")]


def issue_union(rule_outputs: list[DataFrame]) -> DataFrame:
    """Union of the rule outputs in the shared issue layout, unnumbered
    (enough for counts, summaries and scores)."""
    union = rule_outputs[0]
    for df in rule_outputs[1:]:
        union = union.unionByName(df)
    return union.withColumns({
        "cons_unit": F.coalesce("cons_unit", F.lit("")),
        "record_id": F.coalesce("record_id", F.lit("")),
        "country": F.coalesce("country", F.lit("")),
    })


def all_issues(union: DataFrame) -> DataFrame:
    """Add fixed texts and number each submission's issues from 1 in
    emission order (balanced even for a huge submission)."""
    title, action = _rule_texts()
    numbered = number_within(union, ["submission_id"], issue_sort_columns(), "issue_no")
    return numbered.select(
        "submission_id", "issue_no", "severity", "rule_id", title.alias("title"), "cons_unit", "dataset",
        "record_id", "country", _details().alias("details"), action.alias("suggested_action"), "row_no")
