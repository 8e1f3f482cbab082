"""Declarative data model: datasets, canonical fields, header aliases and rules."""

from __future__ import annotations

from pyspark.sql import types as T

MASTER = "consolidation_units"
LEASES = "leases"
EMPLOYEES = "employees"
SITES = "production_sites"

# The three operational extracts, in rule-emission order.
EXTRACTS = (LEASES, EMPLOYEES, SITES)
DATASETS = (MASTER,) + EXTRACTS

# Canonical fields per dataset, in declared order (as named in mapping templates).
CANONICAL_FIELDS = {
    MASTER: ["cons_unit", "country", "company_name", "cons_unit_name"],
    LEASES: ["cons_unit", "country", "company_code", "contract_name", "start_date", "end_date",
             "facility_type"],
    EMPLOYEES: ["cons_unit", "unit_name", "admin_FTEs", "service_production_FTEs", "legal_FTEs",
                "rd_FTEs", "sales_mkt_FTEs"],
    SITES: ["cons_unit", "country", "site_name"],
}

# Fields a bound sheet must supply before its submission can be checked.
REQUIRED_FIELDS = {
    MASTER: ["cons_unit", "country", "company_name"],
    LEASES: ["cons_unit"],
    EMPLOYEES: ["cons_unit"],
    SITES: ["cons_unit"],
}

# Optional fields copied from another canonical field when the sheet lacks them.
DERIVED_FIELDS = {
    MASTER: {"cons_unit_name": "company_name"},
}

# Header aliases per canonical field, in priority order, as normalised spellings
# (letters and digits, lower case).  The normalised field name always ranks first.
HEADER_ALIASES = {
    "cons_unit": ["consolidationunit", "consolidationunits", "consunitcode", "unitcode",
                  "consolidationunitcode"],
    "company_name": ["company", "legalentity", "legalentityname", "entityname"],
    "cons_unit_name": ["unitname", "consolidationunitname"],
    "company_code": ["entitycode", "code"],
    "contract_name": ["contract", "leasecontract", "leasecontractname"],
    "start_date": ["leasestart", "commencementdate", "start"],
    "end_date": ["leaseend", "expirydate", "end"],
    "facility_type": ["sitetype", "buildingtype", "type"],
    "site_name": ["locationname", "plantname", "facilityname", "site"],
}

# Template values that mean "no column chosen".
UNMAPPED_CHOICES = ("", "(none)")

# Valid review statuses of an issue.
ISSUE_STATUSES = ("OPEN", "IN_REVIEW", "RESOLVED", "DISMISSED")
CLOSED_STATUSES = ("RESOLVED", "DISMISSED")

# Points per issue severity in the risk score; other severities score 0.
SEVERITY_POINTS = {"HIGH": 10.0, "MEDIUM": 5.0, "LOW": 1.0}
# Points an extract adds when it covers none of the master units.
COVERAGE_POINTS_PER_EXTRACT = 10.0
RISK_CAP = 100.0

# The six rules in emission order, with their fixed texts.
RULES = [
    {"rule_id": "CU_001", "severity": "HIGH", "dataset": MASTER,
     "title": "Duplicate unit code in the master",
     "suggested_action": "Keep one row for this unit and delete the others, or give each of them its own code."},
    {"rule_id": "DS_001", "severity": "HIGH", "dataset": None,
     "title": "Unit code missing from the master",
     "suggested_action": "Look up which unit is meant: an old or mistyped code gets a crosswalk entry, a new unit a master row."},
    {"rule_id": "COV_001", "severity": "MEDIUM", "dataset": MASTER,
     "title": "Master unit without operational data",
     "suggested_action": "Ask the reporting entity if it had leases, staff or sites in this period."},
    {"rule_id": "EMP_001", "severity": "LOW", "dataset": EMPLOYEES,
     "title": "Employee row with no positive FTE",
     "suggested_action": "Enter staff numbers above zero for this unit, or leave the row out of the upload."},
    {"rule_id": "LEASE_001", "severity": "LOW", "dataset": LEASES,
     "title": "Lease without facility type",
     "suggested_action": "Say what the leased space is used for; leases without a type are missing from the facility totals."},
    {"rule_id": "SITE_001", "severity": "LOW", "dataset": SITES,
     "title": "Production site without a name",
     "suggested_action": "Name the site, so that readers can tell it from the others."},
]

FTE_COLUMNS = ["admin_ftes", "service_production_ftes", "legal_ftes", "r_and_d_ftes", "sales_mkt_ftes"]

# Declared read schemas: cells are text, identifiers and times typed.
SCHEMAS = {
    "submissions": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("reporting_date", T.DateType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]),
    "sheet_headers": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("col_pos", T.IntegerType()),
        T.StructField("header", T.StringType()),
    ]),
    "entity_master": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cons_unit", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("cons_unit_name", T.StringType()),
    ]),
    "lease_rows": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cons_unit", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("facility_type", T.StringType()),
    ]),
    "headcount_rows": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cons_unit", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("admin_ftes", T.StringType()),
        T.StructField("service_production_ftes", T.StringType()),
        T.StructField("legal_ftes", T.StringType()),
        T.StructField("rd_ftes", T.StringType()),
        T.StructField("sales_mkt_ftes", T.StringType()),
    ]),
    "site_rows": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cons_unit", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("site_name", T.StringType()),
    ]),
    "unit_code_edits": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("from_cons_unit", T.StringType()),
        T.StructField("to_cons_unit", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "template_edits": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("template_name", T.StringType()),
        T.StructField("mapping_json", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "issue_actions": T.StructType([
        T.StructField("action_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("submission_id", T.LongType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("acted_at", T.TimestampType()),
    ]),
}
