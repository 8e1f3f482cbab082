"""DuckDB SQL that states the exact result of most jobs.

It reads views named like the input tables.  Each constant has the name of the
job whose result it computes; most select from the steps in STEPS, which follow
a submission from raw cells to issues, runs and reviews.  The tests compare
both.
"""

from __future__ import annotations

STEPS = r"""
WITH
cw_edits AS (
  SELECT DISTINCT seq, user_id, regexp_replace(coalesce(from_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f, regexp_replace(coalesce(to_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM unit_code_edits
),
cw AS (
  SELECT user_id, f, arg_max(t, seq) AS t FROM cw_edits WHERE f <> '' AND t <> '' GROUP BY user_id, f
),
m AS (
  SELECT submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cons_unit, regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country, company_name
  FROM entity_master
),
ex_raw AS (
  SELECT 'leases' AS dataset, submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS raw_code FROM lease_rows
  UNION ALL SELECT 'employees', submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM headcount_rows
  UNION ALL SELECT 'production_sites', submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM site_rows
),
ex AS (
  SELECT x.dataset, x.submission_id, x.row_no, x.raw_code, coalesce(cw.t, x.raw_code) AS cons_unit,
         cw.t IS NOT NULL AS remapped
  FROM ex_raw x LEFT JOIN submissions s ON s.submission_id = x.submission_id
  LEFT JOIN cw ON cw.user_id = s.user_id AND cw.f = x.raw_code
),
mk AS (
  SELECT submission_id, cons_unit, count(*) AS master_rows, arg_min(country, row_no) AS master_country
  FROM m GROUP BY submission_id, cons_unit
),
ek AS (SELECT DISTINCT dataset, submission_id, cons_unit FROM ex),
r_cu AS (
  SELECT m.submission_id, 'CU_001' AS rule_id, 'HIGH' AS severity, 'consolidation_units' AS dataset,
         m.cons_unit, m.cons_unit AS record_id, m.country, m.row_no
  FROM m JOIN mk USING (submission_id, cons_unit) WHERE mk.master_rows > 1
),
r_ds AS (
  SELECT ek.submission_id, 'DS_001' AS rule_id, 'HIGH' AS severity, ek.dataset, ek.cons_unit,
         ek.cons_unit AS record_id, '' AS country, CAST(NULL AS BIGINT) AS row_no
  FROM ek WHERE NOT EXISTS (SELECT 1 FROM mk WHERE mk.submission_id = ek.submission_id AND mk.cons_unit = ek.cons_unit)
),
r_cov AS (
  SELECT mk.submission_id, 'COV_001' AS rule_id, 'MEDIUM' AS severity, 'consolidation_units' AS dataset,
         mk.cons_unit, mk.cons_unit AS record_id, mk.master_country AS country, CAST(NULL AS BIGINT) AS row_no
  FROM mk WHERE NOT EXISTS (SELECT 1 FROM ek WHERE ek.submission_id = mk.submission_id AND ek.cons_unit = mk.cons_unit)
),
emp AS (
  SELECT h.submission_id, h.row_no,
         (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS fte_total
  FROM headcount_rows h
),
r_emp AS (
  SELECT e.submission_id, 'EMP_001' AS rule_id, 'LOW' AS severity, 'employees' AS dataset, x.cons_unit,
         x.cons_unit AS record_id, '' AS country, e.row_no
  FROM emp e JOIN ex x ON x.dataset = 'employees' AND x.submission_id = e.submission_id AND x.row_no = e.row_no
  WHERE e.fte_total <= 0
),
r_lease AS (
  SELECT l.submission_id, 'LEASE_001' AS rule_id, 'LOW' AS severity, 'leases' AS dataset, x.cons_unit,
         regexp_replace(coalesce(l.contract_name, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS record_id, regexp_replace(coalesce(l.country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country, l.row_no
  FROM lease_rows l JOIN ex x ON x.dataset = 'leases' AND x.submission_id = l.submission_id AND x.row_no = l.row_no
  WHERE regexp_replace(coalesce(l.facility_type, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''
),
r_site AS (
  SELECT st.submission_id, 'SITE_001' AS rule_id, 'LOW' AS severity, 'production_sites' AS dataset, x.cons_unit,
         'row_' || CAST(st.row_no AS VARCHAR) AS record_id, regexp_replace(coalesce(st.country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country, st.row_no
  FROM site_rows st JOIN ex x ON x.dataset = 'production_sites' AND x.submission_id = st.submission_id AND x.row_no = st.row_no
  WHERE regexp_replace(coalesce(st.site_name, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''
),
issues AS (
  SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY
      CASE rule_id WHEN 'CU_001' THEN 0 WHEN 'DS_001' THEN 1 WHEN 'COV_001' THEN 2 WHEN 'EMP_001' THEN 3
                   WHEN 'LEASE_001' THEN 4 ELSE 5 END,
      CASE WHEN rule_id = 'DS_001' THEN CASE dataset WHEN 'leases' THEN 0 WHEN 'employees' THEN 1 ELSE 2 END ELSE 0 END,
      CASE WHEN rule_id IN ('DS_001', 'COV_001') THEN cons_unit ELSE '' END,
      row_no) AS issue_no
  FROM (SELECT * FROM r_cu UNION ALL SELECT * FROM r_ds UNION ALL SELECT * FROM r_cov
        UNION ALL SELECT * FROM r_emp UNION ALL SELECT * FROM r_lease UNION ALL SELECT * FROM r_site) u
),
cov AS (
  SELECT s.submission_id, d.dataset,
         (SELECT count(*) FROM mk WHERE mk.submission_id = s.submission_id) AS master_total,
         (SELECT count(*) FROM ek WHERE ek.submission_id = s.submission_id AND ek.dataset = d.dataset
              AND EXISTS (SELECT 1 FROM mk WHERE mk.submission_id = ek.submission_id AND mk.cons_unit = ek.cons_unit)) AS matched,
         (SELECT count(*) FROM ek WHERE ek.submission_id = s.submission_id AND ek.dataset = d.dataset
              AND NOT EXISTS (SELECT 1 FROM mk WHERE mk.submission_id = ek.submission_id AND mk.cons_unit = ek.cons_unit)) AS unknown
  FROM submissions s CROSS JOIN (VALUES ('leases'), ('employees'), ('production_sites')) d(dataset)
),
score AS (
  SELECT s.submission_id,
         coalesce((SELECT sum(CASE upper(severity) WHEN 'HIGH' THEN 10.0 WHEN 'MEDIUM' THEN 5.0 WHEN 'LOW' THEN 1.0 ELSE 0.0 END)
                   FROM issues i WHERE i.submission_id = s.submission_id), 0.0) AS issue_points,
         (SELECT sum(10.0 * (1.0 - matched / greatest(master_total, 1))) FROM cov c WHERE c.submission_id = s.submission_id) AS coverage_points,
         (SELECT count(*) FROM mk WHERE mk.submission_id = s.submission_id) AS master_units,
         (SELECT count(*) FROM issues i WHERE i.submission_id = s.submission_id) AS issues_count
  FROM submissions s
),
hdr AS (SELECT submission_id, sheet_pos, col_pos, sheet_name, regexp_replace(coalesce(header, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS header FROM sheet_headers),
sheets AS (SELECT DISTINCT submission_id, sheet_pos, sheet_name FROM sheet_headers),
bound AS (
  SELECT submission_id, dataset, sheet_pos, sheet_name FROM (
    SELECT submission_id, sheet_name AS dataset, 0 AS prio, sheet_pos, sheet_name FROM sheets
    WHERE sheet_name IN ('consolidation_units', 'leases', 'employees', 'production_sites')
    UNION ALL
    SELECT submission_id, 'consolidation_units', 1, sheet_pos, sheet_name FROM sheets WHERE sheet_pos = 0) x
  QUALIFY row_number() OVER (PARTITION BY submission_id, dataset ORDER BY prio, sheet_pos, sheet_name) = 1
),
bh AS (SELECT h.submission_id, h.sheet_pos, h.col_pos, h.header, b.dataset FROM hdr h JOIN bound b USING (submission_id, sheet_pos)),
cands(dataset, field, cand_rank, cand) AS (VALUES ('consolidation_units', 'cons_unit', 0, 'consunit'), ('consolidation_units', 'cons_unit', 1, 'consolidationunit'), ('consolidation_units', 'cons_unit', 2, 'consolidationunits'), ('consolidation_units', 'cons_unit', 3, 'consunitcode'), ('consolidation_units', 'cons_unit', 4, 'unitcode'), ('consolidation_units', 'cons_unit', 5, 'consolidationunitcode'), ('consolidation_units', 'country', 0, 'country'), ('consolidation_units', 'company_name', 0, 'companyname'), ('consolidation_units', 'company_name', 1, 'company'), ('consolidation_units', 'company_name', 2, 'legalentity'), ('consolidation_units', 'company_name', 3, 'legalentityname'), ('consolidation_units', 'company_name', 4, 'entityname'), ('consolidation_units', 'cons_unit_name', 0, 'consunitname'), ('consolidation_units', 'cons_unit_name', 1, 'unitname'), ('consolidation_units', 'cons_unit_name', 2, 'consolidationunitname'), ('leases', 'cons_unit', 0, 'consunit'), ('leases', 'cons_unit', 1, 'consolidationunit'), ('leases', 'cons_unit', 2, 'consolidationunits'), ('leases', 'cons_unit', 3, 'consunitcode'), ('leases', 'cons_unit', 4, 'unitcode'), ('leases', 'cons_unit', 5, 'consolidationunitcode'), ('leases', 'country', 0, 'country'), ('leases', 'company_code', 0, 'companycode'), ('leases', 'company_code', 1, 'entitycode'), ('leases', 'company_code', 2, 'code'), ('leases', 'contract_name', 0, 'contractname'), ('leases', 'contract_name', 1, 'contract'), ('leases', 'contract_name', 2, 'leasecontract'), ('leases', 'contract_name', 3, 'leasecontractname'), ('leases', 'start_date', 0, 'startdate'), ('leases', 'start_date', 1, 'leasestart'), ('leases', 'start_date', 2, 'commencementdate'), ('leases', 'start_date', 3, 'start'), ('leases', 'end_date', 0, 'enddate'), ('leases', 'end_date', 1, 'leaseend'), ('leases', 'end_date', 2, 'expirydate'), ('leases', 'end_date', 3, 'end'), ('leases', 'facility_type', 0, 'facilitytype'), ('leases', 'facility_type', 1, 'sitetype'), ('leases', 'facility_type', 2, 'buildingtype'), ('leases', 'facility_type', 3, 'type'), ('employees', 'cons_unit', 0, 'consunit'), ('employees', 'cons_unit', 1, 'consolidationunit'), ('employees', 'cons_unit', 2, 'consolidationunits'), ('employees', 'cons_unit', 3, 'consunitcode'), ('employees', 'cons_unit', 4, 'unitcode'), ('employees', 'cons_unit', 5, 'consolidationunitcode'), ('employees', 'unit_name', 0, 'unitname'), ('employees', 'admin_FTEs', 0, 'adminftes'), ('employees', 'service_production_FTEs', 0, 'serviceproductionftes'), ('employees', 'legal_FTEs', 0, 'legalftes'), ('employees', 'rd_FTEs', 0, 'rdftes'), ('employees', 'sales_mkt_FTEs', 0, 'salesmktftes'), ('production_sites', 'cons_unit', 0, 'consunit'), ('production_sites', 'cons_unit', 1, 'consolidationunit'), ('production_sites', 'cons_unit', 2, 'consolidationunits'), ('production_sites', 'cons_unit', 3, 'consunitcode'), ('production_sites', 'cons_unit', 4, 'unitcode'), ('production_sites', 'cons_unit', 5, 'consolidationunitcode'), ('production_sites', 'country', 0, 'country'), ('production_sites', 'site_name', 0, 'sitename'), ('production_sites', 'site_name', 1, 'locationname'), ('production_sites', 'site_name', 2, 'plantname'), ('production_sites', 'site_name', 3, 'facilityname'), ('production_sites', 'site_name', 4, 'site')),
fields(dataset, field, required) AS (VALUES ('consolidation_units', 'cons_unit', TRUE), ('consolidation_units', 'country', TRUE), ('consolidation_units', 'company_name', TRUE), ('consolidation_units', 'cons_unit_name', FALSE), ('leases', 'cons_unit', TRUE), ('leases', 'country', FALSE), ('leases', 'company_code', FALSE), ('leases', 'contract_name', FALSE), ('leases', 'start_date', FALSE), ('leases', 'end_date', FALSE), ('leases', 'facility_type', FALSE), ('employees', 'cons_unit', TRUE), ('employees', 'unit_name', FALSE), ('employees', 'admin_FTEs', FALSE), ('employees', 'service_production_FTEs', FALSE), ('employees', 'legal_FTEs', FALSE), ('employees', 'rd_FTEs', FALSE), ('employees', 'sales_mkt_FTEs', FALSE), ('production_sites', 'cons_unit', TRUE), ('production_sites', 'country', FALSE), ('production_sites', 'site_name', FALSE)),
sugg AS (
  SELECT bh.submission_id, bh.dataset, c.field, bh.header, bh.col_pos FROM bh
  JOIN cands c ON c.dataset = bh.dataset AND c.cand = lower(regexp_replace(coalesce(bh.header, ''), '[^\p{L}\p{N}]', '', 'g'))
  QUALIFY row_number() OVER (PARTITION BY bh.submission_id, bh.dataset, c.field ORDER BY c.cand_rank, bh.col_pos DESC) = 1
),
tpl_edits AS (
  SELECT DISTINCT seq, user_id, regexp_replace(coalesce(template_name, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS template_name, mapping_json, created_at FROM template_edits
),
tpl AS (
  SELECT * FROM tpl_edits
  WHERE template_name <> '' AND coalesce(json_valid(mapping_json), false) AND json_type(mapping_json) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY user_id, template_name ORDER BY seq DESC) = 1
),
tpl_fields AS (
  SELECT user_id, template_name, ds AS dataset, f AS field,
         json_extract_string(json_extract(mapping_json, '$."' || ds || '"'), '$."' || f || '"') AS header, seq
  FROM (SELECT t.*, unnest(json_keys(mapping_json)) AS ds FROM tpl t) a,
       LATERAL (SELECT unnest(json_keys(json_extract(a.mapping_json, '$."' || a.ds || '"'))) AS f) b
  WHERE json_type(json_extract(mapping_json, '$."' || ds || '"')) = 'OBJECT'
    AND json_type(json_extract(json_extract(mapping_json, '$."' || ds || '"'), '$."' || f || '"')) = 'VARCHAR'
),
user_tpl AS (
  SELECT * FROM tpl_fields WHERE (user_id, seq) IN (SELECT user_id, max(seq) FROM tpl GROUP BY user_id)
),
slots AS (
  SELECT b.submission_id, b.dataset, f.field, f.required, s.user_id FROM bound b JOIN fields f USING (dataset)
  JOIN submissions s USING (submission_id)
),
choice AS (
  SELECT sl.*, ut.header AS choice FROM slots sl LEFT JOIN user_tpl ut
    ON ut.user_id = sl.user_id AND ut.dataset = sl.dataset AND ut.field = sl.field
    AND ut.header NOT IN ('', '(none)')
),
chosen AS (
  SELECT c.submission_id, c.dataset, c.field, c.choice AS header, max(bh.col_pos) AS col_pos, 'template' AS source, c.required
  FROM choice c JOIN bh ON bh.submission_id = c.submission_id AND bh.dataset = c.dataset AND bh.header = c.choice
  WHERE c.choice IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT c.submission_id, c.dataset, c.field, sg.header, sg.col_pos, 'suggested', c.required
  FROM choice c JOIN sugg sg USING (submission_id, dataset, field) WHERE c.choice IS NULL
),
missing AS (
  SELECT b.submission_id, b.dataset, f.field FROM bound b JOIN fields f USING (dataset)
  WHERE f.required AND NOT EXISTS (SELECT 1 FROM chosen c WHERE c.submission_id = b.submission_id
                                   AND c.dataset = b.dataset AND c.field = f.field)
  UNION ALL
  SELECT s.submission_id, 'consolidation_units', f.field FROM submissions s JOIN fields f ON f.dataset = 'consolidation_units' AND f.required
  WHERE NOT EXISTS (SELECT 1 FROM bound b WHERE b.submission_id = s.submission_id AND b.dataset = 'consolidation_units')
),
headers_out AS (
  SELECT s.submission_id, s.user_id, s.uploaded_at, s.reporting_date, s.filename,
         EXISTS (SELECT 1 FROM missing x WHERE x.submission_id = s.submission_id) AS blocked
  FROM submissions s
),
run_hdr AS (
  SELECT h.submission_id, h.user_id, h.uploaded_at, h.reporting_date, h.filename, h.blocked,
         CASE WHEN NOT h.blocked THEN sc.master_units END AS master_units,
         CASE WHEN NOT h.blocked THEN sc.issues_count END AS issues_count,
         CASE WHEN NOT h.blocked THEN least(100.0, sc.issue_points + sc.coverage_points) END AS risk_score
  FROM headers_out h JOIN score sc USING (submission_id)
),
runs AS (SELECT * FROM run_hdr WHERE NOT blocked),
run_issues AS (SELECT i.* FROM issues i WHERE i.submission_id IN (SELECT submission_id FROM runs)),
matrix AS (
  SELECT m.submission_id, m.row_no, m.cons_unit,
    EXISTS (SELECT 1 FROM ek WHERE ek.submission_id = m.submission_id AND ek.cons_unit = m.cons_unit AND ek.dataset = 'leases')::INT AS in_leases,
    EXISTS (SELECT 1 FROM ek WHERE ek.submission_id = m.submission_id AND ek.cons_unit = m.cons_unit AND ek.dataset = 'employees')::INT AS in_employees,
    EXISTS (SELECT 1 FROM ek WHERE ek.submission_id = m.submission_id AND ek.cons_unit = m.cons_unit AND ek.dataset = 'production_sites')::INT AS in_sites
  FROM m
),
matrix2 AS (SELECT *, in_leases + in_employees + in_sites AS datasets_present FROM matrix),
run_seq AS (SELECT submission_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY submission_id) AS run_seq FROM runs),
prev_pairs AS (
  SELECT a.submission_id, b.submission_id AS other FROM run_seq a JOIN run_seq b ON a.user_id = b.user_id AND b.run_seq = a.run_seq - 1
),
base_pairs AS (
  SELECT r.user_id, r.submission_id,
         CASE WHEN r.submission_id = t.newest THEN t.second ELSE t.newest END AS other
  FROM runs r JOIN (SELECT user_id, max(submission_id) AS newest,
                           max(submission_id) FILTER (WHERE rk = 2) AS second, count(*) AS n
                    FROM (SELECT user_id, submission_id, row_number() OVER (PARTITION BY user_id ORDER BY submission_id DESC) rk FROM runs)
                    GROUP BY user_id) t USING (user_id)
  WHERE t.n >= 2
),
acts AS (SELECT DISTINCT * FROM issue_actions),
acts2 AS (
  SELECT *, regexp_replace(coalesce(status, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS status_t, NULLIF(regexp_replace(coalesce(owner, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS owner_t, regexp_replace(coalesce(comment, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS comment_t,
         kind = 'status' AND regexp_replace(coalesce(status, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('OPEN', 'IN_REVIEW', 'RESOLVED', 'DISMISSED') AS valid_status,
         kind = 'comment' AND regexp_replace(coalesce(comment, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AS counted_comment
  FROM acts
),
per_ref AS (SELECT submission_id, rule_id, dataset, record_id, count(*) AS issues_affected FROM run_issues GROUP BY ALL),
ref_state AS (
  SELECT submission_id, rule_id, dataset, record_id,
         arg_max(status_t, action_id) FILTER (WHERE valid_status) AS status,
         arg_max(owner_t, action_id) FILTER (WHERE valid_status) AS owner,
         max(action_id) FILTER (WHERE valid_status) AS status_id,
         count(*) FILTER (WHERE counted_comment) AS comments,
         arg_max(acted_at, action_id) FILTER (WHERE valid_status OR counted_comment) AS last_action_at
  FROM acts2 GROUP BY ALL
),
reviewed AS (
  SELECT i.submission_id, i.issue_no, i.rule_id, i.dataset, i.record_id,
         coalesce(r.status, 'OPEN') AS status,
         CASE WHEN r.status IS NOT NULL THEN (SELECT owner_t FROM acts2 a WHERE a.action_id = r.status_id LIMIT 1) END AS owner,
         coalesce(r.comments, 0) AS comments, r.last_action_at
  FROM run_issues i LEFT JOIN ref_state r USING (submission_id, rule_id, dataset, record_id)
),
status_upd AS (
  SELECT a.action_id, a.submission_id, a.rule_id, a.dataset, a.record_id, a.status,
         coalesce(p.issues_affected, 0) AS issues_affected, a.valid_status, a.status_t, a.acted_at
  FROM acts2 a LEFT JOIN per_ref p USING (submission_id, rule_id, dataset, record_id) WHERE a.kind = 'status'
),
status_out AS (
  SELECT *, CASE WHEN issues_affected = 0 THEN 'unknown_issue' WHEN NOT valid_status THEN 'invalid_status'
                 WHEN action_id = max(action_id) FILTER (WHERE valid_status AND issues_affected > 0)
                      OVER (PARTITION BY submission_id, rule_id, dataset, record_id) THEN 'applied'
                 ELSE 'superseded' END AS outcome
  FROM status_upd
),
comment_out AS (
  SELECT a.action_id, a.submission_id, a.user_id, a.comment_t AS comment, a.rule_id, a.dataset, a.record_id, a.acted_at,
         CASE WHEN a.comment_t = '' THEN 'blank'
              WHEN p.issues_affected IS NULL THEN 'unknown_issue' END AS reason
  FROM acts2 a LEFT JOIN per_ref p USING (submission_id, rule_id, dataset, record_id) WHERE a.kind = 'comment'
)
"""

#: The characters that end a cell's text when it is trimmed.
BLANKS = r"""(SELECT string_agg(chr(c::INTEGER), '') FROM (
  SELECT unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                || [8232, 8233, 8239, 8287, 12288]) AS c))"""

#: Contract name, start day and end day of every lease row; days that don't parse are null.
LEASE_DAYS = r"""
  SELECT submission_id, row_no, contract_name,
    CASE WHEN regexp_full_match(a, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND a >= '0001' THEN TRY_CAST(a[:10] AS DATE) END AS start_day,
    CASE WHEN regexp_full_match(b, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND b >= '0001' THEN TRY_CAST(b[:10] AS DATE) END AS end_day
  FROM (SELECT submission_id, row_no, trim(coalesce(contract_name, ''), blanks) AS contract_name,
          regexp_replace(trim(start_date, blanks), '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS a,
          regexp_replace(trim(end_date, blanks), '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS b
        FROM lease_rows, (SELECT """ + BLANKS + r""" AS blanks))"""

ALL_ISSUES = STEPS + r"""
SELECT submission_id, issue_no, severity, rule_id,
  CASE rule_id WHEN 'CU_001' THEN 'Duplicate unit code in the master'
               WHEN 'DS_001' THEN 'Unit code missing from the master'
               WHEN 'COV_001' THEN 'Master unit without operational data'
               WHEN 'EMP_001' THEN 'Employee row with no positive FTE'
               WHEN 'LEASE_001' THEN 'Lease without facility type'
               ELSE 'Production site without a name' END AS title,
  cons_unit, dataset, record_id, country,
  CASE rule_id WHEN 'CU_001' THEN 'Unit code ''' || cons_unit || ''' occurs on more than one master row.'
               WHEN 'DS_001' THEN 'Unit code ''' || cons_unit || ''' is used in ' || dataset || ' but missing from the master.'
               WHEN 'COV_001' THEN 'Master unit ''' || cons_unit || ''' has no rows in leases, employees or production sites.'
               WHEN 'EMP_001' THEN 'Employee row of unit ''' || cons_unit || ''' has a total FTE of zero or less.'
               WHEN 'LEASE_001' THEN 'Lease of unit ''' || cons_unit || ''' has no facility type.'
               ELSE 'Production site of unit ''' || cons_unit || ''' has no site name.' END AS details,
  CASE rule_id WHEN 'CU_001' THEN 'Keep one row for this unit and delete the others, or give each of them its own code.'
               WHEN 'DS_001' THEN 'Look up which unit is meant: an old or mistyped code gets a crosswalk entry, a new unit a master row.'
               WHEN 'COV_001' THEN 'Ask the reporting entity if it had leases, staff or sites in this period.'
               WHEN 'EMP_001' THEN 'Enter staff numbers above zero for this unit, or leave the row out of the upload.'
               WHEN 'LEASE_001' THEN 'Say what the leased space is used for; leases without a type are missing from the facility totals.'
               ELSE 'Name the site, so that readers can tell it from the others.' END AS suggested_action,
  row_no
FROM issues
"""

APPEND_COMMENTS = STEPS + r"""
SELECT action_id, submission_id, user_id, comment, reason IS NULL AS accepted, reason FROM comment_out
"""

BASELINE_RUN = STEPS + r"""
SELECT user_id, submission_id, other AS baseline_submission_id FROM base_pairs
"""

BIND_SHEETS = STEPS + r"""
SELECT submission_id, dataset, sheet_pos, sheet_name FROM bound
"""

CHECK_SUBMISSIONS = STEPS + r"""
SELECT * FROM run_hdr
"""

CLEAN_HEADERS = STEPS + r"""
SELECT submission_id, sheet_pos, col_pos, sheet_name, header FROM hdr
"""

COMPARE_RUNS_WITH_BASELINE = STEPS + r"""
SELECT p.submission_id, p.other AS baseline_submission_id, x.cons_unit, x.field, x.prev, x.curr FROM (SELECT submission_id, other FROM base_pairs) p,
LATERAL (
  SELECT coalesce(c.cons_unit, b.cons_unit) AS cons_unit, f.field,
         CAST(coalesce(CASE f.field WHEN 'in_leases' THEN b.in_leases WHEN 'in_employees' THEN b.in_employees
              WHEN 'in_sites' THEN b.in_sites ELSE b.datasets_present END, 0) AS INTEGER) AS prev,
         CAST(coalesce(CASE f.field WHEN 'in_leases' THEN c.in_leases WHEN 'in_employees' THEN c.in_employees
              WHEN 'in_sites' THEN c.in_sites ELSE c.datasets_present END, 0) AS INTEGER) AS curr
  FROM (SELECT * FROM matrix2 WHERE submission_id = p.submission_id) c
  FULL OUTER JOIN (SELECT * FROM matrix2 WHERE submission_id = p.other) b ON c.cons_unit = b.cons_unit
  CROSS JOIN (VALUES ('in_leases'), ('in_employees'), ('in_sites'), ('datasets_present')) f(field)
) x
WHERE x.prev <> x.curr
  AND EXISTS (SELECT 1 FROM m WHERE m.submission_id = p.submission_id)
  AND EXISTS (SELECT 1 FROM m WHERE m.submission_id = p.other)
"""

COUNTRY_MISMATCH = STEPS + r"""
SELECT r.dataset, r.submission_id, r.row_no, r.cons_unit, r.country AS extract_country, mk.master_country
FROM (SELECT 'leases' AS dataset, l.submission_id, l.row_no, x.cons_unit, regexp_replace(coalesce(l.country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country FROM lease_rows l
        JOIN ex x ON x.dataset = 'leases' AND x.submission_id = l.submission_id AND x.row_no = l.row_no
      UNION ALL
      SELECT 'production_sites', st.submission_id, st.row_no, x.cons_unit, regexp_replace(coalesce(st.country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM site_rows st
        JOIN ex x ON x.dataset = 'production_sites' AND x.submission_id = st.submission_id AND x.row_no = st.row_no) r
JOIN mk ON mk.submission_id = r.submission_id AND mk.cons_unit = r.cons_unit
WHERE r.country <> '' AND r.country <> mk.master_country
"""

COVERAGE_BY_COUNTRY = STEPS + r"""
SELECT p.submission_id, p.country, count(*) AS units,
  count(*) FILTER (WHERE x.in_leases = 1) AS with_leases, count(*) FILTER (WHERE x.in_employees = 1) AS with_employees,
  count(*) FILTER (WHERE x.in_sites = 1) AS with_sites, count(*) FILTER (WHERE x.datasets_present = 0) AS without_signal
FROM (SELECT DISTINCT submission_id, cons_unit, country FROM m) p
JOIN (SELECT DISTINCT submission_id, cons_unit, in_leases, in_employees, in_sites, datasets_present FROM matrix2) x
  USING (submission_id, cons_unit) GROUP BY ALL
"""

COVERAGE_MATRIX = STEPS + r"""
SELECT m.submission_id, m.row_no, m.cons_unit,
  EXISTS (SELECT 1 FROM ek WHERE ek.submission_id = m.submission_id AND ek.cons_unit = m.cons_unit AND ek.dataset = 'leases') AS in_leases,
  EXISTS (SELECT 1 FROM ek WHERE ek.submission_id = m.submission_id AND ek.cons_unit = m.cons_unit AND ek.dataset = 'employees') AS in_employees,
  EXISTS (SELECT 1 FROM ek WHERE ek.submission_id = m.submission_id AND ek.cons_unit = m.cons_unit AND ek.dataset = 'production_sites') AS in_sites,
  m.country, m.company_name,
  CAST((SELECT count(*) FROM ek WHERE ek.submission_id = m.submission_id AND ek.cons_unit = m.cons_unit) AS INTEGER) AS datasets_present
FROM m
"""

COVERAGE_TREND = STEPS + r"""
SELECT s.user_id, CAST(s.run_seq AS INTEGER) AS run_seq, s.submission_id,
  (SELECT matched / greatest(master_total, 1) FROM cov c WHERE c.submission_id = s.submission_id AND c.dataset = 'leases') AS leases_ratio,
  (SELECT matched / greatest(master_total, 1) FROM cov c WHERE c.submission_id = s.submission_id AND c.dataset = 'employees') AS employees_ratio,
  (SELECT matched / greatest(master_total, 1) FROM cov c WHERE c.submission_id = s.submission_id AND c.dataset = 'production_sites') AS sites_ratio,
  r.risk_score, r.risk_score - (SELECT r2.risk_score FROM run_seq s2 JOIN runs r2 USING (submission_id)
                                WHERE s2.user_id = s.user_id AND s2.run_seq = s.run_seq - 1) AS score_delta
FROM run_seq s JOIN runs r USING (submission_id)
"""

CROSSWALK_CHAIN_RESOLUTION = r"""
WITH RECURSIVE cwc AS (
  SELECT user_id, f, t FROM (SELECT DISTINCT seq, user_id, regexp_replace(coalesce(from_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f, regexp_replace(coalesce(to_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM unit_code_edits)
  WHERE f <> '' AND t <> '' QUALIFY row_number() OVER (PARTITION BY user_id, f ORDER BY seq DESC) = 1),
walk(user_id, start, code, hops, path, cycle) AS (
  SELECT user_id, f, f, 0, [f], false FROM cwc
  UNION ALL
  SELECT w.user_id, w.start, c.t, w.hops + 1, list_append(w.path, c.t), list_contains(w.path, c.t)
  FROM walk w JOIN cwc c ON c.user_id = w.user_id AND c.f = w.code
  WHERE c.t <> c.f AND NOT w.cycle
)
SELECT user_id, start AS from_cons_unit,
  CASE WHEN bool_or(cycle) THEN NULL ELSE arg_max(code, hops) END AS final_code,
  CASE WHEN bool_or(cycle) THEN NULL ELSE CAST(max(hops) AS INTEGER) END AS hops,
  bool_or(cycle) AS cycle
FROM walk GROUP BY user_id, start
"""

CROSSWALK_LISTING = STEPS + r"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS list_pos,
  f AS from_cons_unit, t AS to_cons_unit, note FROM (
  SELECT * FROM (SELECT DISTINCT seq, user_id, regexp_replace(coalesce(from_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f, regexp_replace(coalesce(to_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, regexp_replace(note, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS note
                 FROM unit_code_edits)
  WHERE f <> '' AND t <> '' QUALIFY row_number() OVER (PARTITION BY user_id, f ORDER BY seq DESC) = 1)
"""

DIFF_WITH_PREVIOUS_RUN = STEPS + r"""
SELECT p.submission_id, p.other AS previous_submission_id, x.cons_unit, x.field, x.prev, x.curr FROM (SELECT submission_id, other FROM prev_pairs) p,
LATERAL (
  SELECT coalesce(c.cons_unit, b.cons_unit) AS cons_unit, f.field,
         CAST(coalesce(CASE f.field WHEN 'in_leases' THEN b.in_leases WHEN 'in_employees' THEN b.in_employees
              WHEN 'in_sites' THEN b.in_sites ELSE b.datasets_present END, 0) AS INTEGER) AS prev,
         CAST(coalesce(CASE f.field WHEN 'in_leases' THEN c.in_leases WHEN 'in_employees' THEN c.in_employees
              WHEN 'in_sites' THEN c.in_sites ELSE c.datasets_present END, 0) AS INTEGER) AS curr
  FROM (SELECT * FROM matrix2 WHERE submission_id = p.submission_id) c
  FULL OUTER JOIN (SELECT * FROM matrix2 WHERE submission_id = p.other) b ON c.cons_unit = b.cons_unit
  CROSS JOIN (VALUES ('in_leases'), ('in_employees'), ('in_sites'), ('datasets_present')) f(field)
) x
WHERE x.prev <> x.curr
  AND EXISTS (SELECT 1 FROM m WHERE m.submission_id = p.submission_id)
  AND EXISTS (SELECT 1 FROM m WHERE m.submission_id = p.other)
"""

EXTRACT_COVERAGE = STEPS + r"""
SELECT submission_id, dataset, master_total, matched, unknown FROM cov
"""

FTE_BY_COUNTRY = STEPS + r"""
SELECT submission_id, country, count(*) AS employee_rows, sum(admin_ftes) AS admin_ftes,
  sum(service_production_ftes) AS service_production_ftes, sum(legal_ftes) AS legal_ftes, sum(r_and_d_ftes) AS r_and_d_ftes,
  sum(sales_mkt_ftes) AS sales_mkt_ftes,
  sum(admin_ftes + service_production_ftes + legal_ftes + r_and_d_ftes + sales_mkt_ftes) AS fte_total
FROM (SELECT h.submission_id, mk.master_country AS country,
    (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS admin_ftes, (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS service_production_ftes,
    (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS legal_ftes, (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS r_and_d_ftes, (CASE WHEN regexp_full_match(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(h.sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS sales_mkt_ftes
  FROM headcount_rows h JOIN ex x ON x.dataset = 'employees' AND x.submission_id = h.submission_id AND x.row_no = h.row_no
  LEFT JOIN mk ON mk.submission_id = h.submission_id AND mk.cons_unit = x.cons_unit) GROUP BY ALL
"""

HEADER_ALIAS_USAGE = STEPS + r"""
SELECT dataset, field, lower(regexp_replace(coalesce(header, ''), '[^\p{L}\p{N}]', '', 'g')) AS norm_header, source, count(DISTINCT submission_id) AS submissions
FROM chosen GROUP BY ALL
"""

ISSUE_COMMENT_THREADS = STEPS + r"""
SELECT submission_id, rule_id, dataset, record_id,
  row_number() OVER (PARTITION BY submission_id, rule_id, dataset, record_id ORDER BY action_id DESC) AS thread_pos,
  action_id, user_id, comment, acted_at FROM comment_out WHERE reason IS NULL
"""

ISSUE_RESOLUTION_TIMES = STEPS + r"""
SELECT o.submission_id, o.rule_id, o.dataset, o.record_id, o.status_t AS final_status, o.acted_at AS closed_at,
  CAST(trunc((epoch_us(o.acted_at) - epoch_us(s.uploaded_at)) / 1000000.0) AS BIGINT) AS seconds_to_close
FROM status_out o JOIN submissions s USING (submission_id) WHERE o.outcome = 'applied' AND o.status_t IN ('RESOLVED', 'DISMISSED')
"""

ISSUE_STATUS_UPDATES = STEPS + r"""
SELECT action_id, submission_id, rule_id, dataset, record_id, status, issues_affected, outcome FROM status_out
"""

ISSUE_SUMMARY = STEPS + r"""
SELECT submission_id, severity, dataset, count(*) AS count FROM issues GROUP BY ALL
"""

LATEST_RUN = STEPS + r"""
SELECT user_id, max(submission_id) AS submission_id FROM runs GROUP BY user_id
"""

LATEST_SUBMISSION_PER_PERIOD = STEPS + r"""
SELECT user_id, reporting_date, max(submission_id) AS submission_id, count(*) AS resubmissions
FROM submissions WHERE reporting_date IS NOT NULL GROUP BY ALL
"""

LEASE_MIX_BY_FACILITY = STEPS + r"""
SELECT l.submission_id, lower(regexp_replace(coalesce(l.facility_type, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS facility_type, count(*) AS leases,
  count(DISTINCT x.cons_unit) AS units
FROM lease_rows l JOIN ex x ON x.dataset = 'leases' AND x.submission_id = l.submission_id AND x.row_no = l.row_no GROUP BY ALL
"""

LIST_TEMPLATES = STEPS + r"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY template_name) AS list_pos, template_name, created_at FROM tpl
"""

LOAD_RUN_SNAPSHOT = STEPS + r"""
SELECT x.submission_id, x.row_no, x.cons_unit, x.in_leases::BOOLEAN AS in_leases,
  x.in_employees::BOOLEAN AS in_employees, x.in_sites::BOOLEAN AS in_sites, m.country, m.company_name,
  CAST(x.datasets_present AS INTEGER) AS datasets_present
FROM matrix2 x JOIN m USING (submission_id, row_no) WHERE x.submission_id = (SELECT max(submission_id) FROM runs)
"""

LOAD_TEMPLATE_FIELDS = STEPS + r"""
SELECT user_id, template_name, dataset, field, header FROM tpl_fields
"""

MAP_SUBMISSION_COLUMNS = STEPS + r"""
SELECT submission_id, dataset, field, header, col_pos, source, required FROM chosen
"""

MAPPING_PREVIEW = STEPS + r"""
SELECT submission_id, CAST(preview_pos AS INTEGER) AS preview_pos, row_no, cons_unit, country, company_name, cons_unit_name FROM (
  SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY row_no) AS preview_pos FROM (
    SELECT submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cons_unit, regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country, company_name, cons_unit_name FROM entity_master))
WHERE preview_pos <= 20
"""

MASTER_COUNTRY_CONFLICTS = r"""
-- Master codes that one submission lists under two or more countries.
WITH keys AS (
    SELECT submission_id, row_no,
           trim(coalesce(cons_unit, ''), blanks) AS cons_unit, trim(coalesce(country, ''), blanks) AS country
    FROM entity_master, (SELECT string_agg(chr(c::INTEGER), '') AS blanks FROM (
        SELECT unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                      || [8232, 8233, 8239, 8287, 12288]) AS c))
), grouped AS (
    SELECT submission_id, cons_unit, country, count(*) AS master_rows, min(row_no) AS first_row_no
    FROM keys GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY submission_id, cons_unit) AS countries
FROM grouped
QUALIFY countries > 1
"""

MASTER_KEY_VARIANTS = STEPS + r"""
SELECT submission_id, folded_key, cons_unit, master_rows FROM (
  SELECT submission_id, folded_key, cons_unit, count(*) AS master_rows,
         count(*) OVER (PARTITION BY submission_id, folded_key) AS keys
  FROM (SELECT submission_id, cons_unit, lower(regexp_replace(cons_unit, '[\t\n\x0B\f\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g')) AS folded_key FROM m)
  WHERE folded_key <> '' GROUP BY submission_id, folded_key, cons_unit) WHERE keys >= 2
"""

MISSING_REQUIRED_FIELDS = STEPS + r"""
SELECT submission_id, dataset, field FROM missing
"""

NEAREST_MASTER_CODE = STEPS + r"""
SELECT d.submission_id, d.dataset, d.cons_unit AS unknown_code,
  b.cons_unit AS nearest_code, CAST(b.dist AS INTEGER) AS distance
FROM (SELECT DISTINCT submission_id, dataset, cons_unit FROM r_ds WHERE cons_unit <> '') d
LEFT JOIN LATERAL (
  SELECT k.cons_unit, levenshtein(d.cons_unit, k.cons_unit) AS dist
  FROM (SELECT DISTINCT cons_unit FROM m WHERE m.submission_id = d.submission_id AND m.cons_unit <> '') k
  ORDER BY dist, k.cons_unit LIMIT 1) b ON true
"""

NORMALIZE_HEADCOUNT = STEPS + r"""
SELECT submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cons_unit, unit_name AS cons_unit_name,
  (CASE WHEN regexp_full_match(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS admin_ftes, (CASE WHEN regexp_full_match(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS service_production_ftes, (CASE WHEN regexp_full_match(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS legal_ftes,
  (CASE WHEN regexp_full_match(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS r_and_d_ftes, (CASE WHEN regexp_full_match(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS sales_mkt_ftes,
  (CASE WHEN regexp_full_match(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(admin_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(service_production_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(legal_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(rd_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) + (CASE WHEN regexp_full_match(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(regexp_replace(coalesce(sales_mkt_ftes, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END ELSE 0.0 END) AS fte_total
FROM headcount_rows
"""

NORMALIZE_KEYS = STEPS + r"""
SELECT 'consolidation_units' AS dataset, submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cons_unit, regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country FROM entity_master
UNION ALL SELECT 'leases', submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM lease_rows
UNION ALL SELECT 'employees', submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), CAST(NULL AS VARCHAR) FROM headcount_rows
UNION ALL SELECT 'production_sites', submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM site_rows
"""

NORMALIZE_LEASES = STEPS + r"""
SELECT submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cons_unit, regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country, company_code,
  contract_name, regexp_replace(coalesce(start_date, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS start_date, regexp_replace(coalesce(end_date, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS end_date, facility_type FROM lease_rows
"""

NORMALIZE_MASTER = STEPS + r"""
SELECT submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cons_unit, regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country, company_name, cons_unit_name FROM entity_master
"""

NORMALIZE_SITES = STEPS + r"""
SELECT submission_id, row_no, regexp_replace(coalesce(cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cons_unit, regexp_replace(coalesce(country, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country, site_name FROM site_rows
"""

OWNER_OPEN_WORKLOAD = STEPS + r"""
SELECT r.owner, count(*) FILTER (WHERE r.status = 'OPEN') AS open_issues,
  count(*) FILTER (WHERE r.status = 'IN_REVIEW') AS in_review_issues, count(*) FILTER (WHERE i.severity = 'HIGH') AS high_issues
FROM reviewed r JOIN run_issues i USING (submission_id, issue_no)
WHERE r.owner IS NOT NULL AND r.status IN ('OPEN', 'IN_REVIEW') GROUP BY r.owner
"""

PERSISTENT_ISSUES = STEPS + r"""
SELECT submission_id, rule_id, dataset, record_id, CAST(run_seq - start + 1 AS INTEGER) AS streak, first_submission_id FROM (
  SELECT *, min(run_seq) OVER (PARTITION BY user_id, rule_id, dataset, record_id, island) AS start,
            min(submission_id) OVER (PARTITION BY user_id, rule_id, dataset, record_id, island) AS first_submission_id
  FROM (SELECT *, run_seq - row_number() OVER (PARTITION BY user_id, rule_id, dataset, record_id ORDER BY run_seq) AS island
        FROM (SELECT DISTINCT i.submission_id, i.rule_id, i.dataset, i.record_id, s.user_id, s.run_seq
              FROM run_issues i JOIN run_seq s USING (submission_id))))
"""

REMAP_UNIT_CODES = STEPS + r"""
SELECT dataset, submission_id, row_no, raw_code, cons_unit, remapped FROM ex
"""

REPEATED_EXTRACT_ROWS = STEPS + r"""
SELECT 'consolidation_units' AS dataset, submission_id, min(row_no) AS first_row_no, count(*) AS copies FROM entity_master
GROUP BY submission_id, cons_unit, country, company_name, cons_unit_name HAVING count(*) >= 2
UNION ALL SELECT 'leases', submission_id, min(row_no), count(*) FROM lease_rows
GROUP BY submission_id, cons_unit, country, company_code, contract_name, start_date, end_date, facility_type HAVING count(*) >= 2
UNION ALL SELECT 'employees', submission_id, min(row_no), count(*) FROM headcount_rows
GROUP BY submission_id, cons_unit, unit_name, admin_ftes, service_production_ftes, legal_ftes, rd_ftes, sales_mkt_ftes HAVING count(*) >= 2
UNION ALL SELECT 'production_sites', submission_id, min(row_no), count(*) FROM site_rows
GROUP BY submission_id, cons_unit, country, site_name HAVING count(*) >= 2
"""

RESUME_CHECKS_AFTER_STOP = STEPS + r"""
SELECT * FROM run_hdr
"""

REVIEW_ISSUES = STEPS + r"""
SELECT submission_id, issue_no, rule_id, dataset, record_id, status, owner, comments, last_action_at FROM reviewed
"""

RISK_SCORE = STEPS + r"""
SELECT submission_id, issue_points, coverage_points, least(100.0, issue_points + coverage_points) AS risk_score FROM score
"""

RULE_COUNT_SCORECARD = STEPS + r"""
SELECT s.submission_id,
  count(*) FILTER (WHERE rule_id = 'CU_001') AS cu_001, count(*) FILTER (WHERE rule_id = 'DS_001') AS ds_001,
  count(*) FILTER (WHERE rule_id = 'COV_001') AS cov_001, count(*) FILTER (WHERE rule_id = 'EMP_001') AS emp_001,
  count(*) FILTER (WHERE rule_id = 'LEASE_001') AS lease_001, count(*) FILTER (WHERE rule_id = 'SITE_001') AS site_001,
  any_value(least(100.0, sc.issue_points + sc.coverage_points)) AS risk_score
FROM submissions s JOIN score sc USING (submission_id) LEFT JOIN issues i USING (submission_id)
GROUP BY s.submission_id
"""

RULE_DUPLICATE_MASTER = STEPS + r"""
SELECT submission_id, rule_id, severity, dataset, cons_unit, record_id, country, row_no FROM issues WHERE rule_id = 'CU_001'
"""

RULE_LEASE_TYPE_MISSING = STEPS + r"""
SELECT submission_id, rule_id, severity, dataset, cons_unit, record_id, country, row_no FROM issues WHERE rule_id = 'LEASE_001'
"""

RULE_NO_SIGNAL = STEPS + r"""
SELECT submission_id, rule_id, severity, dataset, cons_unit, record_id, country, row_no FROM issues WHERE rule_id = 'COV_001'
"""

RULE_SITE_NAME_MISSING = STEPS + r"""
SELECT submission_id, rule_id, severity, dataset, cons_unit, record_id, country, row_no FROM issues WHERE rule_id = 'SITE_001'
"""

RULE_UNKNOWN_UNIT = STEPS + r"""
SELECT submission_id, rule_id, severity, dataset, cons_unit, record_id, country, row_no FROM issues WHERE rule_id = 'DS_001'
"""

RULE_ZERO_FTE = STEPS + r"""
SELECT submission_id, rule_id, severity, dataset, cons_unit, record_id, country, row_no FROM issues WHERE rule_id = 'EMP_001'
"""

RUN_HISTORY = STEPS + r"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY submission_id DESC) AS INTEGER) AS run_rank,
  submission_id, uploaded_at, reporting_date, filename, master_units, issues_count, risk_score FROM runs
"""

RUN_ISSUE_LIST = STEPS + r"""
SELECT i.submission_id, row_number() OVER (PARTITION BY i.submission_id ORDER BY i.issue_no DESC) AS list_pos,
  i.issue_no, i.severity, i.rule_id,
  CASE i.rule_id WHEN 'CU_001' THEN 'Duplicate unit code in the master'
               WHEN 'DS_001' THEN 'Unit code missing from the master'
               WHEN 'COV_001' THEN 'Master unit without operational data'
               WHEN 'EMP_001' THEN 'Employee row with no positive FTE'
               WHEN 'LEASE_001' THEN 'Lease without facility type'
               ELSE 'Production site without a name' END AS title,
  i.cons_unit, i.dataset, r.status, r.owner
FROM run_issues i JOIN reviewed r USING (submission_id, issue_no)
"""

RUN_METRICS = STEPS + r"""
SELECT submission_id, master_units, issues_count, least(100.0, issue_points + coverage_points) AS risk_score FROM score
"""

SAVE_RUNS = STEPS + r"""
SELECT r.submission_id, t.table_name,
  CASE t.table_name
    WHEN 'consolidation_units' THEN (SELECT count(*) FROM entity_master e WHERE e.submission_id = r.submission_id)
    WHEN 'leases' THEN (SELECT count(*) FROM lease_rows e WHERE e.submission_id = r.submission_id)
    WHEN 'employees' THEN (SELECT count(*) FROM headcount_rows e WHERE e.submission_id = r.submission_id)
    WHEN 'production_sites' THEN (SELECT count(*) FROM site_rows e WHERE e.submission_id = r.submission_id)
    WHEN 'coverage_matrix' THEN (SELECT count(*) FROM entity_master e WHERE e.submission_id = r.submission_id)
    WHEN 'issues' THEN (SELECT count(*) FROM issues i WHERE i.submission_id = r.submission_id)
    ELSE (SELECT count(*) FROM (SELECT DISTINCT severity, dataset FROM issues i WHERE i.submission_id = r.submission_id))
  END AS row_count
FROM runs r CROSS JOIN (VALUES ('consolidation_units'), ('leases'), ('employees'), ('production_sites'),
                               ('coverage_matrix'), ('issues'), ('summary')) t(table_name)
"""

SNAPSHOT_FROM_JSON = STEPS + r"""
SELECT m.submission_id, m.row_no, m.cons_unit, m.country, e.company_name, e.cons_unit_name
FROM m JOIN entity_master e USING (submission_id, row_no) WHERE m.submission_id IN (SELECT submission_id FROM runs)
"""

STALE_CROSSWALK_ENTRIES = STEPS + r"""
SELECT c.user_id, c.f AS from_cons_unit, c.t AS to_cons_unit,
  (SELECT count(*) FROM ex_raw x JOIN submissions s USING (submission_id) WHERE s.user_id = c.user_id AND x.raw_code = c.f) AS used_rows,
  CASE WHEN lr.latest IS NULL THEN NULL
       ELSE EXISTS (SELECT 1 FROM m WHERE m.submission_id = lr.latest AND m.cons_unit = c.t) END AS target_in_latest_master
FROM cw c LEFT JOIN (SELECT user_id, max(submission_id) AS latest FROM runs GROUP BY user_id) lr USING (user_id)
"""

STREAM_CROSSWALK_EDITS = STEPS + r"""
SELECT user_id, f AS from_cons_unit, t AS to_cons_unit, note, seq, created_at
FROM (SELECT DISTINCT seq, user_id, regexp_replace(coalesce(from_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f, regexp_replace(coalesce(to_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, regexp_replace(note, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS note, created_at
      FROM unit_code_edits) e
WHERE f <> '' AND t <> '' QUALIFY row_number() OVER (PARTITION BY user_id, f ORDER BY seq DESC) = 1
"""

STREAM_DAILY_ACTION_COUNTS = STEPS + r"""
SELECT CAST(acted_at AT TIME ZONE 'UTC' AS DATE) AS day, kind, status, count(*) AS actions
FROM acts GROUP BY ALL
"""

STREAM_ISSUE_ACTIONS = STEPS + r"""
SELECT submission_id, rule_id, dataset, record_id,
  arg_max(status_t, action_id) FILTER (WHERE valid_status) AS status,
  CASE WHEN count(*) FILTER (WHERE valid_status) > 0 THEN
    (SELECT a2.owner_t FROM acts2 a2 WHERE a2.action_id = max(a.action_id) FILTER (WHERE a.valid_status) LIMIT 1) END AS owner,
  count(*) FILTER (WHERE counted_comment) AS comments, count(*) AS actions, max(action_id) AS last_action_id
FROM acts2 a GROUP BY submission_id, rule_id, dataset, record_id
"""

STREAM_SUBMISSION_CHECKS = STEPS + r"""
SELECT * FROM run_hdr
"""

SUBMISSION_PROFILE = STEPS + r"""
SELECT s.submission_id,
  (SELECT count(*) FROM entity_master x WHERE x.submission_id = s.submission_id) AS master_rows,
  (SELECT count(*) FROM lease_rows x WHERE x.submission_id = s.submission_id) AS lease_rows,
  (SELECT count(*) FROM headcount_rows x WHERE x.submission_id = s.submission_id) AS headcount_rows,
  (SELECT count(*) FROM site_rows x WHERE x.submission_id = s.submission_id) AS site_rows,
  (SELECT count(*) FROM m WHERE m.submission_id = s.submission_id AND m.cons_unit = '')
  + (SELECT count(*) FROM ex_raw x WHERE x.submission_id = s.submission_id AND x.raw_code = '') AS blank_key_rows,
  CAST((SELECT count(*) FROM bound b WHERE b.submission_id = s.submission_id) AS INTEGER) AS bound_sheets,
  CAST((SELECT count(DISTINCT sheet_pos) FROM sheet_headers h WHERE h.submission_id = s.submission_id) AS INTEGER) AS sheets
FROM submissions s
"""

SUGGEST_COLUMN_MAPPING = STEPS + r"""
SELECT submission_id, dataset, field, header, col_pos FROM sugg
"""

TOP_LEASING_UNITS = STEPS + r"""
SELECT submission_id, CAST(pos AS INTEGER) AS pos, cons_unit, leases, leases / total AS share FROM (
  SELECT submission_id, cons_unit, count(*) AS leases, sum(count(*)) OVER (PARTITION BY submission_id) AS total,
         row_number() OVER (PARTITION BY submission_id ORDER BY count(*) DESC, cons_unit) AS pos
  FROM ex WHERE dataset = 'leases' GROUP BY submission_id, cons_unit) WHERE pos <= 5
"""

UNIT_CODE_ALIAS_GROUPS = r"""
WITH RECURSIVE cwc AS (
  SELECT user_id, f, t FROM (SELECT DISTINCT seq, user_id, regexp_replace(coalesce(from_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f, regexp_replace(coalesce(to_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM unit_code_edits)
  WHERE f <> '' AND t <> '' QUALIFY row_number() OVER (PARTITION BY user_id, f ORDER BY seq DESC) = 1),
edges AS (SELECT user_id, f AS a, t AS b FROM cwc UNION SELECT user_id, t, f FROM cwc),
reach(user_id, node, other) AS (
  SELECT DISTINCT user_id, a, a FROM edges
  UNION
  SELECT r.user_id, r.node, e.b FROM reach r JOIN edges e ON e.user_id = r.user_id AND e.a = r.other
)
SELECT user_id, node AS code, min(other) AS group_code, count(DISTINCT other) AS group_size
FROM reach GROUP BY user_id, node
"""

UNIT_PRESENCE_HISTORY = STEPS + r"""
SELECT k.user_id, k.cons_unit, min(k.submission_id) AS first_submission_id, max(k.submission_id) AS last_submission_id,
  CAST(count(*) AS INTEGER) AS runs_present, CAST(any_value(t.n) AS INTEGER) AS runs_total,
  bool_or(k.submission_id = t.latest) AS in_latest
FROM (SELECT DISTINCT r.user_id, m.submission_id, m.cons_unit FROM m JOIN runs r USING (submission_id)) k
JOIN (SELECT user_id, count(*) AS n, max(submission_id) AS latest FROM runs GROUP BY user_id) t USING (user_id)
GROUP BY k.user_id, k.cons_unit
"""

UNITS_ADDED_REMOVED = STEPS + r"""
SELECT p.submission_id, p.other AS previous_submission_id, k.cons_unit, 'added' AS change
FROM prev_pairs p JOIN (SELECT DISTINCT submission_id, cons_unit FROM m) k ON k.submission_id = p.submission_id
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.submission_id = p.other AND m.cons_unit = k.cons_unit)
UNION ALL
SELECT p.submission_id, p.other, k.cons_unit, 'removed'
FROM prev_pairs p JOIN (SELECT DISTINCT submission_id, cons_unit FROM m) k ON k.submission_id = p.other
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.submission_id = p.submission_id AND m.cons_unit = k.cons_unit)
"""

UNKNOWN_CODES_RANKED = STEPS + r"""
SELECT user_id, code, submissions, extract_rows, last_submission_id,
  row_number() OVER (PARTITION BY user_id ORDER BY submissions DESC, extract_rows DESC, code) AS code_rank FROM (
  SELECT s.user_id, d.cons_unit AS code, count(DISTINCT d.submission_id) AS submissions,
    sum((SELECT count(*) FROM ex WHERE ex.submission_id = d.submission_id AND ex.cons_unit = d.cons_unit)) AS extract_rows,
    max(d.submission_id) AS last_submission_id
  FROM (SELECT DISTINCT submission_id, cons_unit FROM r_ds) d JOIN submissions s USING (submission_id) GROUP BY ALL)
"""

UNMATCHED_HEADERS = STEPS + r"""
SELECT bh.submission_id, bh.dataset, bh.col_pos, bh.header FROM bh
WHERE bh.header <> '' AND NOT EXISTS (SELECT 1 FROM chosen c WHERE c.submission_id = bh.submission_id
  AND c.dataset = bh.dataset AND c.col_pos = bh.col_pos)
"""

UPSERT_CROSSWALK = STEPS + r"""
SELECT user_id, f AS from_cons_unit, t AS to_cons_unit, note, seq, created_at
FROM (SELECT DISTINCT seq, user_id, regexp_replace(coalesce(from_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS f, regexp_replace(coalesce(to_cons_unit, ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t, regexp_replace(note, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS note, created_at
      FROM unit_code_edits) e
WHERE f <> '' AND t <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, f ORDER BY seq DESC) = 1
"""

UPSERT_TEMPLATES = STEPS + r"""
SELECT user_id, template_name, mapping_json, seq, created_at FROM tpl
"""

SCOPE_BY_PERIOD = STEPS + r""",
counted AS (
  SELECT user_id, reporting_date, max(submission_id) AS submission_id FROM runs
  WHERE reporting_date IS NOT NULL GROUP BY ALL
),
terms AS (
""" + LEASE_DAYS + r"""
),
facts AS (
  SELECT submission_id, master_country AS country, 1 AS units, 0.0::DOUBLE AS fte, 0 AS sites, 0 AS in_force, 0 AS unclear FROM mk
  UNION ALL
  SELECT x.submission_id, mk.master_country, 0, coalesce(e.fte_total, 0), (x.dataset = 'production_sites')::INT,
    coalesce(c.reporting_date BETWEEN t.start_day AND t.end_day, false)::INT,
    (x.dataset = 'leases' AND (t.start_day IS NULL OR t.end_day IS NULL))::INT
  FROM ex x JOIN counted c USING (submission_id) LEFT JOIN mk USING (submission_id, cons_unit)
  LEFT JOIN emp e ON x.dataset = 'employees' AND e.submission_id = x.submission_id AND e.row_no = x.row_no
  LEFT JOIN terms t ON x.dataset = 'leases' AND t.submission_id = x.submission_id AND t.row_no = x.row_no
)
SELECT c.user_id, c.reporting_date, f.country, c.submission_id, sum(f.units)::BIGINT AS units, sum(f.fte) AS fte_total,
  sum(f.sites)::BIGINT AS sites, sum(f.in_force)::BIGINT AS leases_in_force, sum(f.unclear)::BIGINT AS leases_unclear
FROM counted c JOIN facts f USING (submission_id) GROUP BY ALL
"""

LEASES_DROPPED_EARLY = STEPS + r""",
terms AS (
""" + LEASE_DAYS + r"""
),
held AS (
  SELECT x.submission_id, x.cons_unit, t.contract_name, max(t.end_day) AS end_day
  FROM ex x JOIN terms t USING (submission_id, row_no) WHERE x.dataset = 'leases' AND t.contract_name <> '' GROUP BY ALL
)
SELECT p.submission_id, p.other AS previous_submission_id, h.cons_unit, h.contract_name, h.end_day,
  EXISTS (SELECT 1 FROM held n WHERE n.submission_id = p.submission_id AND n.contract_name = h.contract_name) AS in_other_unit
FROM prev_pairs p JOIN submissions s USING (submission_id) JOIN held h ON h.submission_id = p.other
WHERE h.end_day >= s.reporting_date AND EXISTS (SELECT 1 FROM lease_rows l WHERE l.submission_id = p.submission_id)
  AND NOT EXISTS (SELECT 1 FROM held n WHERE n.submission_id = p.submission_id AND n.cons_unit = h.cons_unit
                  AND n.contract_name = h.contract_name)
"""

UNIT_DETAIL_HISTORY = STEPS + r""",
listed AS (
  SELECT q.user_id, q.run_seq, m.cons_unit, arg_min({'country': m.country, 'company_name': m.company_name}, m.row_no) AS d
  FROM m JOIN run_seq q USING (submission_id) GROUP BY ALL
),
marked AS (
  SELECT *, (run_seq - 1 IS DISTINCT FROM lag(run_seq) OVER u OR d.country IS DISTINCT FROM lag(d.country) OVER u
             OR d.company_name IS DISTINCT FROM lag(d.company_name) OVER u)::INT AS starts
  FROM listed WINDOW u AS (PARTITION BY user_id, cons_unit ORDER BY run_seq)
),
versions AS (
  SELECT user_id, cons_unit, min(run_seq) AS a, max(run_seq) AS b, count(*) AS runs, arg_min(d, run_seq) AS d
  FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id, cons_unit ORDER BY run_seq) AS version FROM marked)
  GROUP BY user_id, cons_unit, version
)
SELECT v.user_id, v.cons_unit, f.submission_id AS from_submission_id, e.submission_id AS ended_by_submission_id,
  fs.uploaded_at AS valid_from, es.uploaded_at AS valid_to, v.d.country AS country, v.d.company_name AS company_name, v.runs
FROM versions v JOIN run_seq f ON f.user_id = v.user_id AND f.run_seq = v.a JOIN submissions fs ON fs.submission_id = f.submission_id
LEFT JOIN run_seq e ON e.user_id = v.user_id AND e.run_seq = v.b + 1 LEFT JOIN submissions es ON es.submission_id = e.submission_id
"""

CROSSWALK_PROPOSALS = STEPS + r""",
blanks AS (SELECT """ + BLANKS + r""" AS blanks),
unknown AS (
  SELECT x.*, s.user_id FROM ex x JOIN submissions s USING (submission_id)
  WHERE NOT EXISTS (SELECT 1 FROM mk WHERE mk.submission_id = x.submission_id AND mk.cons_unit = x.cons_unit)
),
names AS (
  SELECT submission_id, name, min(code) AS code FROM (
    SELECT submission_id, trim(coalesce(cons_unit, ''), blanks) AS code,
           unnest([lower(trim(coalesce(company_name, ''), blanks)), lower(trim(coalesce(cons_unit_name, ''), blanks))]) AS name
    FROM entity_master, blanks)
  WHERE name <> '' GROUP BY submission_id, name HAVING count(DISTINCT code) = 1
),
entries AS (
  SELECT u.user_id, u.raw_code, n.code, count(*) AS matching_rows
  FROM unknown u JOIN headcount_rows h USING (submission_id, row_no), blanks
  JOIN names n ON n.submission_id = u.submission_id AND n.name = lower(trim(coalesce(h.unit_name, ''), blanks))
  WHERE u.dataset = 'employees' AND u.raw_code <> '' AND n.code <> ''
    AND NOT EXISTS (SELECT 1 FROM mk JOIN submissions s USING (submission_id) WHERE s.user_id = u.user_id AND mk.cons_unit = u.raw_code)
  GROUP BY ALL
)
SELECT e.user_id, e.raw_code AS from_cons_unit, e.code AS to_cons_unit, e.matching_rows,
  (SELECT count(*) FROM unknown u JOIN mk ON mk.submission_id = u.submission_id AND mk.cons_unit = e.code
   WHERE u.user_id = e.user_id AND u.raw_code = e.raw_code) AS fixed_rows
FROM entries e
"""


def reference_sql() -> dict[str, str]:
    """Map of job name to its SQL."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and name not in ("STEPS", "BLANKS", "LEASE_DAYS")}
