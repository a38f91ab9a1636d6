-- Flagged inpatient and outpatient episodes of 2009-2023.
WITH codes AS (
  SELECT DISTINCT trim(name) AS name, upper(trim(code)) AS code FROM diagnosis_code_list
  WHERE trim(name) <> '' AND regexp_full_match(upper(trim(code)), '[A-Z][0-9]{2}[0-9X]?')
),
src AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT newnhsno, epistart AS start_date, epiend AS end_date, epikey AS episode_identifier,
           'APC' AS setting, [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12, diag_4_13, diag_4_14, diag_4_15, diag_4_16, diag_4_17, diag_4_18, diag_4_19, diag_4_20] AS diags
    FROM apc_episodes WHERE fyear BETWEEN 2009 AND 2023 AND newnhsno IS NOT NULL AND trim(newnhsno) <> ''
    UNION ALL
    SELECT newnhsno, apptdate, apptdate, attendkey, 'OP', [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12]
    FROM op_appointments WHERE fyear BETWEEN 2009 AND 2023 AND newnhsno IS NOT NULL AND trim(newnhsno) <> ''
  )
),
hits AS (
  SELECT u.rid,
         max(CASE WHEN c.name = 'CERVICAL_CANCER' THEN 1 ELSE 0 END) AS can,
         max(CASE WHEN c.name = 'CERVICAL_DYSPLASIA' THEN 1 ELSE 0 END) AS dysp,
         max(CASE WHEN c.name = 'ANAL_CANCER' THEN 1 ELSE 0 END) AS anal,
         max(CASE WHEN c.name = 'MATERNAL_CARE_ABNORMALITIES_OF_CERVIX' THEN 1 ELSE 0 END) AS mat
  FROM (SELECT rid, unnest(diags) AS d FROM src) u
  JOIN codes c ON substr(upper(trim(u.d)), 1, 4) = c.code
  GROUP BY u.rid
),
extract AS (
  SELECT s.newnhsno, s.start_date, s.end_date, s.episode_identifier, s.setting,
         coalesce(h.can, 0) AS cervical_cancer_flag, coalesce(h.dysp, 0) AS cervical_dysplasia_flag,
         coalesce(h.anal, 0) AS anal_cancer_flag, coalesce(h.mat, 0) AS maternal_cervix_flag
  FROM src s LEFT JOIN hits h USING (rid)
)
SELECT * FROM extract
