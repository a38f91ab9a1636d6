-- Episodes and patients per listed code, setting and year.
WITH codes AS (
  SELECT DISTINCT trim(name) AS name, upper(trim(code)) AS code FROM diagnosis_code_list
  WHERE trim(name) <> '' AND regexp_full_match(upper(trim(code)), '[A-Z][0-9]{2}[0-9X]?')
),
src AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT newnhsno, epistart AS start_date, epiend AS end_date, epikey AS episode_identifier,
           'APC' AS setting, fyear, procode, [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12, diag_4_13, diag_4_14, diag_4_15, diag_4_16, diag_4_17, diag_4_18, diag_4_19, diag_4_20] AS diags
    FROM apc_episodes WHERE newnhsno IS NOT NULL AND trim(newnhsno) <> ''
    UNION ALL
    SELECT newnhsno, apptdate, apptdate, attendkey, 'OP', fyear, procode, [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12]
    FROM op_appointments WHERE newnhsno IS NOT NULL AND trim(newnhsno) <> ''
  )
)
SELECT c.name, c.code, g.setting, g.fyear, coalesce(k.episodes, 0) AS episodes, coalesce(k.persons, 0) AS persons
FROM codes c CROSS JOIN (SELECT DISTINCT setting, fyear FROM src) g
LEFT JOIN (
  SELECT code, setting, fyear, count(*) AS episodes, count(DISTINCT newnhsno) AS persons FROM (
    SELECT DISTINCT s.rid, s.newnhsno, s.setting, s.fyear, substr(upper(trim(u.d)), 1, 4) AS code
    FROM src s JOIN (SELECT rid, unnest(diags) AS d FROM src) u USING (rid)
  ) WHERE code IN (SELECT code FROM codes) GROUP BY ALL
) k ON k.code = c.code AND k.setting = g.setting AND k.fyear = g.fyear
