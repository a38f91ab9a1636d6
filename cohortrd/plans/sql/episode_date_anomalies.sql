-- Inpatient rows with missing, reversed or pre-birth dates.
WITH d AS (SELECT final_nhs_number, coalesce(try_strptime(dob_census, '%Y-%m-%d'),
                  try_strptime(dob_census, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(dob_census, '%Y-%m-%dT%H:%M:%S.%g'))::DATE AS dob FROM census_deaths)
SELECT a.epikey, a.newnhsno, a.epistart, a.epiend, x.anomaly
FROM apc_episodes a LEFT JOIN d ON d.final_nhs_number = a.newnhsno
CROSS JOIN (VALUES ('missing_start'), ('missing_end'), ('end_before_start'), ('before_birth')) x(anomaly)
WHERE (x.anomaly = 'missing_start' AND a.epistart IS NULL)
   OR (x.anomaly = 'missing_end' AND a.epiend IS NULL)
   OR (x.anomaly = 'end_before_start' AND a.epiend < a.epistart)
   OR (x.anomaly = 'before_birth' AND a.epistart < d.dob)
