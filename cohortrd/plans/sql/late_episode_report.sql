-- Rows filed under a later financial year than their start date's.
WITH src AS (
  SELECT 'APC' AS setting, fyear, epistart AS d FROM apc_episodes
  UNION ALL SELECT 'OP', fyear, apptdate FROM op_appointments
  UNION ALL SELECT 'AE', fyear, arrivaldate FROM ae_attendances
)
SELECT setting, fyear, count(*) AS rows,
       count(*) FILTER (WHERE fyear > CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END) AS late,
       count(*) FILTER (WHERE fyear > CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END) / count(*) AS share_late
FROM src WHERE d IS NOT NULL GROUP BY setting, fyear
