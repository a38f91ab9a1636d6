-- Episode rows and distinct keys per patient id, setting and year.
SELECT newnhsno, setting, fyear, count(*) AS episodes, count(DISTINCT k) AS distinct_keys FROM (
  SELECT newnhsno, 'APC' AS setting, fyear, epikey AS k FROM apc_episodes
  UNION ALL SELECT newnhsno, 'OP', fyear, attendkey FROM op_appointments
  UNION ALL SELECT newnhsno, 'AE', fyear, aekey FROM ae_attendances
) WHERE newnhsno IS NOT NULL AND trim(newnhsno) <> '' GROUP BY ALL
