-- Source rows set aside for a null or blank patient id.
WITH src AS (
  SELECT 'APC' AS setting, epikey AS episode_identifier, fyear, newnhsno FROM apc_episodes
  UNION ALL SELECT 'OP', attendkey, fyear, newnhsno FROM op_appointments
  UNION ALL SELECT 'AE', aekey, fyear, newnhsno FROM ae_attendances
)
SELECT setting, episode_identifier, fyear,
       CASE WHEN newnhsno IS NULL THEN 'null_id' ELSE 'blank_id' END AS reason
FROM src WHERE newnhsno IS NULL OR trim(newnhsno) = ''
