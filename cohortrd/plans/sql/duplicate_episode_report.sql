-- Episode identifiers with several source rows.
SELECT setting, episode_identifier, copies, versions, CASE WHEN versions = 1 THEN 'exact' ELSE 'revised' END AS kind FROM (
  SELECT 'APC' AS setting, epikey AS episode_identifier, count(*) AS copies, count(DISTINCT a) AS versions
  FROM apc_episodes a GROUP BY epikey HAVING count(*) > 1
  UNION ALL
  SELECT 'OP', attendkey, count(*), count(DISTINCT o) FROM op_appointments o GROUP BY attendkey HAVING count(*) > 1
  UNION ALL
  SELECT 'AE', aekey, count(*), count(DISTINCT e) FROM ae_attendances e GROUP BY aekey HAVING count(*) > 1
)
