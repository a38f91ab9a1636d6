-- Share of episodes whose patient id matches a census person.
WITH src AS (
  SELECT 'APC' AS setting, fyear, newnhsno FROM apc_episodes
  UNION ALL SELECT 'OP', fyear, newnhsno FROM op_appointments
  UNION ALL SELECT 'AE', fyear, newnhsno FROM ae_attendances
)
SELECT setting, fyear, count(*) AS episodes,
       count(*) FILTER (WHERE newnhsno IN (SELECT final_nhs_number FROM census_deaths)
                        AND trim(newnhsno) <> '') AS linked,
       count(*) FILTER (WHERE newnhsno IS NULL OR trim(newnhsno) = '') AS blank_ids,
       count(*) FILTER (WHERE newnhsno IN (SELECT final_nhs_number FROM census_deaths)
                        AND trim(newnhsno) <> '') / count(*) AS link_rate
FROM src GROUP BY setting, fyear
