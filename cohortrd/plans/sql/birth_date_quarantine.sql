-- Unreadable birth dates and dates disagreeing with their parts.
WITH d AS (SELECT *, coalesce(try_strptime(dob_census, '%Y-%m-%d'),
                  try_strptime(dob_census, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(dob_census, '%Y-%m-%dT%H:%M:%S.%g'))::DATE AS dob FROM census_deaths)
SELECT final_nhs_number, dob_census AS dob_text, dob AS parsed_dob,
  CASE WHEN dob IS NULL THEN 'unparseable' ELSE 'parts_mismatch' END AS reason
FROM d WHERE dob IS NULL OR NOT coalesce(year(dob) = dob_year_census AND month(dob) = dob_month_census
                                          AND day(dob) = dob_day_census, false)
