-- Study population of the non-vaccinated versus catch-up comparison.
WITH p AS (
  SELECT *, coalesce(try_strptime(dob_census, '%Y-%m-%d'),
                     try_strptime(dob_census, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(dob_census, '%Y-%m-%dT%H:%M:%S.%g'))::DATE AS dob
  FROM census_deaths
)
SELECT final_nhs_number, dob AS dob_census, substr(region_code_census, 1, 1) AS country,
       dod_deaths, ageinyrs_deaths
FROM p
WHERE uresindpuk11_census = '1' AND cen_pr_flag = '1' AND region_code_census LIKE 'E%'
  AND sex_census = '2' AND dob BETWEEN DATE '1987-09-01' AND DATE '1992-08-31'
  AND (dod_deaths IS NULL OR ageinyrs_deaths >= 23)
