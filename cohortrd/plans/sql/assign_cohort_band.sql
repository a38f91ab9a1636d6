-- Cohort band of every census person under both band schemes.
WITH d AS (SELECT final_nhs_number, coalesce(try_strptime(dob_census, '%Y-%m-%d'),
                  try_strptime(dob_census, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(dob_census, '%Y-%m-%dT%H:%M:%S.%g'))::DATE AS dob FROM census_deaths)
SELECT final_nhs_number, 'non_cohort_vs_catch_up' AS comparison, CASE
      WHEN dob BETWEEN DATE '1987-09-01' AND DATE '1988-08-31' THEN 'Non-Cohort C'
      WHEN dob BETWEEN DATE '1988-09-01' AND DATE '1989-08-31' THEN 'Non-Cohort B'
      WHEN dob BETWEEN DATE '1989-09-01' AND DATE '1990-08-31' THEN 'Non-Cohort A'
      WHEN dob BETWEEN DATE '1990-09-01' AND DATE '1991-08-31' THEN 'Cohort 2'
      WHEN dob BETWEEN DATE '1991-09-01' AND DATE '1992-08-31' THEN 'Cohort 3'
    END AS cohort FROM d
UNION ALL
SELECT final_nhs_number, 'routine_vs_catch_up', CASE
      WHEN dob BETWEEN DATE '1992-09-01' AND DATE '1993-08-31' THEN 'Cohort 4'
      WHEN dob BETWEEN DATE '1993-09-01' AND DATE '1994-08-31' THEN 'Cohort 5'
      WHEN dob BETWEEN DATE '1994-09-01' AND DATE '1995-08-31' THEN 'Cohort 6'
      WHEN dob BETWEEN DATE '1995-09-01' AND DATE '1996-08-31' THEN 'Cohort 1'
      WHEN dob BETWEEN DATE '1996-09-01' AND DATE '1997-08-31' THEN 'Cohort 7'
      WHEN dob BETWEEN DATE '1997-09-01' AND DATE '1998-08-31' THEN 'Cohort 8'
    END FROM d
