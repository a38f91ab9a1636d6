-- Cause class of every census row, exact three-character matching.
SELECT final_nhs_number, CASE WHEN dod_deaths IS NULL THEN 0 ELSE 1 END AS death,
  substr(upper(trim(fic10und_deaths)), 1, 3) AS underlying_code,
  CASE WHEN dod_deaths IS NULL THEN 'Alive'
       WHEN substr(upper(trim(fic10und_deaths)), 1, 3) IN (SELECT upper(trim(code)) FROM cancer_codes) THEN 'Death: Cancer'
       ELSE 'Death: Other' END AS cause_death
FROM census_deaths
