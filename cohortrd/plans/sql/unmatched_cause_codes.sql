-- Underlying-cause stems of deaths with no exact cancer-list entry.
SELECT underlying_code, count(*) AS deaths,
  coalesce(underlying_code IN (SELECT substr(upper(trim(code)), 1, 3) FROM cancer_codes), false) AS prefix_matches
FROM (SELECT substr(upper(trim(fic10und_deaths)), 1, 3) AS underlying_code FROM census_deaths WHERE dod_deaths IS NOT NULL)
WHERE underlying_code IS NULL OR underlying_code NOT IN (SELECT upper(trim(code)) FROM cancer_codes WHERE code IS NOT NULL)
GROUP BY underlying_code
