-- Per death and code stem: mention flag and number of matching fields.
SELECT final_nhs_number, prefix, CASE WHEN positions > 0 THEN 1 ELSE 0 END AS flag, positions FROM (
  SELECT final_nhs_number, p.prefix,
    len(list_filter([fic10und_deaths, fic10men1_deaths, fic10men2_deaths, fic10men3_deaths, fic10men4_deaths, fic10men5_deaths, fic10men6_deaths, fic10men7_deaths, fic10men8_deaths, fic10men9_deaths, fic10men10_deaths, fic10men11_deaths, fic10men12_deaths, fic10men13_deaths, fic10men14_deaths, fic10men15_deaths], lambda x: starts_with(upper(trim(x)), p.prefix)))::INTEGER AS positions
  FROM census_deaths CROSS JOIN (VALUES ('C53'), ('C21')) p(prefix) WHERE dod_deaths IS NOT NULL
)
