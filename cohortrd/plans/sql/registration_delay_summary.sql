-- Days from death to registration per year of death.
SELECT year(dod_deaths) AS death_year, count(*) AS deaths,
  quantile_disc(date_diff('day', dod_deaths, dor_deaths), 0.5)::INTEGER AS median_delay,
  max(date_diff('day', dod_deaths, dor_deaths))::INTEGER AS max_delay,
  count(*) FILTER (WHERE date_diff('day', dod_deaths, dor_deaths) > 365) AS over_365
FROM census_deaths WHERE dod_deaths IS NOT NULL AND dor_deaths IS NOT NULL GROUP BY ALL
