-- Coverage of the death records.
SELECT min(dor_deaths) AS min_dor, min(dod_deaths) AS min_dod,
       max(dor_deaths) AS max_dor, max(dod_deaths) AS max_dod,
       count(dod_deaths) AS deaths,
       count(*) FILTER (WHERE dor_deaths < dod_deaths) AS registered_before_death
FROM census_deaths
