-- Uptake per cohort and definition, percent converted to a fraction.
SELECT cohort, 1 AS definition, vaccinationrate_1 / 100.0 AS uptake FROM cohort_uptake
UNION ALL
SELECT cohort, 2 AS definition, vaccination_rate_2 / 100.0 AS uptake FROM cohort_uptake
UNION ALL
SELECT cohort, 3 AS definition, vaccination_rate_3 / 100.0 AS uptake FROM cohort_uptake
