WITH windows (comparison, born_from, born_to, start_age) AS (VALUES
    ('non_cohort_vs_catch_up', DATE '1987-09-01', DATE '1992-08-31', 23),
    ('routine_vs_catch_up', DATE '1992-09-01', DATE '1997-08-31', 19)
), seen AS (
    SELECT newnhsno FROM apc_episodes WHERE fyear BETWEEN 2009 AND 2023
    UNION SELECT newnhsno FROM op_appointments WHERE fyear BETWEEN 2009 AND 2023
), passed AS (
    SELECT w.comparison,
        coalesce(uresindpuk11_census = '1' AND cen_pr_flag = '1', false) AS s1,
        s1 AND coalesce(region_code_census LIKE 'E%', false) AS s2,
        s2 AND coalesce(sex_census = '2', false) AS s3,
        s3 AND coalesce(try_cast(substr(dob_census, 1, 10) AS DATE) BETWEEN born_from AND born_to, false) AS s4,
        s4 AND coalesce(dod_deaths IS NULL OR ageinyrs_deaths >= start_age, false) AS s5,
        s5 AND final_nhs_number IN (SELECT newnhsno FROM seen WHERE newnhsno IS NOT NULL) AS s6
    FROM windows w CROSS JOIN census_deaths
), counted AS (
    SELECT comparison, unnest([
        {step: 0, rule: 'census', persons: count(*)},
        {step: 1, rule: 'usual_resident_enumerated', persons: count(*) FILTER (s1)},
        {step: 2, rule: 'england', persons: count(*) FILTER (s2)},
        {step: 3, rule: 'female', persons: count(*) FILTER (s3)},
        {step: 4, rule: 'birth_window', persons: count(*) FILTER (s4)},
        {step: 5, rule: 'alive_at_start', persons: count(*) FILTER (s5)},
        {step: 6, rule: 'has_episode', persons: count(*) FILTER (s6)}
    ], recursive := true)
    FROM passed GROUP BY comparison
)
SELECT comparison, step, rule, persons,
    coalesce(lag(persons) OVER (PARTITION BY comparison ORDER BY step) - persons, 0) AS removed
FROM counted
