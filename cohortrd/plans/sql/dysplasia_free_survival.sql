-- Person by person: every person is compared with every day on which somebody of the cohort is diagnosed.
WITH windows (analysis, born_from, born_to, lo, hi) AS (VALUES
    ('Non-vaccinated versus catch-up vaccination', DATE '1987-09-01', DATE '1992-08-31', 23, 30),
    ('Catch-up versus routine vaccination', DATE '1992-09-01', DATE '1997-08-31', 19, 25)
), bands (cohort, born_from, born_to) AS (VALUES
    ('Non-Cohort C', DATE '1987-09-01', DATE '1988-08-31'), ('Non-Cohort B', DATE '1988-09-01', DATE '1989-08-31'),
    ('Non-Cohort A', DATE '1989-09-01', DATE '1990-08-31'), ('Cohort 2', DATE '1990-09-01', DATE '1991-08-31'),
    ('Cohort 3', DATE '1991-09-01', DATE '1992-08-31'), ('Cohort 4', DATE '1992-09-01', DATE '1993-08-31'),
    ('Cohort 5', DATE '1993-09-01', DATE '1994-08-31'), ('Cohort 6', DATE '1994-09-01', DATE '1995-08-31'),
    ('Cohort 1', DATE '1995-09-01', DATE '1996-08-31'), ('Cohort 7', DATE '1996-09-01', DATE '1997-08-31')
), persons AS (
    SELECT c.final_nhs_number AS id, w.analysis, b.cohort, w.lo, w.hi, CAST(substr(c.dob_census, 1, 10) AS DATE) AS dob,
        least(coalesce(c.dod_deaths, DATE '2024-03-31'), DATE '2024-03-31') AS last_day
    FROM census_deaths c
    JOIN windows w ON try_cast(substr(c.dob_census, 1, 10) AS DATE) BETWEEN w.born_from AND w.born_to
    JOIN bands b ON try_cast(substr(c.dob_census, 1, 10) AS DATE) BETWEEN b.born_from AND b.born_to
    WHERE uresindpuk11_census = '1' AND cen_pr_flag = '1' AND region_code_census LIKE 'E%' AND sex_census = '2'
        AND (dod_deaths IS NULL OR ageinyrs_deaths >= w.lo)
), codes AS (
    SELECT upper(trim(code)) AS code FROM diagnosis_code_list WHERE upper(trim(name)) = 'CERVICAL_DYSPLASIA'
), diagnosed AS (
    SELECT newnhsno AS id, epistart AS day FROM apc_episodes
    WHERE fyear BETWEEN 2009 AND 2023 AND list_has_any((SELECT list(code) FROM codes), [substr(upper(trim(d)), 1, 4) FOR d IN [
        diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10,
        diag_4_11, diag_4_12, diag_4_13, diag_4_14, diag_4_15, diag_4_16, diag_4_17, diag_4_18, diag_4_19, diag_4_20]])
    UNION ALL
    SELECT newnhsno, apptdate FROM op_appointments
    WHERE fyear BETWEEN 2009 AND 2023 AND list_has_any((SELECT list(code) FROM codes), [substr(upper(trim(d)), 1, 4) FOR d IN [
        diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12]])
), firsts AS (
    SELECT id, min((day - dob) / 365.25) AS event_age FROM persons JOIN diagnosed USING (id)
    WHERE (day - dob) / 365.25 >= lo AND (day - dob) / 365.25 < hi AND day <= last_day
    GROUP BY id
), observed AS (
    SELECT analysis, cohort, lo, hi, event_age, coalesce(event_age, least((last_day - dob) / 365.25, hi)) AS end_age
    FROM persons LEFT JOIN firsts USING (id)
    WHERE coalesce(event_age, least((last_day - dob) / 365.25, hi)) >= lo
), steps AS (
    SELECT e.analysis, e.cohort, e.event_age, 1 - e.n / count(*) AS remaining
    FROM (SELECT analysis, cohort, event_age, count(*) AS n FROM observed WHERE event_age IS NOT NULL GROUP BY ALL) e
    JOIN observed o ON o.analysis = e.analysis AND o.cohort = e.cohort AND o.end_age >= e.event_age
    GROUP BY e.analysis, e.cohort, e.event_age, e.n
), ages AS (
    SELECT DISTINCT analysis, cohort, CAST(unnest(range(lo, hi)) AS INTEGER) AS age FROM observed
)
SELECT a.analysis, a.cohort, a.age,
    count(*) FILTER (end_age >= a.age) AS at_risk,
    count(*) FILTER (event_age >= a.age AND event_age < a.age + 1) AS events,
    sum(greatest(least(end_age, a.age + 1) - a.age, 0)) AS person_years,
    CASE WHEN count(*) FILTER (end_age >= a.age) > 0 THEN
        coalesce((SELECT product(remaining) FROM steps s WHERE s.analysis = a.analysis AND s.cohort = a.cohort AND s.event_age < a.age + 1), 1)
    END AS survival
FROM ages a JOIN observed o ON o.analysis = a.analysis AND o.cohort = a.cohort
GROUP BY a.analysis, a.cohort, a.age
