WITH records AS (
    SELECT 'APC' AS setting, fyear, newnhsno, epistart AS day, sex, startage FROM apc_episodes
    UNION ALL SELECT 'OP', fyear, newnhsno, apptdate, NULL, NULL FROM op_appointments
    UNION ALL SELECT 'AE', fyear, newnhsno, arrivaldate, NULL, NULL FROM ae_attendances
), linked AS (
    SELECT r.*, sex_census, dod_deaths, try_cast(substr(dob_census, 1, 10) AS DATE) AS dob
    FROM records r JOIN census_deaths ON newnhsno = final_nhs_number
), judged AS (
    SELECT setting, fyear, 'sex' AS conflict, sex <> sex_census AS conflicting FROM linked WHERE sex IN ('1', '2')
    UNION ALL SELECT setting, fyear, 'age', abs(startage - floor((day - dob) / 365.25)) > 1 FROM linked
    UNION ALL SELECT setting, fyear, 'before_birth', day < dob FROM linked
    UNION ALL SELECT setting, fyear, 'after_death', day > dod_deaths FROM linked
)
SELECT setting, fyear, conflict, count(*) AS checked, count(*) FILTER (conflicting) AS conflicting,
    count(*) FILTER (conflicting) / count(*) AS share
FROM judged WHERE conflicting IS NOT NULL GROUP BY ALL
