WITH codes AS (
    SELECT upper(trim(name)) AS name, list(upper(trim(code))) AS listed FROM diagnosis_code_list GROUP BY ALL
), episodes AS (
    SELECT 'APC' AS setting, epikey AS episode_identifier, newnhsno, epistart AS start_date, epiend AS end_date, fyear,
        [substr(upper(trim(d)), 1, 4) FOR d IN [
            diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10,
            diag_4_11, diag_4_12, diag_4_13, diag_4_14, diag_4_15, diag_4_16, diag_4_17, diag_4_18, diag_4_19, diag_4_20]] AS diags
    FROM apc_episodes
    UNION ALL
    SELECT 'OP', attendkey, newnhsno, apptdate, apptdate, fyear,
        [substr(upper(trim(d)), 1, 4) FOR d IN [
            diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12]]
    FROM op_appointments
), flagged AS (
    SELECT setting, episode_identifier, newnhsno, start_date, end_date, fyear,
        CAST(coalesce(list_has_any(diags, (SELECT listed FROM codes WHERE name = 'CERVICAL_CANCER')), false) AS INTEGER) AS cervical_cancer_flag,
        CAST(coalesce(list_has_any(diags, (SELECT listed FROM codes WHERE name = 'CERVICAL_DYSPLASIA')), false) AS INTEGER) AS cervical_dysplasia_flag,
        CAST(coalesce(list_has_any(diags, (SELECT listed FROM codes WHERE name = 'ANAL_CANCER')), false) AS INTEGER) AS anal_cancer_flag,
        CAST(coalesce(list_has_any(diags, (SELECT listed FROM codes WHERE name = 'MATERNAL_CARE_ABNORMALITIES_OF_CERVIX')), false) AS INTEGER) AS maternal_cervix_flag
    FROM episodes WHERE fyear BETWEEN 2009 AND 2023 AND trim(newnhsno) <> ''
), placed AS (
    SELECT *, rank() OVER (PARTITION BY setting, episode_identifier ORDER BY fyear DESC, end_date DESC NULLS LAST) AS place
    FROM flagged
), differing AS (
    SELECT setting, episode_identifier, count(*) AS states FROM (
        SELECT DISTINCT * EXCLUDE (fyear) FROM flagged
    ) GROUP BY ALL
)
SELECT setting, episode_identifier, max(newnhsno) AS newnhsno, max(start_date) AS start_date, max(end_date) AS end_date, max(fyear) AS fyear,
    max(cervical_cancer_flag) AS cervical_cancer_flag, max(cervical_dysplasia_flag) AS cervical_dysplasia_flag,
    max(anal_cancer_flag) AS anal_cancer_flag, max(maternal_cervix_flag) AS maternal_cervix_flag,
    CAST(any_value(states) > 1 AS INTEGER) AS revised
FROM placed JOIN differing USING (setting, episode_identifier)
WHERE place = 1
GROUP BY setting, episode_identifier
