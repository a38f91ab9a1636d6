WITH codes AS (
    SELECT upper(trim(name)) AS name, upper(trim(code)) AS code FROM diagnosis_code_list
), episodes AS (
    SELECT newnhsno, epikey, procode, epistart AS first_day, greatest(epistart, coalesce(epiend, epistart)) AS last_day,
        [substr(upper(trim(d)), 1, 4) FOR d IN [
            diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10,
            diag_4_11, diag_4_12, diag_4_13, diag_4_14, diag_4_15, diag_4_16, diag_4_17, diag_4_18, diag_4_19, diag_4_20
        ]] AS diags
    FROM apc_episodes
    WHERE trim(newnhsno) <> '' AND newnhsno <> '9000000009' AND epistart IS NOT NULL
), opened AS (
    SELECT *, CASE WHEN first_day <= max(last_day) OVER (
        PARTITION BY newnhsno ORDER BY first_day, last_day, epikey ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) THEN 0 ELSE 1 END AS opens
    FROM episodes
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY newnhsno ORDER BY first_day, last_day, epikey ROWS UNBOUNDED PRECEDING) AS spell
    FROM opened
)
SELECT newnhsno, min(first_day) AS spell_start, max(last_day) AS spell_end,
    CAST(max(last_day) - min(first_day) AS INTEGER) AS nights,
    count(DISTINCT epikey) AS episodes, count(DISTINCT procode) AS providers,
    CAST(max(CASE WHEN list_has_any(diags, (SELECT list(code) FROM codes WHERE name = 'CERVICAL_CANCER')) THEN 1 ELSE 0 END) AS INTEGER) AS cervical_cancer_flag,
    CAST(max(CASE WHEN list_has_any(diags, (SELECT list(code) FROM codes WHERE name = 'CERVICAL_DYSPLASIA')) THEN 1 ELSE 0 END) AS INTEGER) AS cervical_dysplasia_flag
FROM numbered
GROUP BY newnhsno, spell
