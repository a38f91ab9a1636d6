-- Rates per birth month of the non-vaccinated versus catch-up comparison.
WITH codes AS (
  SELECT DISTINCT trim(name) AS name, upper(trim(code)) AS code FROM diagnosis_code_list
  WHERE trim(name) <> '' AND regexp_full_match(upper(trim(code)), '[A-Z][0-9]{2}[0-9X]?')
),
src AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT newnhsno, epistart AS start_date, epiend AS end_date, epikey AS episode_identifier,
           'APC' AS setting, [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12, diag_4_13, diag_4_14, diag_4_15, diag_4_16, diag_4_17, diag_4_18, diag_4_19, diag_4_20] AS diags
    FROM apc_episodes WHERE fyear BETWEEN 2009 AND 2023 AND newnhsno IS NOT NULL AND trim(newnhsno) <> ''
    UNION ALL
    SELECT newnhsno, apptdate, apptdate, attendkey, 'OP', [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12]
    FROM op_appointments WHERE fyear BETWEEN 2009 AND 2023 AND newnhsno IS NOT NULL AND trim(newnhsno) <> ''
  )
),
hits AS (
  SELECT u.rid,
         max(CASE WHEN c.name = 'CERVICAL_CANCER' THEN 1 ELSE 0 END) AS can,
         max(CASE WHEN c.name = 'CERVICAL_DYSPLASIA' THEN 1 ELSE 0 END) AS dysp,
         max(CASE WHEN c.name = 'ANAL_CANCER' THEN 1 ELSE 0 END) AS anal,
         max(CASE WHEN c.name = 'MATERNAL_CARE_ABNORMALITIES_OF_CERVIX' THEN 1 ELSE 0 END) AS mat
  FROM (SELECT rid, unnest(diags) AS d FROM src) u
  JOIN codes c ON substr(upper(trim(u.d)), 1, 4) = c.code
  GROUP BY u.rid
),
extract AS (
  SELECT s.newnhsno, s.start_date, s.end_date, s.episode_identifier, s.setting,
         coalesce(h.can, 0) AS cervical_cancer_flag, coalesce(h.dysp, 0) AS cervical_dysplasia_flag,
         coalesce(h.anal, 0) AS anal_cancer_flag, coalesce(h.mat, 0) AS maternal_cervix_flag
  FROM src s LEFT JOIN hits h USING (rid)
),
pop AS (
  SELECT *, coalesce(try_strptime(dob_census, '%Y-%m-%d'),
                     try_strptime(dob_census, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(dob_census, '%Y-%m-%dT%H:%M:%S.%g'))::DATE AS dob
  FROM census_deaths
),
persons AS (
  SELECT * FROM pop
  WHERE uresindpuk11_census = '1' AND cen_pr_flag = '1' AND region_code_census LIKE 'E%'
    AND sex_census = '2' AND dob BETWEEN DATE '1987-09-01' AND DATE '1992-08-31'
    AND (dod_deaths IS NULL OR ageinyrs_deaths >= 23)
),
flags AS (
  SELECT e.newnhsno,
         max(CASE WHEN e.cervical_cancer_flag = 1 AND date_diff('day', p.dob, e.start_date) / 365.25 >= 23
                   AND date_diff('day', p.dob, e.start_date) / 365.25 < 30 THEN 1 ELSE 0 END) AS cerv_can,
         max(CASE WHEN e.cervical_dysplasia_flag = 1 AND date_diff('day', p.dob, e.start_date) / 365.25 >= 23
                   AND date_diff('day', p.dob, e.start_date) / 365.25 < 30 THEN 1 ELSE 0 END) AS cerv_dysp
  FROM extract e JOIN persons p ON e.newnhsno = p.final_nhs_number
  GROUP BY e.newnhsno
),
cancer AS (SELECT DISTINCT upper(trim(code)) AS code FROM cancer_codes WHERE code IS NOT NULL),
linked AS (
  SELECT p.*, coalesce(f.cerv_can, 0) AS cerv_can, coalesce(f.cerv_dysp, 0) AS cerv_dysp,
         date_diff('day', p.dob, p.dod_deaths) / 365.25 AS age_at_death,
         substr(upper(trim(p.fic10und_deaths)), 1, 3) AS underlying_code,
         CASE WHEN p.dod_deaths IS NULL THEN 'Alive'
              WHEN substr(upper(trim(p.fic10und_deaths)), 1, 3) IN (SELECT code FROM cancer) THEN 'Death: Cancer'
              ELSE 'Death: Other' END AS cause_death,
         list_has_any(list_transform([fic10und_deaths, fic10men1_deaths, fic10men2_deaths, fic10men3_deaths,
              fic10men4_deaths, fic10men5_deaths, fic10men6_deaths, fic10men7_deaths, fic10men8_deaths,
              fic10men9_deaths, fic10men10_deaths, fic10men11_deaths, fic10men12_deaths, fic10men13_deaths,
              fic10men14_deaths, fic10men15_deaths], lambda x: substr(upper(trim(x)), 1, 3)), ['C53']) AS m53,
         list_has_any(list_transform([fic10und_deaths, fic10men1_deaths, fic10men2_deaths, fic10men3_deaths,
              fic10men4_deaths, fic10men5_deaths, fic10men6_deaths, fic10men7_deaths, fic10men8_deaths,
              fic10men9_deaths, fic10men10_deaths, fic10men11_deaths, fic10men12_deaths, fic10men13_deaths,
              fic10men14_deaths, fic10men15_deaths], lambda x: substr(upper(trim(x)), 1, 3)), ['C21']) AS m21
  FROM persons p LEFT JOIN flags f ON f.newnhsno = p.final_nhs_number
),
person_table AS (
  SELECT final_nhs_number, dob AS dob_census, dob_year_census, dob_month_census, region_code_census,
         ethpuk11_census, wimd_imd_decile, wimd_imd_quintile, dod_deaths, age_at_death,
         cerv_can, cerv_dysp, CASE WHEN dod_deaths IS NULL THEN 0 ELSE 1 END AS death,
         underlying_code, cause_death,
         CASE WHEN m53 AND age_at_death >= 23 AND age_at_death < 30 THEN 1 ELSE 0 END AS cerv_canc_death,
         CASE WHEN m21 THEN 1 ELSE 0 END AS anal_canc_death,
         CASE WHEN cause_death = 'Death: Other' AND age_at_death >= 23 AND age_at_death < 30 THEN 1 ELSE 0 END
           AS any_other_noncanc_death
  FROM linked
)
SELECT dob_month_hpv, count(*) AS total_population,
  sum(cerv_can) AS total_cerv_can, sum(cerv_dysp) AS total_cerv_dysp,
  sum(cerv_canc_death) AS total_cerv_can_death, sum(any_other_noncanc_death) AS total_any_othernoncan_death,
  round_even(sum(cerv_can) / count(*) * 100000, 2) AS cancer_diagnosis_rate,
  round_even(sum(cerv_dysp) / count(*) * 100000, 2) AS dysplasia_diagnosis_rate,
  round_even(sum(cerv_canc_death) / count(*) * 100000, 2) AS cancer_mortality_rate,
  round_even(sum(any_other_noncanc_death) / count(*) * 100000, 2) AS any_othernoncan_mortality_rate
FROM (SELECT *, dob_month_census + (dob_year_census - 1987) * 12 - 9 AS dob_month_hpv FROM person_table)
GROUP BY dob_month_hpv
