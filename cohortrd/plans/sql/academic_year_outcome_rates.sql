-- Rates per birth academic year, non-vaccinated versus catch-up.
WITH codes AS (
  SELECT DISTINCT trim(name) AS name, upper(trim(code)) AS code FROM diagnosis_code_list
  WHERE trim(name) <> '' AND regexp_full_match(upper(trim(code)), '[A-Z][0-9]{2}[0-9X]?')
),
src AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT newnhsno, epistart AS start_date, epiend AS end_date, epikey AS episode_identifier,
           'APC' AS setting, fyear, procode, [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12, diag_4_13, diag_4_14, diag_4_15, diag_4_16, diag_4_17, diag_4_18, diag_4_19, diag_4_20] AS diags
    FROM apc_episodes WHERE fyear BETWEEN 2009 AND 2023 AND newnhsno IS NOT NULL AND trim(newnhsno) <> ''
    UNION ALL
    SELECT newnhsno, apptdate, apptdate, attendkey, 'OP', fyear, procode, [diag_4_01, diag_4_02, diag_4_03, diag_4_04, diag_4_05, diag_4_06, diag_4_07, diag_4_08, diag_4_09, diag_4_10, diag_4_11, diag_4_12]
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
  SELECT s.newnhsno, s.start_date, s.end_date, s.episode_identifier, s.setting, s.fyear, s.procode,
         coalesce(h.can, 0) AS cervical_cancer_flag, coalesce(h.dysp, 0) AS cervical_dysplasia_flag,
         coalesce(h.anal, 0) AS anal_cancer_flag, coalesce(h.mat, 0) AS maternal_cervix_flag
  FROM src s LEFT JOIN hits h USING (rid)
),
pop AS (
  SELECT *, coalesce(try_strptime(dob_census, '%Y-%m-%d'),
                  try_strptime(dob_census, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(dob_census, '%Y-%m-%dT%H:%M:%S.%g'))::DATE AS dob FROM census_deaths
),
population AS (
  SELECT *,
    CASE WHEN dob BETWEEN DATE '1987-09-01' AND DATE '1992-08-31' THEN 'non_cohort_vs_catch_up'
         WHEN dob BETWEEN DATE '1992-09-01' AND DATE '1997-08-31' THEN 'routine_vs_catch_up' END AS comparison
  FROM pop
  WHERE uresindpuk11_census = '1' AND cen_pr_flag = '1' AND region_code_census LIKE 'E%' AND sex_census = '2'
),
persons AS (
  SELECT *,
    CASE WHEN comparison = 'non_cohort_vs_catch_up' THEN 23.0 ELSE 19.0 END AS fu_lo,
    CASE WHEN comparison = 'non_cohort_vs_catch_up' THEN 30.0 ELSE 25.0 END AS fu_hi,
    CASE WHEN comparison = 'non_cohort_vs_catch_up' THEN CASE
      WHEN dob BETWEEN DATE '1987-09-01' AND DATE '1988-08-31' THEN 'Non-Cohort C'
      WHEN dob BETWEEN DATE '1988-09-01' AND DATE '1989-08-31' THEN 'Non-Cohort B'
      WHEN dob BETWEEN DATE '1989-09-01' AND DATE '1990-08-31' THEN 'Non-Cohort A'
      WHEN dob BETWEEN DATE '1990-09-01' AND DATE '1991-08-31' THEN 'Cohort 2'
      WHEN dob BETWEEN DATE '1991-09-01' AND DATE '1992-08-31' THEN 'Cohort 3'
    END
         ELSE CASE
      WHEN dob BETWEEN DATE '1992-09-01' AND DATE '1993-08-31' THEN 'Cohort 4'
      WHEN dob BETWEEN DATE '1993-09-01' AND DATE '1994-08-31' THEN 'Cohort 5'
      WHEN dob BETWEEN DATE '1994-09-01' AND DATE '1995-08-31' THEN 'Cohort 6'
      WHEN dob BETWEEN DATE '1995-09-01' AND DATE '1996-08-31' THEN 'Cohort 1'
      WHEN dob BETWEEN DATE '1996-09-01' AND DATE '1997-08-31' THEN 'Cohort 7'
      WHEN dob BETWEEN DATE '1997-09-01' AND DATE '1998-08-31' THEN 'Cohort 8'
    END END AS cohort,
    dob_month_census + (dob_year_census - CASE WHEN comparison = 'non_cohort_vs_catch_up' THEN 1987 ELSE 1992 END) * 12 - 9
      AS dob_month_hpv,
    CASE WHEN comparison = 'non_cohort_vs_catch_up' THEN 'Non-vaccinated versus catch-up vaccination'
         ELSE 'Catch-up versus routine vaccination' END AS analysis
  FROM population
  WHERE comparison IS NOT NULL
    AND (dod_deaths IS NULL OR ageinyrs_deaths >= CASE WHEN comparison = 'non_cohort_vs_catch_up' THEN 23 ELSE 19 END)
),
flags AS (
  SELECT e.newnhsno,
         max(CASE WHEN e.cervical_cancer_flag = 1 AND date_diff('day', p.dob, e.start_date) / 365.25 >= p.fu_lo
                   AND date_diff('day', p.dob, e.start_date) / 365.25 < p.fu_hi THEN 1 ELSE 0 END) AS cerv_can,
         max(CASE WHEN e.cervical_dysplasia_flag = 1 AND date_diff('day', p.dob, e.start_date) / 365.25 >= p.fu_lo
                   AND date_diff('day', p.dob, e.start_date) / 365.25 < p.fu_hi THEN 1 ELSE 0 END) AS cerv_dysp
  FROM extract e JOIN persons p ON e.newnhsno = p.final_nhs_number
  GROUP BY e.newnhsno
),
cancer AS (SELECT DISTINCT upper(trim(code)) AS code FROM cancer_codes WHERE code IS NOT NULL),
linked AS (
  SELECT p.*, coalesce(f.cerv_can, 0) AS cerv_can, coalesce(f.cerv_dysp, 0) AS cerv_dysp,
         date_diff('day', p.dob, p.dod_deaths) / 365.25 AS age_at_death,
         CASE WHEN p.dod_deaths IS NULL THEN 'Alive'
              WHEN substr(upper(trim(p.fic10und_deaths)), 1, 3) IN (SELECT code FROM cancer) THEN 'Death: Cancer'
              ELSE 'Death: Other' END AS cause_death,
         list_has_any(list_transform([fic10und_deaths, fic10men1_deaths, fic10men2_deaths, fic10men3_deaths, fic10men4_deaths, fic10men5_deaths, fic10men6_deaths, fic10men7_deaths, fic10men8_deaths, fic10men9_deaths, fic10men10_deaths, fic10men11_deaths, fic10men12_deaths, fic10men13_deaths, fic10men14_deaths, fic10men15_deaths], lambda x: substr(upper(trim(x)), 1, 3)), ['C53']) AS m53,
         list_has_any(list_transform([fic10und_deaths, fic10men1_deaths, fic10men2_deaths, fic10men3_deaths, fic10men4_deaths, fic10men5_deaths, fic10men6_deaths, fic10men7_deaths, fic10men8_deaths, fic10men9_deaths, fic10men10_deaths, fic10men11_deaths, fic10men12_deaths, fic10men13_deaths, fic10men14_deaths, fic10men15_deaths], lambda x: substr(upper(trim(x)), 1, 3)), ['C21']) AS m21
  FROM persons p LEFT JOIN flags f ON f.newnhsno = p.final_nhs_number
),
people AS (
  SELECT *,
    CASE WHEN m53 AND age_at_death >= fu_lo AND age_at_death < fu_hi THEN 1 ELSE 0 END AS cerv_canc_death,
    CASE WHEN m21 THEN 1 ELSE 0 END AS anal_canc_death,
    CASE WHEN cause_death = 'Death: Other' AND age_at_death >= fu_lo AND age_at_death < fu_hi THEN 1 ELSE 0 END
      AS any_other_noncanc_death,
    CASE WHEN cohort IN ('Cohort 2', 'Cohort 3', 'Cohort 4', 'Cohort 5', 'Cohort 6') THEN 'Catch-up vaccination'
         WHEN cohort IN ('Non-Cohort A', 'Non-Cohort B', 'Non-Cohort C') THEN 'Non-vaccinated'
         WHEN cohort IN ('Cohort 1', 'Cohort 7', 'Cohort 8') THEN 'Routine vaccination' END AS vax_group,
    CASE WHEN ethpuk11_census IN ('01', '02', '03', '04') THEN 'White'
         WHEN ethpuk11_census IN ('05', '06', '07', '08') THEN 'Mixed'
         WHEN ethpuk11_census IN ('09', '10', '11', '12', '13') THEN 'Asian'
         WHEN ethpuk11_census IN ('14', '15', '16') THEN 'Black'
         WHEN ethpuk11_census IN ('17', '18') THEN 'Other ethnic group'
         WHEN ethpuk11_census = 'XX' THEN 'No code required'
         ELSE 'missing' END AS ethnicity_group,
    floor(dob_month_hpv / 3)::INTEGER AS dob_quarter_hpv,
    floor(dob_month_hpv / 12)::INTEGER AS dob_academic_year_hpv
  FROM linked
)
SELECT dob_academic_year_hpv, count(*) AS total_population,
  sum(cerv_can) AS total_cerv_can, sum(cerv_dysp) AS total_cerv_dysp,
  sum(cerv_canc_death) AS total_cerv_can_death, sum(any_other_noncanc_death) AS total_any_othernoncan_death,
  sum(cerv_can) / count(*) * 100000 AS cancer_diagnosis_rate,
  sum(cerv_dysp) / count(*) * 100000 AS dysplasia_diagnosis_rate,
  sum(cerv_canc_death) / count(*) * 100000 AS cancer_mortality_rate,
  sum(any_other_noncanc_death) / count(*) * 100000 AS any_othernoncan_mortality_rate
FROM people WHERE comparison = 'non_cohort_vs_catch_up'
GROUP BY dob_academic_year_hpv
