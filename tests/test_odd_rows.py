"""Jobs on the small tables with nulls, repeated rows and repeated keys: they run,
keep one row per person, and their totals agree with each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortrd.plans import extract, persons, rates
from cohortrd.sources.episodes import blank_id
from cohortrd.sources.tables import read_table


def test_person_table_has_one_row_per_person(spark, odd_dir):
    p = persons.person_dataset(spark, odd_dir)
    assert p.count() == p.select("final_nhs_number").distinct().count()


def test_month_cells_add_up_to_persons(spark, odd_dir):
    m = rates.monthly_outcome_rates(spark, odd_dir)
    p = persons.person_dataset(spark, odd_dir)
    assert m.agg(F.sum("total_population")).first()[0] == p.count()


def test_extract_keeps_every_kept_source_row(spark, odd_dir):
    expected = 0
    for name in ("apc_episodes", "op_appointments"):
        raw = read_table(spark, odd_dir, name)
        expected += raw.where(F.col("fyear").between(2009, 2023) & ~blank_id(F.col("newnhsno"))).count()
    assert extract.episode_extract(spark, odd_dir).count() == expected


@pytest.mark.parametrize("job", ["cumulative_dysplasia_by_age", "dysplasia_rates_by_setting", "cohort_rate_differences"])
def test_rate_jobs_run_on_odd_rows(spark, odd_dir, job):
    assert getattr(rates, job)(spark, odd_dir).count() > 0


def test_person_level_fits_run_on_odd_rows(spark, odd_dir):
    from cohortrd.plans import discontinuity

    hc = discontinuity.person_level_hc_discontinuity(spark, odd_dir).collect()
    assert len(hc) == 12 and all(r["term"] in ("(Intercept)", "D1", "centred_month") for r in hc)


def test_balance_and_donut_fits_run_on_odd_rows(spark, odd_dir):
    from cohortrd.plans import discontinuity

    assert discontinuity.rd_covariate_balance(spark, odd_dir).count() == 3
    assert discontinuity.rd_donut_sensitivity(spark, odd_dir).count() == 9
    assert discontinuity.birth_density_discontinuity(spark, odd_dir).count() == 1
