"""Discontinuities by diagnosis category against row-by-row counts and plain fits."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortrd.plans import common, controls, discontinuity

from .helpers import duckdb_frame, person, write_tables
from .test_discontinuity_values import fit

HAD = """
WITH codes AS (
    SELECT newnhsno, epistart AS day, fyear, unnest([{apc}]) AS code FROM apc_episodes
    UNION ALL SELECT newnhsno, apptdate, fyear, unnest([{op}]) FROM op_appointments
)
SELECT DISTINCT newnhsno, day, upper(trim(code))[1:3] AS category FROM codes
WHERE fyear BETWEEN 2009 AND 2023 AND day IS NOT NULL AND regexp_matches(upper(trim(code))[1:3], '^[A-Z][0-9][0-9]$')
""".format(apc=", ".join(f"diag_4_{k:02}" for k in range(1, 21)), op=", ".join(f"diag_4_{k:02}" for k in range(1, 13)))


def test_every_category(spark, data_dir):
    people = common.analysis_persons(spark, data_dir, "non_cohort_vs_catch_up").select("final_nhs_number", "dob_census", "dob_month_hpv").toPandas()
    linked = duckdb_frame(data_dir, HAD).merge(people, left_on="newnhsno", right_on="final_nhs_number")
    days = (linked.day.astype("datetime64[s]") - linked.dob_census.astype("datetime64[s]")).dt.days
    inside = linked[(days / 365.25 >= 23) & (days / 365.25 < 30)].drop_duplicates(["newnhsno", "category"])
    size = people.groupby("dob_month_hpv").size()
    h = discontinuity.rd_mse_bandwidth(spark, data_dir, outcomes=["dysplasia_diagnosis_rate"]).where("design = 'sharp'").first().h

    got = controls.diagnosis_discontinuity_scan(spark, data_dir).toPandas().set_index("category")
    assert got.persons.to_dict() == inside.groupby("category").size().to_dict() and len(got) > 20
    for category, had in inside.groupby("category"):
        rate = had.groupby("dob_month_hpv").size().reindex(size.index, fill_value=0) / size * 100_000
        want = fit(size.index, rate, size, 36, h=h)
        assert got.estimate[category] == pytest.approx(want["coef"], rel=1e-6, abs=1e-6)
    p = got.p_value.dropna()
    assert (got.se[got.p_value.isna()] == 0).all()
    for category, own in p.items():
        assert got.q_value[category] == pytest.approx(min(x * len(p) / (p <= x).sum() for x in p if x >= own))


def test_what_counts(spark, data_dir):
    born = [person(f"{k:010}", "1990-01-15 00:00:00") for k in range(1, 4)]
    episode = lambda who, day, **codes: dict(newnhsno=f"{who:010}", epistart=day, fyear=2014, epikey="1", procode="P", **codes)
    inside, late = dt.date(2014, 5, 1), dt.date(2021, 5, 1)
    rows = [
        episode(1, inside, diag_4_01=" j45x", diag_4_02="J459", diag_4_03="45J"),
        episode(1, inside, diag_4_01="J45"),
        episode(2, inside, diag_4_02="J450"),
        episode(3, late, diag_4_01="J450"),
        dict(episode(3, inside, diag_4_01="K20"), fyear=2008),
        episode(3, None, diag_4_01="K20"),
    ]
    folder = write_tables(spark, data_dir, born, rows, [])
    row, = controls.diagnosis_discontinuity_scan(spark, folder).collect()
    assert (row.category, row.persons, row.estimate, row.p_value, row.q_value) == ("J45", 2, None, None, None)


def test_false_discovery_rate(spark):
    values = [0.01, 0.04, 0.04, None, 0.03, 0.9]
    df = spark.createDataFrame([(k, p) for k, p in enumerate(values)], "k int, p_value double")
    got = {r.k: r.q_value for r in controls.with_false_discovery_rate(df).collect()}
    assert got.pop(3) is None
    assert [got[k] for k in (0, 1, 2, 4, 5)] == pytest.approx([0.05, 0.05, 0.05, 0.05, 0.9])
