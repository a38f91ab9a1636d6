"""Spells, survival, participant flow and linkage conflicts on persons and episodes made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from cohortrd.operators.spells import merge_ranges
from cohortrd.plans import flow, persons, quality, spells, survival
from cohortrd.plans.oracle import oracle_queries

from .helpers import assert_same_rows, duckdb_frame, person, write_tables

DAY = dt.timedelta(days=1)
BORN = dt.date(1990, 1, 1)


@pytest.fixture(scope="module")
def lists_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_merged_ranges_share_no_day(spark):
    rng = random.Random(2)
    ranges = []
    for key in "abc":
        for _ in range(60):
            start = rng.randrange(300)
            ranges.append((key, start, start + rng.choice([0, 0, 1, 3, 20])))
    found = {(r.key, r.start_date): r.merged_start for r in merge_ranges(spark.createDataFrame(ranges, "key string, start_date int, end_date int"), "key").collect()}
    for key in "abc":
        covered = {d for k, a, b in ranges if k == key for d in range(a, b + 1)}
        own = [(a, b) for k, a, b in ranges if k == key]
        # Touching days don't join ranges; a shared day does.
        joined = {a: a for a, _ in own}
        for _ in own:
            for a, b in own:
                for c, d in own:
                    if a <= d and c <= b:
                        joined[a] = joined[c] = min(joined[a], joined[c])
        assert {a: found[key, a] for a, _ in own} == joined and covered


def episode(pid, key, start, end=None, **more):
    return dict(newnhsno=pid, epikey=key, fyear=2015, procode="RAA", epistart=start, epiend=end) | more


def test_spells(spark, lists_dir):
    d = lambda n: dt.date(2015, 3, 1) + n * DAY
    rows = [
        episode("1", "a", d(0), d(2)), episode("1", "b", d(2), d(3), procode="RBB", diag_4_02="n871"), episode("1", "b", d(2), d(3), procode="RBB"),
        episode("1", "c", d(4), None), episode("1", "d", d(6), d(1)), episode("1", "e", d(20), d(30)), episode("1", "f", d(22), d(23), fyear=1999),
        episode("2", "g", None, d(3)), episode("9000000009", "h", d(1)), episode(" ", "i", d(1)), episode(None, "j", d(1)),
    ]
    found = spells.inpatient_spells(spark, write_tables(spark, lists_dir, [], rows, []), name="made_up_spells")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("1", d(0), d(3), 3, 2, 2, 0, 1), ("1", d(4), d(4), 0, 1, 1, 0, 0), ("1", d(6), d(6), 0, 1, 1, 0, 0), ("1", d(20), d(30), 10, 2, 1, 0, 0),
    ]
    assert spark.table("made_up_spells").count() == 4


def test_survival_counts_leavers_on_their_last_day(spark, lists_dir):
    at = lambda days: BORN + days * DAY
    year = 365.25
    event_day = int(24.5 * year)
    census = [
        person("1", str(BORN)), person("2", str(BORN)), person("3", str(BORN)),
        person("4", str(BORN), dod_deaths=at(event_day), ageinyrs_deaths=24),      # dies on the day of the diagnosis: still at risk
        person("5", str(BORN), dod_deaths=at(event_day - 1), ageinyrs_deaths=24),  # dies a day before
        person("6", str(BORN), dod_deaths=at(event_day), ageinyrs_deaths=24),
    ]
    apc = [
        episode("1", "a", at(event_day), diag_4_01="N871"), episode("1", "b", at(event_day + 400), diag_4_01="N871"),
        episode("5", "c", at(event_day), diag_4_01="N871"),          # after death
        episode("6", "d", at(event_day), diag_4_01="N871"),          # on the day of death
        episode("2", "e", at(int(22.9 * year)), diag_4_01="N871"),   # before follow-up
    ]
    folder = write_tables(spark, lists_dir, census, apc, [])
    found = survival.dysplasia_free_survival(spark, folder).toPandas()
    assert_same_rows(found, duckdb_frame(folder, oracle_queries()["dysplasia_free_survival"]))
    by_age = found.set_index("age")
    assert list(by_age.at_risk) == [6, 6, 2, 2, 2, 2, 2] and by_age.events[24] == 2
    assert by_age.survival[23] == 1 and by_age.survival[24] == pytest.approx(1 - 2 / 5)
    # The data end while everybody is under observation; later ages have nobody left.
    cut = survival.dysplasia_free_survival(spark, folder, data_end=at(int(24.2 * year))).toPandas().set_index("age")
    assert list(cut.at_risk) == [6, 6, 0, 0, 0, 0, 0] and cut.survival.isna().sum() == 5 and cut.events.sum() == 0


def test_flow_ends_with_the_study_population(spark, data_dir, odd_dir, lists_dir):
    for folder in (data_dir, odd_dir):
        for comparison in ("non_cohort_vs_catch_up", "routine_vs_catch_up"):
            steps = {r.step: r.persons for r in flow.study_flow_counts(spark, folder).where(f"comparison = '{comparison}'").collect()}
            assert steps[5] == persons.select_study_population(spark, folder, comparison).count() and len(steps) == 7
    nobody = flow.study_flow_counts(spark, write_tables(spark, lists_dir, [person("1", None, sex_census=None)], [], []))
    assert sorted((r.step, r.persons, r.removed) for r in nobody.collect())[:8:2] == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 0, 1)]


def test_conflicts_on_both_sides_of_their_limits(spark, lists_dir):
    died = dt.date(2015, 6, 1)
    folder = write_tables(spark, lists_dir, [person("1", str(BORN), dod_deaths=died), person("2", None)], [
        episode("1", "a", died, sex="2", startage=26), episode("1", "b", died + DAY, sex="1", startage=27),
        episode("1", "c", BORN, sex="9", startage=1), episode("1", "d", BORN - DAY, startage=1),
        episode("2", "e", died, sex="1", startage=3), episode("3", "f", died, sex="1"), episode("1", "g", None, sex="2", startage=5),
    ], [])
    found = {r.conflict: (r.checked, r.conflicting) for r in quality.linkage_conflict_rates(spark, folder).where("setting = 'APC'").collect()}
    # Completed years at death are 25; a day before birth they are -1.
    assert found == {"sex": (4, 2), "age": (4, 2), "before_birth": (4, 1), "after_death": (4, 1)}
