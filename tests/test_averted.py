"""Cases averted: time and events against a count day by day, ratios against a planted effect."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortrd.operators.poisson import rate_ratios
from cohortrd.plans import averted

from .helpers import person, write_tables

DAY = dt.timedelta(days=1)


def test_time_and_events_day_by_day(spark):
    """Persons and episodes are made up for the test."""
    people = {"1": ("1988-02-29", None), "2": ("1991-12-31", dt.date(2015, 5, 5)), "3": ("1997-08-31", None), "4": ("1997-09-01", None), "5": ("1993-01-01", dt.date(2009, 1, 1))}
    found_on = {"1": [dt.date(2009, 3, 31), dt.date(2012, 7, 1), dt.date(2013, 7, 1)], "2": [dt.date(2015, 5, 6)], "3": [dt.date(2024, 3, 31)]}
    census = [person(k, born, dod_deaths=died, ageinyrs_deaths=died and 20) for k, (born, died) in people.items()]
    apc = [dict(newnhsno=k, epikey=f"{k}{i}", fyear=2015, procode="RAA", epistart=d, diag_4_01="N871") for k, days in found_on.items() for i, d in enumerate(days)]
    folder = write_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), census, apc, [])
    time, events = Counter(), Counter()
    for k, (born, died) in people.items():
        born = dt.date.fromisoformat(born)
        group = {"1": "Non-vaccinated", "2": "Catch-up vaccination", "3": "Routine vaccination", "5": "Catch-up vaccination"}.get(k)
        day = dt.date(2009, 4, 1)
        while group and day <= dt.date(2024, 3, 31) and (died is None or day <= died):
            age = (day - born).days / 365.25
            if 19 <= age < 30:
                time[group, int(age), day.year] += 1
                if day in found_on.get(k, []):
                    events[group, int(age), day.year] += 1
                    break
            day += DAY
    cells = averted.observed_cells(spark, folder).where("outcome = 'cerv_dysp'").collect()
    assert {(r.vax_group, r.age, r.year): r.time for r in cells} == time
    assert {(r.vax_group, r.age, r.year): r.events for r in cells if r.events} == events and sum(events.values()) == 2


def test_ratios_of_expected_counts_are_the_planted_ones():
    rows = [
        (group, age, year, 1000.0 + 37 * age * (year % 3), effect * (1 + age / 10) * (1 + (year % 4) / 5) / 100)
        for group, effect in (("none", 1.0), ("some", 0.5), ("all", 0.2)) for age in range(5) for year in range(6)
    ]
    cells = pd.DataFrame(rows, columns=["group", "age", "year", "time", "rate"])
    cells["events"] = cells["time"] * cells["rate"]
    idle = pd.DataFrame({"group": ["none", "all"], "age": [77, 77], "year": [1, 2], "time": [1e6, 5.0], "events": [0.0, 0.0]})
    found = rate_ratios(pd.concat([cells, idle]), "group", "none", ["age", "year"])
    assert found["some"].value == pytest.approx(0.5, rel=1e-8) and found["all"].value == pytest.approx(0.2, rel=1e-8)
    # Alone, the error of a log ratio is the root of the summed inverse counts.
    plain = rate_ratios(cells, "group", "none", [])["some"]
    a, b = (cells[cells.group == g].events.sum() for g in ("none", "some"))
    assert np.log(plain.upper / plain.value) == pytest.approx(1.959964 * np.sqrt(1 / a + 1 / b))
    assert set(rate_ratios(cells.assign(events=cells.events * (cells.group != "all")), "group", "none", ["age"])) == {"some"}
    assert rate_ratios(cells.assign(events=cells.events * (cells.group != "none")), "group", "none", ["age"]) == {}


def test_job(spark, data_dir):
    found = {(r.outcome, r.vax_group): r for r in averted.vaccination_cases_averted(spark, data_dir).collect()}
    assert len(found) == 6
    for (_, group), r in found.items():
        if group == "Non-vaccinated":
            assert (r.rate_ratio, r.ci_lower, r.averted) == (1, None, 0)
        elif r.rate_ratio is not None:
            assert r.ci_lower < r.rate_ratio < r.ci_upper and r.averted == pytest.approx(r.events * (1 / r.rate_ratio - 1))
