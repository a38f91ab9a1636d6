"""Odds ratios against a row-by-row fit, on persons made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortrd.operators.logistic import adjusted_odds_ratio
from cohortrd.plans import odds


def rows(seed, n=4000):
    rng = np.random.default_rng(seed)
    people = pd.DataFrame({"exposed": rng.integers(0, 2, n), "a": rng.choice(["x", "y", None], n), "b": rng.integers(0, 4, n)})
    chance = 1 / (1 + np.exp(2 - 0.7 * people.exposed - 0.5 * (people.a == "x") - 0.3 * people.b))
    people["events"] = (rng.random(n) < chance).astype(int)
    return people.assign(persons=1)


def counted(people):
    return people.groupby(["exposed", "a", "b"], dropna=False)[["persons", "events"]].sum().reset_index()


def row_fit(people):
    """Coefficient and standard error of ``exposed`` from single rows, by plain Newton steps."""
    x = np.column_stack([np.ones(len(people)), people.exposed, people.a == "x", people.a == "y", *[people.b == k for k in (1, 2, 3)]]).astype(float)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (p * (1 - p))[:, None])
        beta += np.linalg.solve(information, x.T @ (people.events - p))
    return beta[1], np.sqrt(np.linalg.inv(information)[1, 1])


def test_counts_give_the_row_fit():
    people = rows(1)
    beta, error = row_fit(people)
    found = adjusted_odds_ratio(counted(people), ["a", "b"])
    assert [found.value, found.lower, found.upper] == pytest.approx(np.exp([beta, beta - 1.959964 * error, beta + 1.959964 * error]), rel=1e-7)


def test_decided_categories_change_nothing():
    """A level in which all have the outcome leaves, and so does one that only those persons kept open."""
    people = rows(2)
    more = pd.DataFrame({"exposed": [0, 1, 1, 0, 1], "a": ["all", "all", "all", "last", "last"], "b": [0, 1, 2, 0, 1], "events": [1, 1, 1, 0, 0], "persons": 1})
    both = pd.DataFrame({"exposed": [0, 1], "a": ["all", "x"], "b": [9, 9], "events": [1, 0], "persons": 1})
    plain = adjusted_odds_ratio(counted(people), ["a", "b"])
    assert adjusted_odds_ratio(counted(pd.concat([people, more, both])), ["a", "b"]).value == pytest.approx(plain.value, rel=1e-6)


def test_ratios_that_do_not_exist():
    people = rows(3)
    assert adjusted_odds_ratio(counted(people.assign(events=people.events * people.exposed)), ["a", "b"]).value is None
    assert adjusted_odds_ratio(counted(people.assign(exposed=(people.b > 1).astype(int))), ["a", "b"]).value is None
    assert adjusted_odds_ratio(counted(people.assign(events=0)), ["a", "b"]).value is None


def test_job(spark, data_dir):
    found = {(r.analysis[:3], r.outcome): r for r in odds.adjusted_odds_ratios(spark, data_dir).collect()}
    assert len(found) == 4
    for r in found.values():
        assert 0 < r.events < r.persons and (r.adjusted_or is None or r.ci_lower < r.adjusted_or < r.ci_upper)
