"""Every discontinuity job against plain weighted fits on the study's own cells.

The cells come from the rate jobs, which are compared with SQL elsewhere. A changed cut-off, weight
or uptake definition changes the expected values, so each job must use the right ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortrd.operators.bandwidth import neighbour_residuals, select_bandwidth
from cohortrd.plans import discontinuity as rd
from cohortrd.plans import rates

OUTCOMES = rd.RD_OUTCOMES


@pytest.fixture(scope="module")
def months(spark, data_dir):
    found = {}
    for comparison in ("non_cohort_vs_catch_up", "routine_vs_catch_up"):
        mortality = rates.interval_rates(spark, data_dir, "dob_month_hpv", comparison).select("dob_month_hpv", "cancer_mortality_rate")
        found[comparison] = rd.rd_input_cells(spark, data_dir, comparison).join(mortality, "dob_month_hpv").toPandas().sort_values("dob_month_hpv")
    return found


def fit(x, y, w, c, t=None, h=None):
    """Estimate, error and jumps of a local-linear fit; with ``h`` None, the best bandwidth and neighbours' residuals."""
    x, y, w = (np.asarray(v, dtype=float) for v in (x, y, w))
    t = None if t is None else np.asarray(t, dtype=float)
    keep = np.isfinite(y)
    x, y, w, t = x[keep], y[keep], w[keep], None if t is None else t[keep]
    robust, pool = h is not None, math.inf
    if h is None:
        h, b = select_bandwidth(x, y, w, c, t)
        pool = max(h, b)
        if math.isnan(h):
            return dict.fromkeys(["coef", "se", "jump", "uptake", "left", "right"])
    if any((side & (np.abs(x - c) <= h)).sum() < 2 for side in (x < c, x >= c)):
        return dict.fromkeys(["coef", "se", "jump", "uptake", "left", "right"])
    values = np.column_stack([y] if t is None else [y, t])
    sides = []
    for side in (x < c, x >= c):
        near = side & (np.abs(x - c) <= h)
        r = np.column_stack([np.ones(near.sum()), x[near] - c])
        inverse = np.linalg.inv(r.T @ (r * w[near, None]))
        beta = inverse @ (r * w[near, None]).T @ values[near]
        around = side & (np.abs(x - c) <= pool)
        residuals = values[near] - r @ beta if robust else neighbour_residuals(x[around], values[around])[np.abs(x[around] - c) <= h]
        sides.append((beta[0], residuals, (inverse @ (r * w[near, None]).T)[0], near.sum()))
    jump = sides[1][0] - sides[0][0]
    ratio = np.array([1.0]) if t is None else np.array([1 / jump[1], -jump[0] / jump[1] ** 2])
    variance = sum((cells**2) @ (e @ ratio) ** 2 for _, e, cells, _ in sides)
    return {"coef": jump[0] / (1 if t is None else jump[1]), "se": math.sqrt(variance), "jump": jump[0], "uptake": None if t is None else jump[1],
            "left": sides[0][3], "right": sides[1][3]}


def month_fit(cells, outcome, c=36, fuzzy=False, h=None, log_odds=False, x="dob_month_hpv"):
    y = cells[outcome].astype(float)
    if log_odds:
        p = y.where((y > 0) & (y < 1e5)) / 1e5
        y = np.log(p / (1 - p))
    return fit(cells[x], y, cells.total_population, c, cells.uptake_2 if fuzzy else None, h)


def same(found, want):
    if want is None or (isinstance(want, float) and math.isnan(want)):
        return found is None or math.isnan(found)
    return found == pytest.approx(want, rel=1e-6, abs=1e-8)


def test_fixed_bandwidth_fits(spark, data_dir, months):
    cells, y = months["non_cohort_vs_catch_up"], "dysplasia_diagnosis_rate"
    sharp, fuzzy = month_fit(cells, y, h=12), month_fit(cells, y, h=12, fuzzy=True)
    (found,) = rd.sharp_rd_fixed_bandwidth(spark, data_dir).collect()
    assert same(found.estimate, sharp["coef"]) and same(found.se, sharp["se"]) and (found.n_left, found.n_right) == (sharp["left"], sharp["right"])
    assert same(found.ci_upper, sharp["coef"] + 1.959964 * sharp["se"]) and same(found.p_value, math.erfc(abs(sharp["coef"] / sharp["se"]) / math.sqrt(2)))
    (found,) = rd.fuzzy_rd_fixed_bandwidth(spark, data_dir).collect()
    assert all(same(found[a], fuzzy[b]) for a, b in (("estimate", "coef"), ("se", "se"), ("jump_y", "jump"), ("jump_t", "uptake")))
    (found,) = rd.sharp_rd_fixed_bandwidth(spark, data_dir, h=0.5).collect()
    assert found.estimate is None and (found.n_left, found.n_right) == (0, 1)
    for r in rd.bandwidth_sensitivity(spark, data_dir).collect():
        want = month_fit(cells, r.outcome, h=r.h, fuzzy=r.design == "fuzzy")
        assert same(r.estimate, want["coef"]) and same(r.se, want["se"]), r
    found = {r.cutoff: r for r in rd.placebo_cutoff_sweep(spark, data_dir).collect()}
    assert sorted(found) == list(range(2, 59))
    assert all(same(found[c].estimate, month_fit(cells, y, c, h=12)["coef"]) for c in found)


def test_neighbour_errors_and_effectiveness(spark, data_dir, months):
    cells = months["non_cohort_vs_catch_up"]
    (found,) = rd.rd_nn_standard_error(spark, data_dir).collect()
    x, y, w = cells.dob_month_hpv.to_numpy(float), cells.dysplasia_diagnosis_rate.to_numpy(float), cells.total_population.to_numpy(float)
    variance = 0.0
    for side in (x < 36, x >= 36):
        near = np.abs(x[side] - 36) <= 12
        r = np.column_stack([np.ones(near.sum()), x[side][near] - 36])
        line = np.linalg.inv(r.T @ (r * w[side][near, None])) @ (r * w[side][near, None]).T
        variance += line[0] ** 2 @ neighbour_residuals(x[side], y[side])[near] ** 2
    assert same(found.se, math.sqrt(variance)) and same(found.estimate, month_fit(cells, "dysplasia_diagnosis_rate", h=12)["coef"])
    (found,) = rd.rd_effectiveness(spark, data_dir, outcomes=["dysplasia_diagnosis_rate"]).collect()
    want = month_fit(cells, "dysplasia_diagnosis_rate", h=12, fuzzy=True, log_odds=True)
    assert same(found.ve, 1 - math.exp(want["coef"])) and found.n_dropped == (cells.dysplasia_diagnosis_rate == 0).sum()
    assert same(found.ve_lower, 1 - math.exp(want["coef"] + 1.959964 * want["se"]))


def test_best_bandwidth_fits(spark, data_dir, months):
    for comparison, job in (("non_cohort_vs_catch_up", rd.fuzzy_rd_outcomes), ("routine_vs_catch_up", rd.fuzzy_rd_routine_vs_catch_up)):
        found = {(r.outcome, r.statistic): r.value for r in job(spark, data_dir).collect()}
        for outcome in OUTCOMES:
            fuzzy, sharp = (month_fit(months[comparison], outcome, fuzzy=f) for f in (True, False))
            assert same(found[outcome, "coef"], fuzzy["coef"]) and same(found[outcome, "se"], fuzzy["se"]) and same(found[outcome, "sharp_disc"], sharp["coef"])
    cells = months["non_cohort_vs_catch_up"]
    for r in rd.cutoff_sensitivity(spark, data_dir).where("statistic in ('coef', 'se')").collect():
        assert same(r.value, month_fit(cells, r.outcome, r.cutoff, fuzzy=True)[r.statistic]), r
    for r in rd.rd_mse_bandwidth(spark, data_dir).collect():
        t = cells.uptake_2.to_numpy(float) if r.design == "fuzzy" else None
        h, b = select_bandwidth(cells.dob_month_hpv.to_numpy(float), cells[r.outcome].to_numpy(float), cells.total_population.to_numpy(float), 36.0, t)
        assert same(r.h, h) and same(r.b, b)


def test_quarters_quintiles_and_regions(spark, data_dir, months):
    cells = months["non_cohort_vs_catch_up"]
    quarters = rates.interval_rates(spark, data_dir, "dob_quarter_hpv").toPandas().sort_values("dob_quarter_hpv")
    uptake = cells.assign(quarter=cells.dob_month_hpv // 3, dob_month_hpv=cells.dob_month_hpv)[["quarter", "uptake_2"]].drop_duplicates()
    quarters = quarters.merge(uptake, left_on="dob_quarter_hpv", right_on="quarter")
    found = {(r.outcome, r.statistic): r.value for r in rd.rd_quarterly(spark, data_dir).collect()}
    for outcome in OUTCOMES:
        assert same(found[outcome, "coef"], month_fit(quarters, outcome, 12, fuzzy=True, x="dob_quarter_hpv")["coef"])
    found = {(r.quintile, r.outcome, r.statistic): r.value for r in rd.rd_by_deprivation_quintile(spark, data_dir).collect()}
    parts = rates.rates_by_quintile_month(spark, data_dir).toPandas().merge(cells[["dob_month_hpv", "uptake_2"]], on="dob_month_hpv").sort_values("dob_month_hpv")
    for quintile, part in parts.groupby("wimd_imd_quintile"):
        want = month_fit(part, "dysplasia_diagnosis_rate", fuzzy=True)
        assert same(found[quintile, "dysplasia_diagnosis_rate", "coef"], want["coef"]) and same(found[quintile, "dysplasia_diagnosis_rate", "se"], want["se"])
    regions = rd.cells(spark, data_dir, segments=["region_code_census"]).toPandas()
    found = {r.region: r for r in rd.rd_by_region(spark, data_dir).collect()}
    assert set(found) == set(regions.region_code_census.dropna())
    for region, part in regions.groupby("region_code_census"):
        assert same(found[region].estimate, month_fit(part.sort_values("dob_month_hpv"), "dysplasia_diagnosis_rate", h=12)["coef"])


def least_squares(cells, outcome, two_slopes=False):
    u = cells.dob_month_hpv.to_numpy(float) - 36
    x = np.column_stack([np.ones(len(u)), u >= 0, u, *([u * (u >= 0)] if two_slopes else [])]).astype(float)
    beta, rest, *_ = np.linalg.lstsq(x, cells[outcome].to_numpy(float), rcond=None)
    covariance = np.linalg.inv(x.T @ x) * rest[0] / (len(u) - x.shape[1])
    return x, beta, covariance


def test_least_squares_fits(spark, data_dir, months):
    cells = months["non_cohort_vs_catch_up"]
    for job, two_slopes in ((rd.linear_discontinuity_outcomes, False), (rd.two_slope_discontinuity, True)):
        terms = rd.TWO_SLOPE_TERMS if two_slopes else rd.COMMON_SLOPE_TERMS
        for r in job(spark, data_dir).collect():
            _, beta, covariance = least_squares(cells, r.outcome, two_slopes)
            k = terms.index(r.term)
            assert same(r.estimate, beta[k]) and same(r.std_error, math.sqrt(covariance[k, k]))
    band = rd.fitted_discontinuity_band(spark, data_dir).where("outcome = 'dysplasia_diagnosis_rate'").toPandas().sort_values("dob_month_hpv")
    x, beta, covariance = least_squares(cells, "dysplasia_diagnosis_rate")
    assert np.allclose(band.fit, x @ beta)
    # 2.0024655 is the 97.5% point of Student's t with 57 degrees of freedom.
    assert np.allclose(band.upr - band.fit, 2.0024655 * np.sqrt(np.einsum("ij,jk,ik->i", x, covariance, x)), rtol=1e-6)
