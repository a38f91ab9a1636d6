"""Method checks of the fits on small cells built in the test.

Planted designs have known answers; the Spark estimators are also checked
against direct NumPy computations of the same formulas.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrd.operators.bandwidth import Side, best_bandwidth, neighbour_residuals, robust_bias_corrected, select_bandwidth
from cohortrd.operators.discontinuity import local_linear_rd
from cohortrd.functions.stats import t_quantile, t_two_sided_p


def _cells(spark, xs, ys, ws, ts=None, cutoff=0.0, h=100.0, key="a"):
    rows = [(key, float(x), float(y), float(w), None if ts is None else float(t), cutoff, h)
            for x, y, w, t in zip(xs, ys, ws, ts if ts is not None else [None] * len(xs))]
    return spark.createDataFrame(rows, "outcome string, x double, y double, w double, t double, cutoff double, h double")


def test_planted_sharp_jump_is_recovered(spark):
    xs = np.arange(-10, 10)
    ys = 100 + 2 * xs + 50 * (xs >= 0)
    fit = local_linear_rd(_cells(spark, xs, ys, np.full(len(xs), 3.0)), ["outcome"]).first()
    assert fit["estimate"] == pytest.approx(50.0, abs=1e-9)
    assert fit["se"] == pytest.approx(0.0, abs=1e-6)
    assert (fit["n_left"], fit["n_right"]) == (10, 10)


def test_planted_fuzzy_effect_is_recovered(spark):
    xs = np.arange(-10, 10)
    ys = 100 + 2 * xs + 50 * (xs >= 0)
    ts = 0.1 + 0.4 * (xs >= 0)
    fit = local_linear_rd(_cells(spark, xs, ys, np.ones(len(xs)), ts), ["outcome"], t="t").first()
    assert fit["estimate"] == pytest.approx(125.0, abs=1e-9)
    assert fit["jump_t"] == pytest.approx(0.4, abs=1e-12)


def test_fuzzy_with_unit_uptake_jump_equals_sharp(spark):
    rng = np.random.default_rng(3)
    xs = np.arange(-12, 12)
    ys = 5 + 0.3 * xs + 7 * (xs >= 0) + rng.normal(0, 1, len(xs))
    ws = rng.integers(5, 50, len(xs)).astype(float)
    ts = (xs >= 0).astype(float)
    cells = _cells(spark, xs, ys, ws, ts, h=8.0)
    sharp = local_linear_rd(cells, ["outcome"]).first()
    fuzzy = local_linear_rd(cells, ["outcome"], t="t").first()
    assert fuzzy["estimate"] == pytest.approx(sharp["estimate"], rel=1e-9)
    assert fuzzy["se"] == pytest.approx(sharp["se"], rel=1e-9)


def _wls_side(x, y, w):
    r = np.column_stack([np.ones_like(x), x])
    g = r.T @ (r * w[:, None])
    inv = np.linalg.inv(g)
    beta = inv @ (r * w[:, None]).T @ y
    return beta, inv, r


def test_hc0_sandwich_matches_numpy(spark):
    rng = np.random.default_rng(7)
    xs = np.arange(-15, 15).astype(float)
    ys = 3 + 0.5 * xs + 4 * (xs >= 0) + rng.normal(0, 2, len(xs))
    ws = rng.integers(1, 30, len(xs)).astype(float)
    h = 9.0
    fit = local_linear_rd(_cells(spark, xs, ys, ws, h=h), ["outcome"]).first()
    var, est = 0.0, 0.0
    for mask, sign in ((xs < 0, -1), (xs >= 0, 1)):
        m = mask & (np.abs(xs) <= h)
        beta, inv, r = _wls_side(xs[m], ys[m], ws[m])
        e = ys[m] - r @ beta
        meat = (r * (ws[m] ** 2 * e ** 2)[:, None]).T @ r
        var += (inv @ meat @ inv)[0, 0]
        est += sign * beta[0]
    assert fit["estimate"] == pytest.approx(est, rel=1e-9)
    assert fit["se"] == pytest.approx(math.sqrt(var), rel=1e-9)
    assert fit["p_value"] == pytest.approx(math.erfc(abs(est / math.sqrt(var)) / math.sqrt(2)), rel=1e-9)


def test_nearest_neighbour_variance_matches_numpy(spark):
    rng = np.random.default_rng(11)
    xs = np.array([-9, -8, -6, -5, -4, -2, -1, 0, 1, 3, 4, 5, 7, 8], dtype=float)
    ys = 10 + xs + 6 * (xs >= 0) + rng.normal(0, 1.5, len(xs))
    ws = rng.integers(2, 20, len(xs)).astype(float)
    h = 6.0
    fit = local_linear_rd(_cells(spark, xs, ys, ws, h=h), ["outcome"], variance="nn").first()
    var = 0.0
    for mask in (xs < 0, xs >= 0):
        e_all = neighbour_residuals(xs[mask], ys[mask])
        inside = np.abs(xs[mask]) <= h
        beta, inv, r = _wls_side(xs[mask][inside], ys[mask][inside], ws[mask][inside])
        e = e_all[inside]
        w = ws[mask][inside]
        meat = (r * (w ** 2 * e ** 2)[:, None]).T @ r
        var += (inv @ meat @ inv)[0, 0]
    assert fit["se"] == pytest.approx(math.sqrt(var), rel=1e-9)


def test_nn_residual_takes_ties_at_third_distance():
    xs = np.arange(0, 7, dtype=float)
    ys = np.array([0, 0, 0, 10, 0, 0, 0], dtype=float)
    res = neighbour_residuals(xs, ys)
    # Interior cell 3: neighbours at 1,1,2,2 -> J=4, mean 0.
    assert res[3] == pytest.approx(math.sqrt(4 / 5) * 10)
    # Edge cell 0: neighbours at 1,2,3 -> J=3, one of them is 10.
    assert res[0] == pytest.approx(math.sqrt(3 / 4) * (0 - 10 / 3))


def test_cell_weights_give_the_coefficients_of_a_polynomial():
    u = np.arange(12.0)
    side = Side(u, np.linspace(1, 3, 12), np.column_stack([4 - 2 * u + 0.5 * u**2]))
    assert [float(side.weights(2, k, 8) @ side.values[:, 0]) for k in range(3)] == pytest.approx([4, -2, 0.5], abs=1e-9)


def test_bandwidth_has_the_least_error():
    """The closed form equals a search over bandwidths, with variance and bias carried over from the pilot."""
    rng = np.random.default_rng(8)
    u, w = np.arange(30.0), rng.uniform(1, 2, 30)
    sides = [Side(-1 - u, w, (3 - u + 0.2 * u**2 + rng.normal(0, 2, 30))[:, None]), Side(u, w, (9 + u - 0.1 * u**2 + rng.normal(0, 2, 30))[:, None])]
    pilot, reach = 12.0, 25.0
    variance = sum(s.weights(1, 0, pilot) ** 2 @ s.noise(pilot)[:, 0] ** 2 for s in sides)
    left, right = (s.weights(1, 0, pilot) @ s.u**2 * (s.weights(2, 2, reach) @ s.values[:, 0]) for s in sides)
    tried = np.linspace(0.5, 40, 400_000)
    error = variance * pilot / tried + ((right - left) * (tried / pilot) ** 2) ** 2
    assert best_bandwidth(sides, 0, 1, pilot, reach, steady=False) == pytest.approx(tried[error.argmin()], rel=1e-4)
    assert best_bandwidth(sides, 0, 1, pilot, reach) < best_bandwidth(sides, 0, 1, pilot, reach, steady=False)


def test_fit_without_cells_keeps_its_row(spark):
    xs = np.array([-5, -4, 4, 5], dtype=float)
    near, far = (_cells(spark, xs, xs, np.ones(4), h=h, key="a") for h in (2.0, 6.0))
    found = {r.h: (r.estimate, r.n_left, r.n_right) for r in local_linear_rd(near.union(far), ["outcome"]).collect()}
    assert found[2.0] == (None, 0, 0) and found[6.0][1:] == (2, 2)


def test_side_with_one_month_gives_nulls(spark):
    xs = np.array([-1, 0, 1, 2], dtype=float)
    fit = local_linear_rd(_cells(spark, xs, xs * 2, np.ones(4)), ["outcome"]).first()
    assert fit["estimate"] is None and fit["se"] is None


def test_zero_uptake_jump_gives_nulls(spark):
    xs = np.arange(-5, 5, dtype=float)
    fit = local_linear_rd(_cells(spark, xs, xs, np.ones(10), np.full(10, 0.3)), ["outcome"], t="t").first()
    assert fit["estimate"] is None


def test_student_t_reference_values():
    # Two-sided 95% critical values of Student t, from standard tables.
    assert t_quantile(0.975, 10) == pytest.approx(2.228138852, abs=1e-8)
    assert t_quantile(0.975, 57) == pytest.approx(2.002465459, abs=1e-8)
    assert t_two_sided_p(2.228138852, 10) == pytest.approx(0.05, abs=1e-9)


def test_bandwidth_and_robust_fit_are_consistent(spark):
    rng = np.random.default_rng(2)
    xs = np.arange(0, 60, dtype=float)
    ys = 200 + 3 * xs - 0.02 * (xs - 30) ** 2 + 40 * (xs >= 36) + rng.normal(0, 15, len(xs))
    ws = rng.integers(80, 120, len(xs)).astype(float)
    h, b = select_bandwidth(xs, ys, ws, 36.0)
    assert 0 < h <= 36 and 0 < b <= 36
    rb = robust_bias_corrected(xs, ys, ws, 36.0, h, b)
    cells = _cells(spark, xs, ys, ws, cutoff=36.0, h=h).withColumn("pool", F.lit(max(h, b)))
    fit = local_linear_rd(cells, ["outcome"], variance="nn", nn_pool="pool").first()
    assert fit["estimate"] == pytest.approx(rb["estimate"], rel=1e-9)
    assert fit["se"] == pytest.approx(rb["se"], rel=1e-9)


def test_spark_fits_agree_with_the_numpy_fit_on_study_cells(spark, data_dir):
    from cohortrd.plans import discontinuity as rd

    spark_est = {(r["outcome"], r["statistic"]): r["value"] for r in rd.fuzzy_rd_outcomes(spark, data_dir).collect()}
    numpy_est = {(r["outcome"], r["design"]): r for r in rd.rd_bias_corrected_intervals(spark, data_dir).collect()}
    checked = 0
    for outcome in ("dysplasia_diagnosis_rate", "cancer_diagnosis_rate", "any_othernoncan_mortality_rate"):
        fuzzy, sharp = numpy_est[(outcome, "fuzzy")], numpy_est[(outcome, "sharp")]
        if fuzzy["estimate"] is not None:
            assert spark_est[(outcome, "coef")] == pytest.approx(fuzzy["estimate"], rel=1e-7, abs=1e-9)
            assert spark_est[(outcome, "se")] == pytest.approx(fuzzy["se"], rel=1e-7, abs=1e-9)
            checked += 1
        if sharp["estimate"] is not None:
            assert spark_est[(outcome, "sharp_disc")] == pytest.approx(sharp["estimate"], rel=1e-7, abs=1e-9)
            checked += 1
    assert checked >= 3


def _hc1_numpy(X, y):
    inv = np.linalg.inv(X.T @ X)
    beta = inv @ X.T @ y
    e = y - X @ beta
    n, p = X.shape
    classical = (e @ e / (n - p)) * inv
    hc1 = n / (n - p) * inv @ (X.T * e**2) @ X @ inv
    return beta, np.sqrt(np.diag(classical)), np.sqrt(np.diag(hc1))


def test_person_level_hc_fit_on_study_persons(spark, data_dir):
    from cohortrd.plans import common
    from cohortrd.plans import discontinuity as rd

    hc = {(r["outcome"], r["term"]): r for r in rd.person_level_hc_discontinuity(spark, data_dir).collect()}
    classical = {(r["outcome"], r["term"]): r for r in rd.person_level_linear_discontinuity(spark, data_dir).collect()}
    assert set(hc) == set(classical) and len(hc) == 12
    for key, r in classical.items():
        assert hc[key]["estimate"] == pytest.approx(r["estimate"], rel=1e-9, abs=1e-9)
        assert hc[key]["std_error"] == pytest.approx(r["std_error"], rel=1e-9, abs=1e-9)
    people = common.analysis_persons(spark, data_dir, "non_cohort_vs_catch_up").where(F.col("dob_month_hpv").isNotNull())
    pdf = people.select("dob_month_hpv", "cerv_dysp").toPandas()
    m = pdf["dob_month_hpv"].to_numpy(dtype=float)
    X = np.column_stack([np.ones(len(m)), (m >= 36).astype(float), m - 36.0])
    _, _, hc1 = _hc1_numpy(X, pdf["cerv_dysp"].to_numpy(dtype=float) * 100000)
    for i, term in enumerate(["(Intercept)", "D1", "centred_month"]):
        row = hc[("cerv_dysp", term)]
        assert row["hc1_std_error"] == pytest.approx(hc1[i], rel=1e-7)
        assert row["hc1_conf_low"] < row["estimate"] < row["hc1_conf_high"]


def test_covariate_balance_matches_a_direct_local_linear_fit(spark, data_dir):
    from cohortrd.plans import common
    from cohortrd.plans import discontinuity as rd

    got = {r["covariate"]: r for r in rd.rd_covariate_balance(spark, data_dir).collect()}
    assert set(got) == {"most_deprived_quintile_pct", "unknown_deprivation_pct", "white_ethnicity_pct"}
    people = common.analysis_persons(spark, data_dir, "non_cohort_vs_catch_up").where(F.col("dob_month_hpv").isNotNull())
    pdf = people.select("dob_month_hpv", "wimd_imd_quintile", "ethpuk11_census").toPandas()
    white = {f"{i:02d}" for i in range(1, 5)}
    pdf["most_deprived_quintile_pct"] = (pdf["wimd_imd_quintile"] == 1).astype(float)
    pdf["unknown_deprivation_pct"] = pdf["wimd_imd_quintile"].isna().astype(float)
    pdf["white_ethnicity_pct"] = pdf["ethpuk11_census"].isin(white).astype(float)
    by_month = pdf.groupby("dob_month_hpv")
    w = by_month.size()
    checked = 0
    for name, row in got.items():
        if row["estimate"] is None:
            continue
        share = by_month[name].mean() * 100.0
        x = share.index.to_numpy(dtype=float)
        u = x - 36.0
        intercepts = []
        for side in (u < 0, u >= 0):
            keep = side & (np.abs(u) <= row["h"])
            X = np.column_stack([np.ones(keep.sum()), u[keep]])
            wt = w.to_numpy(dtype=float)[keep]
            beta = np.linalg.solve(X.T @ (X * wt[:, None]), X.T @ (wt * share.to_numpy()[keep]))
            intercepts.append(beta[0])
        assert row["estimate"] == pytest.approx(intercepts[1] - intercepts[0], rel=1e-8, abs=1e-9)
        assert 0.0 <= row["p_value"] <= 1.0 and row["ci_lower"] < row["estimate"] < row["ci_upper"]
        checked += 1
    assert checked >= 2


def _weighted_intercept(u, v, w):
    X = np.column_stack([np.ones(len(u)), u])
    return np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * v))[0]


def test_donut_fits_match_the_ordinary_fit_and_a_direct_ratio(spark, data_dir):
    from cohortrd.plans import discontinuity as rd

    donut = {(r["outcome"], r["donut"]): r for r in rd.rd_donut_sensitivity(spark, data_dir).collect()}
    plain = {(r["outcome"], r["statistic"]): r["value"] for r in rd.fuzzy_rd_outcomes(spark, data_dir).collect()}
    cell_pdf = rd.cells(spark, data_dir).toPandas()
    checked = 0
    for (outcome, k), row in donut.items():
        if k == 0:
            expected = plain[(outcome, "coef")]
            assert (row["estimate"] is None) == (expected is None)
            if expected is not None:
                assert row["estimate"] == pytest.approx(expected, rel=1e-9, abs=1e-12)
        if row["estimate"] is None:
            continue
        c = cell_pdf[cell_pdf[outcome].notna() & cell_pdf["uptake_2"].notna()]
        u = c["dob_month_hpv"].to_numpy(dtype=float) - 36.0
        keep = ((u < -k) | (u >= k)) & (np.abs(u) <= row["h"])
        w = c["total_population"].to_numpy(dtype=float)
        jumps = []
        for col in (outcome, "uptake_2"):
            v = c[col].to_numpy(dtype=float)
            left, right = keep & (u < 0), keep & (u >= 0)
            jumps.append(_weighted_intercept(u[right], v[right], w[right]) - _weighted_intercept(u[left], v[left], w[left]))
        assert row["estimate"] == pytest.approx(jumps[0] / jumps[1], rel=1e-8)
        checked += 1
    assert checked >= 3


def test_birth_density_jump_matches_a_direct_fit_of_monthly_counts(spark, data_dir):
    from cohortrd.plans import common
    from cohortrd.plans import discontinuity as rd

    row = rd.birth_density_discontinuity(spark, data_dir).first()
    months = (
        common.analysis_persons(spark, data_dir, "non_cohort_vs_catch_up")
        .where(F.col("dob_month_hpv").isNotNull())
        .select("dob_month_hpv").toPandas()["dob_month_hpv"]
    )
    counts = months.value_counts().sort_index()
    u = counts.index.to_numpy(dtype=float) - 36.0
    v = counts.to_numpy(dtype=float)
    keep = np.abs(u) <= row["h"]
    ones = np.ones(len(u))
    right, left = keep & (u >= 0), keep & (u < 0)
    jump = _weighted_intercept(u[right], v[right], ones[right]) - _weighted_intercept(u[left], v[left], ones[left])
    assert row["estimate"] == pytest.approx(jump, rel=1e-8, abs=1e-9)
    assert row["n_left"] == left.sum() and row["n_right"] == right.sum()
