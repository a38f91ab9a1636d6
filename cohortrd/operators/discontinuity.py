"""Local-linear regression discontinuity on aggregated cells, as Spark aggregations.

Input is a frame of cells: group keys, running variable ``x``, outcome ``y``,
weight ``w`` (cell population), optionally treatment uptake ``t`` (fuzzy
design), and per-row ``cutoff`` and bandwidth ``h`` columns. Because cut-off
and bandwidth are columns, a sweep over many cut-offs, bandwidths, outcomes
or population segments is one job: each grid point is just another key.

Per side of the cut-off (``u = x - cutoff``; left ``u < 0``, right ``u >= 0``;
cells with ``|u| <= h``; uniform kernel) the weighted fit of ``y`` on
``(1, u)`` needs only the sums ``S0=Σw, S1=Σwu, S2=Σwu², T0=Σwy, T1=Σwuy``:
intercept ``(S2 T0 - S1 T1) / D`` with ``D = S0 S2 - S1²``. The jump is the
right intercept minus the left one; the fuzzy estimate is the outcome jump
over the uptake jump. Variance is the sandwich ``G⁻¹ (Σ w² e² r r') G⁻¹``
per side, summed over sides, with ``e`` either the fitted residual (``hc0``)
or the nearest-neighbour residual (``nn``): ``sqrt(J/(J+1))`` times the gap
between a cell and the mean of its ``J`` nearest cells on the same side (at
least three, all cells tied at the third-nearest distance included). For the
fuzzy estimate the residual is ``e_y/τ_T - τ_Y e_t/τ_T²``.

Each stage is a grouped aggregation over the cells followed by a join of the
per-group results (one row per group and side) back onto the cells; the
neighbour search is a window over the side's cells ordered by ``x``.
Requirements: one cell per ``x`` within a group and side (cells are built by
grouping on ``x``), non-null keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import Z_975, normal_p_value

NN_MATCHES = 3


def nn_residuals(
    cells: DataFrame, keys: Sequence[str], values: Sequence[str], pool: Column | None = None, matches: int = NN_MATCHES
) -> DataFrame:
    """Add ``_nn_<v>`` nearest-neighbour residuals for each column in ``values``.

    Neighbours are the other cells on the same side of the cut-off (within
    ``pool`` distance of the cut-off when given; cells outside the pool get
    null). With one cell per ``x`` the ``matches`` nearest cells on each
    side of a cell lie within ``matches`` rows of it, and the cells of the
    pool are contiguous in ``x`` on each side, so a frame of ``±matches``
    rows holds every candidate, ties at the last distance included.
    """
    in_pool = F.lit(True) if pool is None else F.coalesce(F.abs(F.col("_u")) <= pool, F.lit(False))
    w = Window.partitionBy(*keys, "_side").orderBy("_x").rowsBetween(-matches, matches)
    d = cells.withColumn("_in_pool", in_pool)
    near = F.collect_list(
        F.struct(F.col("_x").alias("x"), F.col("_in_pool").alias("p"), *[F.col(v).alias(v) for v in values])
    ).over(w)
    d = d.withColumn("_others", F.filter(near, lambda e: (e["x"] != F.col("_x")) & e["p"]))
    dists = F.array_sort(F.transform("_others", lambda e: F.abs(e["x"] - F.col("_x"))))
    d = d.withColumn("_kth", F.element_at(dists, F.least(F.lit(matches), F.size(dists))))
    d = d.withColumn("_chosen", F.filter("_others", lambda e: F.abs(e["x"] - F.col("_x")) <= F.col("_kth")))
    j = F.size("_chosen").cast("double")
    for v in values:
        mean = F.try_divide(F.aggregate("_chosen", F.lit(0.0), lambda acc, e: acc + e[v].cast("double")), j)
        d = d.withColumn(
            "_nn_" + v, F.when(F.col("_in_pool") & (j > 0), F.sqrt(F.try_divide(j, j + 1)) * (F.col(v) - mean))
        )
    return d.drop("_in_pool", "_others", "_kth", "_chosen")


def local_linear_rd(
    cells: DataFrame,
    keys: Sequence[str],
    x: str = "x",
    y: str = "y",
    w: str = "w",
    t: str | None = None,
    cutoff: str = "cutoff",
    h: str = "h",
    variance: str = "hc0",
    nn_pool: str | None = None,
) -> DataFrame:
    """Sharp (``t`` None) or fuzzy local-linear discontinuity per group of ``keys``.

    ``keys`` must include whatever distinguishes fits (outcome, segment, and the
    ``cutoff``/``h`` columns when they vary). ``variance`` is ``hc0`` or ``nn``;
    for ``nn`` the neighbour pool is every cell of the side, or the cells
    within ``nn_pool`` (a column) of the cut-off. Returns one row per group in ``cells``:
    estimate, se, ci_lower, ci_upper, p_value, n_left, n_right, jump_y,
    jump_t (null for sharp). Statistics are null when a side has fewer than
    two distinct ``x`` within ``h`` or the uptake jump is 0.

    The cells are hash-partitioned once by the fit keys; every later step
    (neighbour window, per-side sums, jumps, sandwich, final roll-up) runs on
    that partitioning without another exchange.
    """
    keys = list(keys)
    for k in (cutoff, h):
        if k not in keys:
            keys.append(k)
    vals = ["_y"] + (["_t"] if t else [])
    d = cells.select(
        *keys,
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
        F.col(w).cast("double").alias("_w"),
        *([F.col(t).cast("double").alias("_t")] if t else []),
        *([F.col(nn_pool).cast("double").alias("_pool")] if nn_pool else []),
    ).where(F.col("_x").isNotNull() & F.col("_y").isNotNull() & F.col("_w").isNotNull())
    if t:
        d = d.where(F.col("_t").isNotNull())
    # One string key per fit: partitioning on it once serves every window and
    # the final roll-up (floating-point keys would be re-normalised and
    # re-shuffled by each operator).
    d = d.withColumns(
        {
            "_u": F.col("_x") - F.col(cutoff),
            "_side": (F.col("_x") >= F.col(cutoff)).cast("int"),
            "_fit": F.to_json(F.struct(*keys)),
        }
    ).repartition("_fit")
    if variance == "nn":
        d = nn_residuals(d, ["_fit"], vals, F.col("_pool") if nn_pool else None)
    elif variance != "hc0":
        raise ValueError("variance must be 'hc0' or 'nn'")
    inside = d.where(F.abs(F.col("_u")) <= F.col(h))

    side = Window.partitionBy("_fit", "_side")
    fit = Window.partitionBy("_fit")
    wt, u = F.col("_w"), F.col("_u")
    s = inside.withColumns(
        {
            "_n": F.count(F.lit(1)).over(side),
            "_nx": F.size(F.collect_set("_x").over(side)),
            "_S0": F.sum(wt).over(side),
            "_S1": F.sum(wt * u).over(side),
            "_S2": F.sum(wt * u * u).over(side),
            **{f"_T0{v}": F.sum(wt * F.col(v)).over(side) for v in vals},
            **{f"_T1{v}": F.sum(wt * u * F.col(v)).over(side) for v in vals},
        }
    ).withColumn("_D", F.col("_S0") * F.col("_S2") - F.col("_S1") * F.col("_S1"))
    for v in vals:
        s = s.withColumns(
            {
                f"_a{v}": F.try_divide(F.col("_S2") * F.col(f"_T0{v}") - F.col("_S1") * F.col(f"_T1{v}"), F.col("_D")),
                f"_b{v}": F.try_divide(F.col("_S0") * F.col(f"_T1{v}") - F.col("_S1") * F.col(f"_T0{v}"), F.col("_D")),
            }
        )
    # Right-minus-left jumps, visible on every cell of the fit.
    s = s.withColumns(
        {
            f"_{c}_{k}": F.max(F.when(F.col("_side") == k, F.col(c))).over(fit)
            for k in (0, 1)
            for c in ["_n", "_nx"] + [f"_a{v}" for v in vals]
        }
    )
    s = s.withColumns(
        {
            "jump_y": F.col("__a_y_1") - F.col("__a_y_0"),
            "jump_t": (F.col("__a_t_1") - F.col("__a_t_0")) if t else F.lit(None).cast("double"),
        }
    )
    if variance == "hc0":
        res = {v: F.col(v) - F.col(f"_a{v}") - F.col(f"_b{v}") * u for v in vals}
    else:
        res = {v: F.col("_nn_" + v) for v in vals}
    if t:
        e = F.try_divide(res["_y"], F.col("jump_t")) - F.try_divide(
            F.col("jump_y") * res["_t"], F.col("jump_t") * F.col("jump_t")
        )
    else:
        e = res["_y"]
    s = s.withColumn("_e2w2", e * e * wt * wt).withColumns(
        {
            "_M00": F.sum("_e2w2").over(side),
            "_M01": F.sum(F.col("_e2w2") * u).over(side),
            "_M11": F.sum(F.col("_e2w2") * u * u).over(side),
        }
    ).withColumn(
        "_V",
        F.try_divide(
            F.col("_S2") * F.col("_S2") * F.col("_M00")
            - 2 * F.col("_S2") * F.col("_S1") * F.col("_M01")
            + F.col("_S1") * F.col("_S1") * F.col("_M11"),
            F.col("_D") * F.col("_D"),
        ),
    )
    # One row per fit: each side's variance counted once (it repeats on the side's cells).
    out = s.groupBy("_fit", *keys).agg(
        F.first("jump_y").alias("jump_y"),
        F.first("jump_t").alias("jump_t"),
        F.first("__n_0").alias("_n_0"),
        F.first("__n_1").alias("_n_1"),
        F.first("__nx_0").alias("_nx_0"),
        F.first("__nx_1").alias("_nx_1"),
        F.sum(F.col("_V") / F.col("_n")).alias("_var"),
    ).withColumn("_nsides", F.col("_n_0").isNotNull().cast("int") + F.col("_n_1").isNotNull().cast("int"))
    ok = (
        (F.coalesce(F.col("_nx_0"), F.lit(0)) >= 2)
        & (F.coalesce(F.col("_nx_1"), F.lit(0)) >= 2)
        & (F.col("_nsides") == 2)
    )
    if t:
        ok = ok & (F.col("jump_t") != 0)
        est = F.try_divide(F.col("jump_y"), F.col("jump_t"))
    else:
        est = F.col("jump_y")
    out = out.withColumns({"estimate": F.when(ok, est), "se": F.when(ok, F.sqrt("_var"))}).withColumns(
        {
            "ci_lower": F.col("estimate") - F.lit(Z_975) * F.col("se"),
            "ci_upper": F.col("estimate") + F.lit(Z_975) * F.col("se"),
            "_z": F.try_divide(F.col("estimate"), F.col("se")),
            "n_left": F.coalesce(F.col("_n_0"), F.lit(0)).cast("long"),
            "n_right": F.coalesce(F.col("_n_1"), F.lit(0)).cast("long"),
        }
    ).withColumn("p_value", normal_p_value(F.col("_z")))
    nx_ok = (F.coalesce(F.col("_nx_0"), F.lit(0)) >= 2) & (F.coalesce(F.col("_nx_1"), F.lit(0)) >= 2)
    out = out.withColumns({"jump_y": F.when(nx_ok, F.col("jump_y")), "jump_t": F.when(nx_ok, F.col("jump_t"))})
    # Fits without any cell inside the bandwidth keep their row.
    asked = cells.select(*keys, F.to_json(F.struct(*keys)).alias("_fit")).dropDuplicates(["_fit"])
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_left", "n_right")]
    return asked.join(out.drop(*keys), "_fit", "left").select(
        *keys, "estimate", "se", "ci_lower", "ci_upper", "p_value", *counts, "jump_y", "jump_t"
    )
