"""Discontinuity jobs: least-squares fits and local-linear RD on birth-interval cells.

Persons are reduced to cells (one per birth month or quarter, optionally per
segment such as a deprivation quintile or region) by one grouped
aggregation; every fit then runs on cells, with outcomes, cut-offs,
bandwidths and segments as grouping keys so that a whole family of fits is
one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CUTOFF, DEFAULT_UPTAKE_DEFINITION, LINEAR_OUTCOMES, RATE_SCALE, RD_OUTCOMES
from ..functions.numeric import effectiveness, log_odds_of_rate
from ..functions.stats import t_critical, t_p_value
from ..operators.bandwidth import mse_bandwidths, robust_fits
from ..operators.cohort import ethnicity_group
from ..operators.discontinuity import local_linear_rd
from ..operators.rates import rates_by
from ..operators.regression import coefficient_table, fitted_with_band, ols, ols_from_cells
from ..session import materialise, output_path
from ..sinks import datasets
from ..sources.lookups import uptake_long
from ..sources.tables import UPTAKE, read_table
from . import common
from .persons import DEFAULT_COMPARISON

MONTH = "dob_month_hpv"
QUARTER = "dob_quarter_hpv"


def cells(
    spark: SparkSession,
    data_dir: str,
    comparison: str = DEFAULT_COMPARISON,
    interval: str = MONTH,
    segments: Sequence[str] = (),
    persons: DataFrame | None = None,
) -> DataFrame:
    """Unrounded rates per (segments, interval) with the interval's cohort and uptake.

    Each cell gets the cohort band of its persons' birth dates (one band per
    month or quarter, as bands start on the first of a month) and the uptake
    fraction of that cohort under each definition (``uptake_1``..``uptake_3``).
    Null intervals are dropped. ``persons`` may carry already built analysis
    persons (any comparisons; this comparison's rows are used).
    """
    p = common.select_persons(spark, data_dir, comparison, persons).where(F.col(interval).isNotNull())
    rates = rates_by(p, [*segments, interval], also=[F.min("cohort").alias("cohort")])
    uptake = uptake_long(read_table(spark, data_dir, UPTAKE)).groupBy("cohort").pivot("definition", [1, 2, 3]).agg(
        F.first("uptake")
    )
    uptake = uptake.select("cohort", *[F.col(str(k)).alias(f"uptake_{k}") for k in (1, 2, 3)])
    return materialise(rates.join(uptake, "cohort", "left"))


def long_cells(df: DataFrame, outcomes: Sequence[str], x: str, segments: Sequence[str] = (), definition: int = DEFAULT_UPTAKE_DEFINITION) -> DataFrame:
    """One row per (segments, outcome, cell): ``x``, ``y`` (the rate), ``w``, ``t``."""
    return df.select(
        *segments,
        F.col(x).alias("x"),
        F.col("total_population").alias("w"),
        F.col(f"uptake_{definition}").alias("t"),
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("y")) for o in outcomes])).alias("o"),
    ).select(*segments, "o.outcome", "x", "o.y", "w", "t")


# ---------------------------------------------------------------- least squares

COMMON_SLOPE_TERMS = ["(Intercept)", "D1", "centred_month"]
TWO_SLOPE_TERMS = ["(Intercept)", "D1", "centred_month", "D1:centred_month"]


def _regressors(cutoff: int, two_slopes: bool = False) -> list[tuple[str, Column]]:
    d = (F.col("x") >= cutoff).cast("double")
    u = (F.col("x") - F.lit(cutoff)).cast("double")
    regs = [("(Intercept)", F.lit(1.0)), ("D1", d), ("centred_month", u)]
    if two_slopes:
        regs.append(("D1:centred_month", d * u))
    return regs


def linear_fits(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF,
    two_slopes: bool = False, persons: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    long = long_cells(cells(spark, data_dir, comparison, persons=persons), LINEAR_OUTCOMES, MONTH)
    regs = _regressors(cutoff, two_slopes)
    return long, ols(long, ["outcome"], F.col("y"), regs)


def linear_discontinuity_outcomes(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF,
    name: str | None = None, persons: DataFrame | None = None,
) -> DataFrame:
    """Common-slope least-squares discontinuity per outcome; one CSV per outcome is written."""
    _, fits = linear_fits(spark, data_dir, comparison, cutoff, persons=persons)
    table = coefficient_table(fits, ["outcome"], COMMON_SLOPE_TERMS)
    written = datasets.replace_dataset(table, output_path(spark, name or f"linear_discontinuity_{comparison}"))
    datasets.write_csv(written, output_path(spark, (name or f"linear_discontinuity_{comparison}") + "_csv"), partition_by="outcome")
    return written


def two_slope_discontinuity(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Least-squares discontinuity with a separate slope on each side."""
    _, fits = linear_fits(spark, data_dir, comparison, cutoff, two_slopes=True)
    return coefficient_table(fits, ["outcome"], TWO_SLOPE_TERMS)


def fitted_discontinuity_band(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Observed rate, fitted value and 95% confidence band per outcome and month."""
    long, fits = linear_fits(spark, data_dir, comparison, cutoff)
    banded = fitted_with_band(long, fits, ["outcome"], _regressors(cutoff))
    return banded.select("outcome", F.col("x").alias(MONTH), F.col("y").alias("rate"), "fit", "lwr", "upr")


# Person flags behind the four linear outcomes, in the same order.
PERSON_FLAGS = ["cerv_dysp", "cerv_can", "cerv_canc_death", "any_other_noncanc_death"]


def person_level_linear_discontinuity(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Common-slope fit on person rows (outcome = 100000 × flag)."""
    p = common.analysis_persons(spark, data_dir, comparison).where(F.col(MONTH).isNotNull())
    long = p.select(
        F.col(MONTH).alias("x"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("outcome"), (F.col(f) * RATE_SCALE).cast("double").alias("y")) for f in PERSON_FLAGS])).alias("o"),
    ).select("o.outcome", "x", "o.y")
    fits = ols(long, ["outcome"], F.col("y"), _regressors(cutoff))
    return coefficient_table(fits, ["outcome"], COMMON_SLOPE_TERMS).select("outcome", "term", "estimate", "std_error")


def person_level_hc_discontinuity(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF,
    level: float = 0.95,
) -> DataFrame:
    """Common-slope fit on person rows with heteroskedasticity-robust (HC1) errors.

    The outcome is a 0/1 flag times 100,000, so its variance differs between
    months with different rates; the classical errors assume it does not.
    Persons reduce to (outcome, birth month) cells holding the count,
    ``sum(y)`` and ``sum(y^2)``, from which the person-level coefficients,
    classical errors and HC1 sandwich are exact. One row per (outcome, term).
    """
    p = common.analysis_persons(spark, data_dir, comparison).where(F.col(MONTH).isNotNull())
    long = p.select(
        F.col(MONTH).alias("x"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("outcome"), (F.col(f) * RATE_SCALE).cast("double").alias("y")) for f in PERSON_FLAGS])).alias("o"),
    ).select("o.outcome", "x", "o.y")
    person_cells = materialise(
        long.groupBy("outcome", "x").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("sum_y"), F.sum(F.col("y") * F.col("y")).alias("sum_y2")
        )
    )
    fits = ols_from_cells(person_cells, ["outcome"], _regressors(cutoff))
    k = len(COMMON_SLOPE_TERMS)
    rows = fits.select(
        "outcome", "dof",
        F.explode(F.array(*[
            F.struct(
                F.lit(t).alias("term"),
                F.element_at("beta", i + 1).alias("estimate"),
                F.sqrt(F.element_at("vcov", i * k + i + 1)).alias("std_error"),
                F.sqrt(F.element_at("vcov_hc1", i * k + i + 1)).alias("hc1_std_error"),
            )
            for i, t in enumerate(COMMON_SLOPE_TERMS)
        ])).alias("c"),
    ).select("outcome", "dof", "c.*")
    crit = t_critical(F.col("dof"), level)
    stat = F.try_divide(F.col("estimate"), F.col("hc1_std_error"))
    return rows.withColumn("hc1_statistic", stat).select(
        "outcome", "term", "estimate", "std_error", "hc1_std_error", "hc1_statistic",
        t_p_value(F.col("hc1_statistic"), F.col("dof")).alias("hc1_p_value"),
        (F.col("estimate") - crit * F.col("hc1_std_error")).alias("hc1_conf_low"),
        (F.col("estimate") + crit * F.col("hc1_std_error")).alias("hc1_conf_high"),
    )


# ---------------------------------------------------------------- local linear RD


def _with_grid(df: DataFrame, cutoffs: Sequence[float] | None = None, bandwidths: Sequence[float] | None = None) -> DataFrame:
    out = df
    if cutoffs is not None:
        out = out.withColumn("cutoff", F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])))
    if bandwidths is not None:
        out = out.withColumn("h", F.explode(F.array(*[F.lit(float(h)) for h in bandwidths])))
    return out


def sharp_rd_fixed_bandwidth(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    outcome: str = "dysplasia_diagnosis_rate", cutoff: int = DEFAULT_CUTOFF, h: float = 12.0,
) -> DataFrame:
    """Sharp local-linear discontinuity at a given bandwidth with robust (HC0) standard error."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison), [outcome], MONTH), [cutoff], [h])
    fit = local_linear_rd(long, ["outcome"], variance="hc0")
    return fit.select("estimate", "se", "ci_lower", "ci_upper", "p_value", "n_left", "n_right")


def fuzzy_rd_fixed_bandwidth(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    outcome: str = "dysplasia_diagnosis_rate", cutoff: int = DEFAULT_CUTOFF, h: float = 12.0,
    definition: int = DEFAULT_UPTAKE_DEFINITION,
) -> DataFrame:
    """Fuzzy discontinuity (outcome jump over uptake jump) at a given bandwidth."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison), [outcome], MONTH, definition=definition), [cutoff], [h])
    fit = local_linear_rd(long, ["outcome"], t="t", variance="hc0")
    return fit.select("estimate", "se", "ci_lower", "ci_upper", "p_value", "jump_y", "jump_t")


def rd_nn_standard_error(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    outcome: str = "dysplasia_diagnosis_rate", cutoff: int = DEFAULT_CUTOFF, h: float = 12.0,
) -> DataFrame:
    """Sharp discontinuity at a given bandwidth with nearest-neighbour standard error."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison), [outcome], MONTH), [cutoff], [h])
    fit = local_linear_rd(long, ["outcome"], variance="nn")
    return fit.select("estimate", "se", "ci_lower", "ci_upper", "p_value")


def rd_effectiveness(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    outcomes: Sequence[str] = RD_OUTCOMES, cutoff: int = DEFAULT_CUTOFF, h: float = 12.0,
    definition: int = DEFAULT_UPTAKE_DEFINITION,
) -> DataFrame:
    """Vaccine effectiveness from a fuzzy fit on log-odds at a given bandwidth."""
    long = long_cells(cells(spark, data_dir, comparison), outcomes, MONTH, definition=definition).withColumn(
        "y", log_odds_of_rate(F.col("y"))
    )
    dropped = long.groupBy("outcome").agg(F.count(F.when(F.col("y").isNull(), 1)).alias("n_dropped"))
    fit = local_linear_rd(_with_grid(long.where(F.col("y").isNotNull()), [cutoff], [h]), ["outcome"], t="t", variance="hc0")
    a, b = effectiveness(F.col("ci_lower")), effectiveness(F.col("ci_upper"))
    return dropped.join(fit, "outcome", "left").select(
        "outcome",
        effectiveness(F.col("estimate")).alias("ve"),
        F.least(a, b).alias("ve_lower"),
        F.greatest(a, b).alias("ve_upper"),
        "n_dropped",
    )


def placebo_cutoff_sweep(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    outcome: str = "dysplasia_diagnosis_rate", h: float = 12.0,
) -> DataFrame:
    """Sharp fits at every candidate cut-off month (fixed bandwidth), one row per cut-off."""
    long = long_cells(cells(spark, data_dir, comparison), [outcome], MONTH)
    bounds = long.groupBy("outcome").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    grid = (
        long.join(bounds, "outcome")
        .withColumn("cutoff", F.explode(F.sequence(F.col("_lo") + 2, F.col("_hi") - 1)))
        .withColumns({"cutoff": F.col("cutoff").cast("double"), "h": F.lit(float(h))})
    )
    fit = local_linear_rd(grid, ["outcome"], variance="hc0")
    return fit.select(F.col("cutoff").cast("int").alias("cutoff"), "estimate", "se", "p_value", "n_left", "n_right")


BANDWIDTHS = (6, 9, 12, 18, 24, 36)


def bandwidth_sensitivity(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    bandwidths: Sequence[int] = BANDWIDTHS, cutoff: int = DEFAULT_CUTOFF,
    definition: int = DEFAULT_UPTAKE_DEFINITION,
) -> DataFrame:
    """Sharp and fuzzy estimates at month 36 for a range of fixed bandwidths."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison), RD_OUTCOMES, MONTH, definition=definition), [cutoff], bandwidths)
    sharp = local_linear_rd(long, ["outcome"], variance="hc0").withColumn("design", F.lit("sharp"))
    fuzzy = local_linear_rd(long, ["outcome"], t="t", variance="hc0").withColumn("design", F.lit("fuzzy"))
    return sharp.unionByName(fuzzy).select(
        "outcome", F.col("h").cast("int").alias("h"), "design", "estimate", "se", "p_value"
    )


def rd_by_region(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    h: float = 12.0, cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Sharp dysplasia-rate discontinuity fitted separately per region."""
    c = cells(spark, data_dir, comparison, segments=["region_code_census"])
    long = _with_grid(
        long_cells(c.where(F.col("region_code_census").isNotNull()), ["dysplasia_diagnosis_rate"], MONTH, ["region_code_census"]),
        [cutoff], [h],
    )
    fit = local_linear_rd(long, ["region_code_census", "outcome"], variance="hc0")
    return fit.select(
        F.col("region_code_census").alias("region"), "estimate", "se", "ci_lower", "ci_upper", "p_value", "n_left", "n_right"
    )


# ------------------------------------------------- data-driven bandwidth fits


def rd_fit_mse(long: DataFrame, keys: Sequence[str], fuzzy: bool) -> DataFrame:
    """Local-linear fits with the MSE-optimal bandwidth and nearest-neighbour variance.

    ``long`` holds cells with ``x, y, w, t, cutoff`` and the ``keys`` of each fit.
    Residual neighbours are sought among the cells within ``max(h, b)``.
    """
    keys = [*keys, "cutoff"] if "cutoff" not in keys else list(keys)
    bw = mse_bandwidths(long, keys, t="t" if fuzzy else None)
    with_h = common.join_on(long, bw, keys).withColumn("_pool", F.greatest("h", "b"))
    fit = local_linear_rd(with_h.where(F.col("h").isNotNull()), keys, t="t" if fuzzy else None, variance="nn", nn_pool="_pool")
    return common.join_on(bw, fit, [*keys, "h"], "left")


def _statistics(df: DataFrame, keys: Sequence[str], stats: dict[str, Column | str]) -> DataFrame:
    def col(v):
        return F.col(v) if isinstance(v, str) else v

    return df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("statistic"), col(v).cast("double").alias("value")) for k, v in stats.items()
        ])).alias("s"),
    ).select(*keys, "s.statistic", "s.value")


# Statistic name -> fit column it reports.
FUZZY_STATS = {
    "coef": "estimate", "ci_lower": "ci_lower", "ci_upper": "ci_upper",
    "p_value": "p_value", "se": "se", "discontinuity": "jump_y",
}
SHARP_STATS = {
    "sharp_disc": "estimate", "ci_lower_disc": "ci_lower", "ci_upper_disc": "ci_upper", "p_value_disc": "p_value",
}


def rd_estimates(
    long: DataFrame,
    keys: Sequence[str],
    effectiveness_fit: bool = True,
    sharp_stats: dict[str, Column | str] = SHARP_STATS,
    fuzzy_stats: dict[str, Column | str] = FUZZY_STATS,
) -> DataFrame:
    """Fuzzy and sharp fits (and the log-odds effectiveness fit) in long form.

    The designs are stacked under a ``_design`` key and fitted as one family:
    a sharp fit is the fuzzy fit whose uptake is the cut-off indicator itself
    (uptake jump exactly 1, no uptake residual, and the bandwidth selector
    takes the sharp constants when uptake is constant on each side), so one
    bandwidth pass and one local-linear pass serve all designs.
    """
    keys = list(keys)
    cols = long.columns
    designs = [
        long.withColumn("_design", F.lit("fuzzy")),
        long.withColumn("t", (F.col("x") >= F.col("cutoff")).cast("double")).withColumn("_design", F.lit("sharp")),
    ]
    stats = {"fuzzy": fuzzy_stats, "sharp": sharp_stats}
    if effectiveness_fit:
        lo = long.withColumn("y", log_odds_of_rate(F.col("y"))).where(F.col("y").isNotNull())
        designs.append(lo.withColumn("_design", F.lit("ve")))
        a, b = effectiveness(F.col("ci_lower")), effectiveness(F.col("ci_upper"))
        stats["ve"] = {"ve": effectiveness(F.col("estimate")), "ve_lower": F.least(a, b), "ve_upper": F.greatest(a, b)}
    stacked = designs[0]
    for d in designs[1:]:
        stacked = stacked.unionByName(d.select(*cols, "_design"))
    fit = rd_fit_mse(stacked, ["_design", *keys], True)

    def col(v):
        return F.col(v) if isinstance(v, str) else v

    def rows(design_stats: dict[str, Column | str]) -> Column:
        return F.array(*[F.struct(F.lit(k).alias("statistic"), col(v).cast("double").alias("value")) for k, v in design_stats.items()])

    chosen = None
    for design, design_stats in stats.items():
        cond = F.col("_design") == design
        chosen = F.when(cond, rows(design_stats)) if chosen is None else chosen.when(cond, rows(design_stats))
    found = fit.select(*keys, "cutoff", F.explode(chosen).alias("s")).select(*keys, "cutoff", "s.statistic", "s.value")
    # A fit without usable cells, such as the log-odds of an outcome that never occurs, still has its rows.
    names = F.array(*[F.lit(name) for design_stats in stats.values() for name in design_stats])
    every = long.select(*keys, "cutoff").distinct().withColumn("statistic", F.explode(names))
    by = [*keys, "cutoff", "statistic"]
    same = [F.col(f"every.{k}").eqNullSafe(F.col(f"found.{k}")) for k in by]
    return every.alias("every").join(found.alias("found"), same, "left").select(*[f"every.{k}" for k in by], "found.value")


def fuzzy_rd_estimates(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    cutoff: int = DEFAULT_CUTOFF, persons: DataFrame | None = None,
) -> DataFrame:
    """The estimates of ``fuzzy_rd_outcomes``, not written."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison, persons=persons), RD_OUTCOMES, MONTH), [cutoff])
    return rd_estimates(long, ["outcome"]).select("outcome", "statistic", "value")


def fuzzy_rd_outcomes(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    cutoff: int = DEFAULT_CUTOFF, name: str | None = None, persons: DataFrame | None = None,
) -> DataFrame:
    """Fuzzy, sharp and effectiveness estimates at month 36 per outcome; written as CSV."""
    est = fuzzy_rd_estimates(spark, data_dir, comparison, cutoff, persons)
    written = datasets.replace_dataset(est, output_path(spark, name or f"fuzzy_rd_{comparison}"))
    datasets.write_csv(written, output_path(spark, (name or f"fuzzy_rd_{comparison}") + "_csv"))
    return written


def fuzzy_rd_routine_vs_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fuzzy RD estimates for the catch-up versus routine comparison."""
    return fuzzy_rd_outcomes(spark, data_dir, "routine_vs_catch_up")


SENSITIVITY_CUTOFFS = (34, 35, 36, 37, 38)
SENSITIVITY_OUTCOMES = ("dysplasia_diagnosis_rate", "cancer_diagnosis_rate")


def cutoff_estimates(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    cutoffs: Sequence[int] = SENSITIVITY_CUTOFFS, outcomes: Sequence[str] = SENSITIVITY_OUTCOMES,
    persons: DataFrame | None = None,
) -> DataFrame:
    """The estimates of ``cutoff_sensitivity``, not written."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison, persons=persons), outcomes, MONTH), cutoffs)
    return _statistics(rd_fit_mse(long, ["outcome"], True), ["outcome", "cutoff"], FUZZY_STATS).select(
        "outcome", F.col("cutoff").cast("int").alias("cutoff"), "statistic", "value"
    )


def cutoff_sensitivity(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    cutoffs: Sequence[int] = SENSITIVITY_CUTOFFS, outcomes: Sequence[str] = SENSITIVITY_OUTCOMES,
    name: str | None = None, persons: DataFrame | None = None,
) -> DataFrame:
    """Fuzzy fit repeated over cut-offs 34-38; written as CSV."""
    est = cutoff_estimates(spark, data_dir, comparison, cutoffs, outcomes, persons)
    written = datasets.replace_dataset(est, output_path(spark, name or f"cutoff_sensitivity_{comparison}"))
    datasets.write_csv(written, output_path(spark, (name or f"cutoff_sensitivity_{comparison}") + "_csv"))
    return written


def birth_density_discontinuity(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Discontinuity at the cut-off in the number of study persons per birth month.

    A binned density check: each birth month's person count is one
    observation (equal weights), fitted local-linearly on each side with the
    MSE-optimal bandwidth and nearest-neighbour variance. A jump would mean
    the population bunches on one side of the cut-off.
    """
    p = common.analysis_persons(spark, data_dir, comparison).where(F.col(MONTH).isNotNull())
    counts = p.groupBy(MONTH).agg(F.count(F.lit(1)).alias("persons"))
    long = counts.select(
        F.lit("persons_per_month").alias("outcome"), F.col(MONTH).alias("x"),
        F.col("persons").cast("double").alias("y"), F.lit(1.0).alias("w"),
    )
    fit = rd_fit_mse(_with_grid(materialise(long), [cutoff]), ["outcome"], False)
    return fit.select(
        F.col("cutoff").cast("int").alias("cutoff"), "h", "estimate", "se", "ci_lower", "ci_upper", "p_value",
        "n_left", "n_right",
    )


DONUTS = (0, 1, 2)


def rd_donut_sensitivity(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    outcomes: Sequence[str] = RD_OUTCOMES, donuts: Sequence[int] = DONUTS, cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fuzzy fit at the cut-off leaving out the months nearest to it.

    For a donut of ``k`` the cells with ``-k <= x - cutoff < k`` (``k`` birth
    months on each side) are dropped before the bandwidth is chosen and the
    fit is made; ``k = 0`` is the ordinary fit. Birth dates heaped on, or
    misrecorded around, the cut-off would move the estimate as ``k`` grows.
    Donuts are a grouping key, so every donut is fitted in one grouped pass.
    """
    long = _with_grid(long_cells(cells(spark, data_dir, comparison), outcomes, MONTH), [cutoff])
    grid = long.withColumn("donut", F.explode(F.array(*[F.lit(int(k)) for k in donuts])))
    u = F.col("x") - F.col("cutoff")
    kept = grid.where((u < -F.col("donut")) | (u >= F.col("donut")))
    fit = rd_fit_mse(kept, ["outcome", "donut"], True)
    return fit.select(
        "outcome", "donut", F.col("cutoff").cast("int").alias("cutoff"), "h",
        "estimate", "se", "ci_lower", "ci_upper", "p_value", "n_left", "n_right",
    )


def rd_mse_bandwidth(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON,
    outcomes: Sequence[str] = RD_OUTCOMES, cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """MSE-optimal ``h`` and bias bandwidth ``b`` per outcome for sharp and fuzzy designs."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison), outcomes, MONTH), [cutoff])
    # Both designs in one selector pass: the sharp design is the fuzzy one whose
    # uptake is the cut-off indicator (constant on each side).
    sharp = long.withColumn("t", (F.col("x") >= F.col("cutoff")).cast("double")).withColumn("design", F.lit("sharp"))
    stacked = sharp.unionByName(long.withColumn("design", F.lit("fuzzy")))
    bw = mse_bandwidths(stacked, ["design", "outcome"], t="t")
    return bw.select("outcome", F.col("cutoff").cast("int").alias("cutoff"), "design", "h", "b")


def rd_quarterly(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = 12) -> DataFrame:
    """Sharp and fuzzy fits with birth quarter as running variable (cut-off quarter 12)."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison, interval=QUARTER), RD_OUTCOMES, QUARTER), [cutoff])
    return rd_estimates(long, ["outcome"], effectiveness_fit=False).select("outcome", "statistic", "value")


def rd_by_deprivation_quintile(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Fuzzy fits at month 36 within each deprivation quintile."""
    c = cells(spark, data_dir, comparison, segments=["wimd_imd_quintile"]).where(F.col("wimd_imd_quintile").isNotNull())
    long = _with_grid(long_cells(c, RD_OUTCOMES, MONTH, ["wimd_imd_quintile"]), [DEFAULT_CUTOFF])
    fuzzy_stats = {k: v for k, v in FUZZY_STATS.items() if k != "discontinuity"}
    est = rd_estimates(
        long, ["wimd_imd_quintile", "outcome"], effectiveness_fit=False,
        sharp_stats={"sharp_disc": "estimate"}, fuzzy_stats=fuzzy_stats,
    )
    return est.select(F.col("wimd_imd_quintile").alias("quintile"), "outcome", "statistic", "value")


def balance_covariates() -> dict[str, Column]:
    """Baseline covariates checked for a jump at the cut-off: name -> person condition."""
    return {
        "most_deprived_quintile_pct": F.col("wimd_imd_quintile") == 1,
        "unknown_deprivation_pct": F.col("wimd_imd_quintile").isNull(),
        "white_ethnicity_pct": ethnicity_group(F.col("ethpuk11_census")) == "White",
    }


def rd_covariate_balance(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Sharp local-linear discontinuity at the cut-off in baseline covariates.

    Covariates fixed before vaccination (deprivation, ethnicity) should not
    jump at the birth-date cut-off; a clear jump would point to a change in
    who is counted rather than an effect of the programme. Per birth month the
    percentage of persons with each covariate is a cell, weighted by the
    month's population, and fitted with the MSE-optimal bandwidth and
    nearest-neighbour variance, all covariates in one grouped fit.
    """
    covariates = balance_covariates()
    p = common.analysis_persons(spark, data_dir, comparison).where(F.col(MONTH).isNotNull())
    per_month = materialise(
        p.groupBy(MONTH).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(F.coalesce(c, F.lit(False)).cast("long")).alias(k) for k, c in covariates.items()],
        )
    )
    long = per_month.select(
        F.col(MONTH).alias("x"),
        F.col("_n").cast("double").alias("w"),
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("covariate"), (F.col(k) / F.col("_n") * 100.0).alias("y"))
            for k in covariates
        ])).alias("c"),
    ).select("c.covariate", "x", "c.y", "w")
    fit = rd_fit_mse(_with_grid(long, [cutoff]), ["covariate"], False)
    return fit.select(
        "covariate", F.col("cutoff").cast("int").alias("cutoff"), "h",
        "estimate", "se", "ci_lower", "ci_upper", "p_value", "n_left", "n_right",
    )


def rd_input_cells(spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON) -> DataFrame:
    """Monthly cells feeding the fits, one row per (month, cohort) with log-odds and uptakes."""
    p = common.analysis_persons(spark, data_dir, comparison).where(F.col(MONTH).isNotNull())
    rates = rates_by(p, [MONTH])
    link = p.select(MONTH, "cohort").distinct()
    uptake = uptake_long(read_table(spark, data_dir, UPTAKE)).groupBy("cohort").pivot("definition", [1, 2, 3]).agg(
        F.first("uptake")
    )
    uptake = uptake.select("cohort", *[F.col(str(k)).alias(f"uptake_{k}") for k in (1, 2, 3)])
    return (
        rates.join(link, MONTH)
        .join(uptake, "cohort", "left")
        .select(
            MONTH, "cohort", "total_population", "dysplasia_diagnosis_rate", "cancer_diagnosis_rate",
            "any_othernoncan_mortality_rate",
            log_odds_of_rate(F.col("dysplasia_diagnosis_rate")).alias("dysplasia_log_odds"),
            "uptake_1", "uptake_2", "uptake_3",
        )
    )


def rd_bias_corrected_intervals(
    spark: SparkSession, data_dir: str, comparison: str = DEFAULT_COMPARISON, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Conventional and robust bias-corrected estimates and intervals at month 36,
    sharp and fuzzy, per outcome (MSE bandwidths, nearest-neighbour variance)."""
    long = _with_grid(long_cells(cells(spark, data_dir, comparison), RD_OUTCOMES, MONTH), [cutoff])
    sharp = robust_fits(long, ["outcome"]).withColumn("design", F.lit("sharp"))
    fuzzy = robust_fits(long.where(F.col("t").isNotNull()), ["outcome"], t="t").withColumn("design", F.lit("fuzzy"))
    return sharp.unionByName(fuzzy).select(
        "outcome", "design", F.col("cutoff").cast("int").alias("cutoff"), "h", "b", "estimate", "se",
        "bias_corrected", "se_robust", "ci_lower_robust", "ci_upper_robust", "p_value_robust",
    )
