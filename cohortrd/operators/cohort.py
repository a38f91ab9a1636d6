"""Study population selection, birth-cohort bands and running variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ETHNICITY_GROUP, ETHNICITY_MISSING, VAX_GROUP, Comparison, comparison
from ..functions.dates import band_label, floor_div, month_index, parse_date_text

PERSON_COLUMNS = [
    "final_nhs_number", "dob_census", "dod_deaths", "ageinyrs_deaths", "fic10und_deaths",
    *[f"fic10men{i}_deaths" for i in range(1, 16)],
    "sex_census", "region_code_census", "uresindpuk11_census", "cen_pr_flag",
    "dob_year_census", "dob_month_census", "dob_day_census",
    "ethpuk11_census", "wimd_imd_decile", "wimd_imd_quintile",
]


def _per_comparison(comps: list[Comparison], value) -> Column:
    """A column holding ``value(c)`` of the row's comparison ``c``."""
    expr = None
    for c in comps:
        cond = F.col("comparison") == c.name
        expr = F.when(cond, F.lit(value(c))) if expr is None else expr.when(cond, F.lit(value(c)))
    return expr


def select_study_population(census: DataFrame, comps: Comparison | str | list) -> DataFrame:
    """Census persons meeting the residence, enumeration, country, sex, birth-window
    and alive-at-start rules of one or more comparisons.

    Returns the census columns the study uses with ``dob_census`` replaced by the
    parsed birth date, a ``country`` column (first letter of the region code),
    the person's ``comparison`` and its follow-up bounds ``fu_lo``/``fu_hi``.
    Comparisons with disjoint birth windows are selected in one pass, so a job
    covering several of them scans the census and joins the episodes once.
    The string predicates are pushed into the Parquet scan.
    """
    comps = [comparison(c) for c in (comps if isinstance(comps, (list, tuple)) else [comps])]
    dob = parse_date_text("dob_census")
    which = None
    for c in comps:
        cond = F.col("dob_census").between(F.lit(c.birth_start), F.lit(c.birth_end))
        which = F.when(cond, F.lit(c.name)) if which is None else which.when(cond, F.lit(c.name))
    return (
        census.select(*PERSON_COLUMNS)
        .where(
            (F.col("uresindpuk11_census") == "1")
            & (F.col("cen_pr_flag") == "1")
            & F.col("region_code_census").startswith("E")
            & (F.col("sex_census") == "2")
        )
        .withColumn("dob_census", dob)
        .withColumn("comparison", which)
        .where(F.col("comparison").isNotNull())
        .where(
            F.col("dod_deaths").isNull()
            | (F.col("ageinyrs_deaths") >= _per_comparison(comps, lambda c: c.start_age))
        )
        .withColumns(
            {
                "country": F.substring("region_code_census", 1, 1),
                "fu_lo": _per_comparison(comps, lambda c: float(c.follow_up[0])),
                "fu_hi": _per_comparison(comps, lambda c: float(c.follow_up[1])),
            }
        )
    )


def cohort_band(dob: Column, comp: Comparison | str) -> Column:
    """Birth-cohort label of a birth date under a comparison's bands (null if none)."""
    return band_label(dob, comparison(comp).bands)


def with_cohort_and_running_variables(df: DataFrame, comps: list) -> DataFrame:
    """Add ``cohort`` and birth month, quarter and academic year relative to the
    base of each row's ``comparison``."""
    comps = [comparison(c) for c in comps]
    cohort = None
    month = None
    for c in comps:
        cond = F.col("comparison") == c.name
        band = cohort_band(F.col("dob_census"), c)
        m = month_index("dob_year_census", "dob_month_census", c.base_year)
        cohort = F.when(cond, band) if cohort is None else cohort.when(cond, band)
        month = F.when(cond, m) if month is None else month.when(cond, m)
    return df.withColumns({"cohort": cohort, "dob_month_hpv": month}).withColumns(
        {
            "dob_quarter_hpv": floor_div(F.col("dob_month_hpv"), 3),
            "dob_academic_year_hpv": floor_div(F.col("dob_month_hpv"), 12),
        }
    )


def _map_lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def vax_group(cohort: Column) -> Column:
    """Vaccination group of a birth cohort (null for an unknown or null cohort)."""
    return _map_lookup(VAX_GROUP)[cohort]


def ethnicity_group(code: Column) -> Column:
    """Printed ethnicity group of a census code; 'missing' when unknown or null."""
    return F.coalesce(_map_lookup(ETHNICITY_GROUP)[code], F.lit(ETHNICITY_MISSING))
