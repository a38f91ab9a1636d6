"""Study configuration: the two comparisons, their birth-date bands and labels.

A comparison fixes who is studied (a birth window and a minimum age at which a
person must still be alive), the follow-up age window in which diagnoses and
deaths count, the base year of the birth-month running variable, and the
birth-cohort bands used to attach vaccination uptake. Everything downstream
takes a :class:`Comparison` (or its name) instead of global settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Band:
    """An inclusive birth-date band with its cohort label."""

    label: str
    start: dt.date
    end: dt.date


def _yearly_bands(labels: list[str], first_year: int) -> tuple[Band, ...]:
    # Academic-year bands: 1 September to 31 August of the next year.
    return tuple(
        Band(label, dt.date(first_year + i, 9, 1), dt.date(first_year + i + 1, 8, 31))
        for i, label in enumerate(labels)
    )


@dataclass(frozen=True)
class Comparison:
    """One study comparison.

    ``birth_start``/``birth_end`` bound the birth window (inclusive);
    ``start_age`` is the age a person must reach alive to enter the study;
    ``follow_up`` is the half-open age window ``[lo, hi)`` in years;
    ``base_year`` anchors the month index so that month 0 is September of it;
    ``label`` is the printed name of the comparison in publication tables.
    """

    name: str
    label: str
    birth_start: dt.date
    birth_end: dt.date
    start_age: int
    follow_up: tuple[float, float]
    base_year: int
    bands: tuple[Band, ...] = field(default_factory=tuple)


# Non-vaccinated versus catch-up: births September 1987 to August 1992,
# follow-up from age 23 to 30.
NON_COHORT_VS_CATCH_UP = Comparison(
    name="non_cohort_vs_catch_up",
    label="Non-vaccinated versus catch-up vaccination",
    birth_start=dt.date(1987, 9, 1),
    birth_end=dt.date(1992, 8, 31),
    start_age=23,
    follow_up=(23.0, 30.0),
    base_year=1987,
    bands=_yearly_bands(
        ["Non-Cohort C", "Non-Cohort B", "Non-Cohort A", "Cohort 2", "Cohort 3"], 1987
    ),
)

# Catch-up versus routine: births September 1992 to August 1997,
# follow-up from age 19 to 25.
ROUTINE_VS_CATCH_UP = Comparison(
    name="routine_vs_catch_up",
    label="Catch-up versus routine vaccination",
    birth_start=dt.date(1992, 9, 1),
    birth_end=dt.date(1997, 8, 31),
    start_age=19,
    follow_up=(19.0, 25.0),
    base_year=1992,
    bands=_yearly_bands(
        ["Cohort 4", "Cohort 5", "Cohort 6", "Cohort 1", "Cohort 7", "Cohort 8"], 1992
    ),
)

COMPARISONS: dict[str, Comparison] = {
    c.name: c for c in (NON_COHORT_VS_CATCH_UP, ROUTINE_VS_CATCH_UP)
}


def comparison(value: str | Comparison) -> Comparison:
    """Resolve a comparison given by name."""
    if isinstance(value, Comparison):
        return value
    try:
        return COMPARISONS[value]
    except KeyError:
        raise ValueError(
            f"unknown comparison {value!r}; expected one of {sorted(COMPARISONS)}"
        ) from None


# Vaccination group of each birth cohort.
VAX_GROUP = {
    "Cohort 2": "Catch-up vaccination",
    "Cohort 3": "Catch-up vaccination",
    "Cohort 4": "Catch-up vaccination",
    "Cohort 5": "Catch-up vaccination",
    "Cohort 6": "Catch-up vaccination",
    "Non-Cohort A": "Non-vaccinated",
    "Non-Cohort B": "Non-vaccinated",
    "Non-Cohort C": "Non-vaccinated",
    "Cohort 1": "Routine vaccination",
    "Cohort 7": "Routine vaccination",
    "Cohort 8": "Routine vaccination",
}

# Census ethnicity codes (2011 classification) to the six printed groups;
# any other code, or none, is 'missing'.
ETHNICITY_GROUP = {
    "01": "White", "02": "White", "03": "White", "04": "White",
    "05": "Mixed", "06": "Mixed", "07": "Mixed", "08": "Mixed",
    "09": "Asian", "10": "Asian", "11": "Asian", "12": "Asian", "13": "Asian",
    "14": "Black", "15": "Black", "16": "Black",
    "17": "Other ethnic group", "18": "Other ethnic group",
    "XX": "No code required",
}
ETHNICITY_MISSING = "missing"

# Code-list condition names and the episode flag column each one fills.
FLAG_COLUMNS = {
    "CERVICAL_CANCER": "cervical_cancer_flag",
    "CERVICAL_DYSPLASIA": "cervical_dysplasia_flag",
    "ANAL_CANCER": "anal_cancer_flag",
    "MATERNAL_CARE_ABNORMALITIES_OF_CERVIX": "maternal_cervix_flag",
}

# Patient id that stands for "not known" in the hospital records.
PLACEHOLDER_ID = "9000000009"

# Financial years covered by the episode extract (2009 = April 2009 to March 2010).
EXTRACT_YEARS = tuple(range(2009, 2024))

# Person-level outcome flags, the total each is summed into, and its rate.
OUTCOMES = (
    ("cerv_can", "total_cerv_can", "cancer_diagnosis_rate"),
    ("cerv_dysp", "total_cerv_dysp", "dysplasia_diagnosis_rate"),
    ("cerv_canc_death", "total_cerv_can_death", "cancer_mortality_rate"),
    ("any_other_noncanc_death", "total_any_othernoncan_death", "any_othernoncan_mortality_rate"),
)

# Outcomes of the fuzzy discontinuity fits.
RD_OUTCOMES = ("dysplasia_diagnosis_rate", "cancer_diagnosis_rate", "any_othernoncan_mortality_rate")

# Outcomes of the least-squares discontinuity fits.
LINEAR_OUTCOMES = (
    "dysplasia_diagnosis_rate",
    "cancer_diagnosis_rate",
    "cancer_mortality_rate",
    "any_othernoncan_mortality_rate",
)

RATE_SCALE = 100000.0
DEFAULT_CUTOFF = 36
DEFAULT_UPTAKE_DEFINITION = 2
