"""Episode sources: inpatient, outpatient and emergency extracts.

Each setting is described by a :class:`Setting` (its table, key and date
columns); :func:`harmonised` maps a setting's rows onto the common columns
``newnhsno, start_date, end_date, episode_identifier, setting, fyear,
procode, diags`` so that all settings stack with ``unionByName``.
``diags`` holds the first four characters of every normalised diagnosis code
of the row (an empty array where the setting has no such codes).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import code_array, diag_columns, trimmed
from .tables import AE, APC, OP, read_table


@dataclass(frozen=True)
class Setting:
    code: str
    table: str
    key: str
    start: str
    end: str | None
    has_diagnoses: bool


INPATIENT = Setting("APC", APC, "epikey", "epistart", "epiend", True)
OUTPATIENT = Setting("OP", OP, "attendkey", "apptdate", "apptdate", True)
EMERGENCY = Setting("AE", AE, "aekey", "arrivaldate", None, False)
SETTINGS = {s.code: s for s in (INPATIENT, OUTPATIENT, EMERGENCY)}


def blank_id(col: Column) -> Column:
    """True when the person id is null or only white space."""
    return col.isNull() | (trimmed(col) == "")


def harmonised(raw: DataFrame, setting: Setting) -> DataFrame:
    """Map one setting's raw rows to the common episode columns."""
    diags = (
        code_array(diag_columns(raw.columns))
        if setting.has_diagnoses
        else F.array().cast("array<string>")
    )
    return raw.select(
        F.col("newnhsno"),
        F.col(setting.start).alias("start_date"),
        (F.col(setting.end) if setting.end else F.lit(None).cast("date")).alias("end_date"),
        F.col(setting.key).alias("episode_identifier"),
        F.lit(setting.code).alias("setting"),
        F.col("fyear"),
        F.col("procode"),
        diags.alias("diags"),
    )


def load_setting(
    spark: SparkSession,
    data_dir: str,
    setting: Setting | str,
    years: Iterable[int] | None = None,
    drop_blank_ids: bool = True,
) -> DataFrame:
    """Harmonised episodes of one setting for the given financial years.

    The year filter and the id filter are plain predicates on the scan, so
    Parquet row groups outside the years are skipped.
    """
    s = SETTINGS[setting] if isinstance(setting, str) else setting
    raw = read_table(spark, data_dir, s.table)
    if years is not None:
        raw = raw.where(F.col("fyear").isin(list(years)))
    if drop_blank_ids:
        raw = raw.where(~blank_id(F.col("newnhsno")))
    return harmonised(raw, s)


def load_settings(
    spark: SparkSession,
    data_dir: str,
    settings: Iterable[str],
    years: Iterable[int] | None = None,
    drop_blank_ids: bool = True,
) -> DataFrame:
    """Harmonised episodes of several settings stacked (repeats kept)."""
    years = list(years) if years is not None else None
    frames = [load_setting(spark, data_dir, s, years, drop_blank_ids) for s in settings]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_with_setting(spark: SparkSession, data_dir: str, settings: Iterable[str] = ("APC", "OP", "AE")) -> DataFrame:
    """Un-filtered source rows of the settings with key, id, year and start date."""
    frames = []
    for code in settings:
        s = SETTINGS[code]
        frames.append(
            read_table(spark, data_dir, s.table).select(
                F.lit(s.code).alias("setting"),
                F.col(s.key).alias("episode_identifier"),
                "newnhsno",
                "fyear",
                F.col(s.start).alias("start_date"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
