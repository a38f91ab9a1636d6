"""Data-quality reports over the raw episode extracts and the census.

Each is one or two grouped aggregations over the source rows. Keys that can
be very hot (a large provider) appear as grouping keys with mergeable aggregates,
so partial aggregation collapses them before the shuffle; distinct counts are planned by
Spark as a two-level aggregation keyed first by (group, value), which spreads a hot group.
Where rows meet the census, those of a hot patient id pass by without being held.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EXTRACT_YEARS
from ..functions.dates import age_in_years, financial_year, parse_date_text
from ..operators.linkage import shared_out
from ..sources.episodes import SETTINGS, blank_id, load_settings, raw_with_setting
from ..sources.tables import read_table
from . import common


def episode_linkage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of episodes per setting and year whose id matches a census person.

    Episodes stream past the census ids and are counted per setting and year where
    they meet, so that no task holds an entry for each patient and year.
    """
    ids = common.census(spark, data_dir).select(
        F.col("final_nhs_number").alias("newnhsno"), F.lit(True).alias("_linked")
    )
    linked = raw_with_setting(spark, data_dir).join(shared_out(ids), "newnhsno", "left")
    is_blank = blank_id(F.col("newnhsno"))
    return (
        linked.groupBy("setting", "fyear")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count_if(F.col("_linked").isNotNull() & ~is_blank).alias("linked"),
            F.count_if(is_blank).alias("blank_ids"),
        )
        .withColumn("link_rate", F.col("linked") / F.col("episodes"))
    )


def episodes_per_person_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode rows and distinct episode keys per patient id, setting and year."""
    raw = raw_with_setting(spark, data_dir).where(~blank_id(F.col("newnhsno")))
    return raw.groupBy("newnhsno", "setting", "fyear").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("episode_identifier").alias("distinct_keys"),
    )


def duplicate_episode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode identifiers with more than one source row: exact repeats or revisions."""
    frames = []
    for s in SETTINGS.values():
        raw = read_table(spark, data_dir, s.table)
        full_row = F.struct(*[F.col(c) for c in raw.columns])
        # Only the key column of all rows is counted; whole rows are compared where a key repeats.
        repeated = raw.groupBy(s.key).count().where("count > 1").select(s.key)
        frames.append(
            raw.join(repeated, s.key, "left_semi").groupBy(F.col(s.key).alias("episode_identifier"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(full_row).alias("versions"))
            .select(F.lit(s.code).alias("setting"), "episode_identifier", "copies", "versions")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("kind", F.when(F.col("versions") == 1, "exact").otherwise("revised"))


def late_episode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed under a later financial year than their start date's, per setting and year.

    Rows without a start date are left out.
    """
    raw = raw_with_setting(spark, data_dir).where("start_date is not null")
    late = F.col("fyear") > financial_year(F.col("start_date"))
    return (
        raw.groupBy("setting", "fyear")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late"))
        .withColumn("share_late", F.col("late") / F.col("rows"))
    )


def episode_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient rows with a missing start or end, end before start, or start before birth."""
    apc = read_table(spark, data_dir, SETTINGS["APC"].table).select("epikey", "newnhsno", "epistart", "epiend")
    checks = [
        ("missing_start", F.col("epistart").isNull()),
        ("missing_end", F.col("epiend").isNull()),
        ("end_before_start", F.col("epiend") < F.col("epistart")),
    ]
    labels = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]))
    dates = apc.select("*", F.explode(labels).alias("anomaly"))
    # Only this check needs the person, so ids that match nobody drop out of the join.
    births = common.census(spark, data_dir).select(
        F.col("final_nhs_number").alias("newnhsno"), parse_date_text("dob_census").alias("_dob")
    )
    early = apc.where("epistart is not null").join(shared_out(births), "newnhsno").where(F.col("epistart") < F.col("_dob"))
    return dates.unionByName(early.drop("_dob").withColumn("anomaly", F.lit("before_birth")))


def code_frequency_in_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes and patients per listed code, setting and year, zero where a code is unseen."""
    codes = common.code_list(spark, data_dir)
    episodes = load_settings(spark, data_dir, ["APC", "OP"], years=None)
    counts = (
        episodes.select("newnhsno", "setting", "fyear", F.explode(F.array_distinct("diags")).alias("code"))
        .join(codes.select("code").distinct(), "code").groupBy("code", "setting", "fyear")
        .agg(F.count(F.lit(1)).alias("episodes"), F.count_distinct("newnhsno").alias("persons"))
    )
    years = [F.struct(F.lit(r.setting).alias("setting"), F.lit(r.fyear).alias("fyear"))
             for r in episodes.select("setting", "fyear").distinct().collect()]
    if not years:
        years = [F.lit(None).cast(episodes.select(F.struct("setting", "fyear")).schema[0].dataType)]
    grid = codes.select("name", "code", F.explode(F.array_compact(F.array(*years))).alias("y")).select("name", "code", "y.setting", "y.fyear")
    return grid.join(counts, ["code", "setting", "fyear"], "left").select(
        "name", "code", "setting", "fyear",
        F.coalesce("episodes", F.lit(0)).alias("episodes"),
        F.coalesce("persons", F.lit(0)).alias("persons"),
    )


def provider_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged dysplasia and cancer episodes per provider, setting and year, with total activity."""
    episodes = common.flagged_episodes(spark, data_dir, years=EXTRACT_YEARS, extra=["procode", "fyear"])
    return episodes.groupBy("procode", "setting", "fyear").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("cervical_dysplasia_flag").cast("long").alias("dysplasia_episodes"),
        F.sum("cervical_cancer_flag").cast("long").alias("cancer_episodes"),
    )


@dataclass(frozen=True)
class Conflict:
    """A way in which a linked hospital record can contradict the person: when it can be judged, and when it does."""

    name: str
    checked: Column
    conflicting: Column


def linkage_conflicts() -> list[Conflict]:
    start, birth, death = F.col("start_date"), F.col("birth_date"), F.col("dod_deaths")
    age = F.floor(age_in_years(start, birth))
    return [
        Conflict("sex", F.col("sex").isin("1", "2") & F.col("sex_census").isNotNull(), F.col("sex") != F.col("sex_census")),
        Conflict("age", F.col("startage").isNotNull() & age.isNotNull(), F.abs(F.col("startage") - age) > 1),
        Conflict("before_birth", start.isNotNull() & birth.isNotNull(), start < birth),
        Conflict("after_death", start.isNotNull() & death.isNotNull(), start > death),
    ]


def linkage_conflict_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of linked hospital records that contradict the census person, per setting, year and kind.

    Such records are likely false links. A record is judged only where all values that
    are compared are present; sex and age are recorded for inpatients alone. Records that agree in
    everything compared are counted before the join, so an id with very many of them
    reaches it as few rows.
    """
    records = None
    for s in SETTINGS.values():
        raw = read_table(spark, data_dir, s.table)
        own = {c: F.col(c) if s.code == "APC" else F.lit(None).cast(t) for c, t in (("sex", "string"), ("startage", "int"))}
        part = raw.select(F.lit(s.code).alias("setting"), "fyear", F.col("newnhsno").alias("final_nhs_number"), F.col(s.start).alias("start_date"), *[v.alias(c) for c, v in own.items()])
        records = part if records is None else records.unionByName(part)
    persons = common.census(spark, data_dir).select("final_nhs_number", "sex_census", "dod_deaths", parse_date_text("dob_census").alias("birth_date"))
    linked = records.join(shared_out(persons), "final_nhs_number")
    conflicts = linkage_conflicts()
    counts = linked.groupBy("setting", "fyear").agg(*[
        F.struct(F.count_if(c.checked).alias("checked"), F.count_if(c.checked & c.conflicting).alias("conflicting")).alias(c.name) for c in conflicts
    ])
    kinds = F.array(*[F.struct(F.lit(c.name).alias("conflict"), F.col(f"{c.name}.checked"), F.col(f"{c.name}.conflicting")) for c in conflicts])
    return (
        counts.select("setting", "fyear", F.explode(kinds).alias("k")).select("setting", "fyear", "k.*").where("checked > 0")
        .withColumn("share", F.col("conflicting") / F.col("checked"))
    )
