"""Hospital spells: continuous stays made of inpatient episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PLACEHOLDER_ID
from ..operators.flags import flag_episodes
from ..operators.spells import merge_ranges
from ..session import output_path
from ..sinks import datasets
from ..sources.episodes import INPATIENT, load_setting
from . import common

SPELL_FLAGS = ["cervical_cancer_flag", "cervical_dysplasia_flag"]


def inpatient_spells(spark: SparkSession, data_dir: str, name: str = "inpatient_spells") -> DataFrame:
    """One row per patient and continuous stay, saved under ``name``.

    Episodes of all years count, except those without a start date or a real patient id.
    Episodes of one patient belong to the same spell when they share a day, directly or
    through others, at whichever provider. An episode without an end, or with one before
    its start, lasts one day. Repeated rows change nothing.
    """
    episodes = (
        flag_episodes(load_setting(spark, data_dir, INPATIENT), common.code_list(spark, data_dir), names=["CERVICAL_CANCER", "CERVICAL_DYSPLASIA"])
        .where((F.col("newnhsno") != PLACEHOLDER_ID) & F.col("start_date").isNotNull())
        .withColumn("end_date", F.greatest("start_date", "end_date"))
        .select("newnhsno", "start_date", "end_date", "episode_identifier", "procode", *SPELL_FLAGS)
    )
    spells = (
        episodes.join(merge_ranges(episodes, "newnhsno"), ["newnhsno", "start_date"])
        .groupBy("newnhsno", F.col("merged_start").alias("spell_start"))
        .agg(
            F.max("end_date").alias("spell_end"),
            F.count_distinct("episode_identifier").alias("episodes"),
            F.count_distinct("procode").alias("providers"),
            *[F.max(flag).alias(flag) for flag in SPELL_FLAGS],
        )
        .select("newnhsno", "spell_start", "spell_end", F.datediff("spell_end", "spell_start").alias("nights"), "episodes", "providers", *SPELL_FLAGS)
    )
    return datasets.replace_dataset(spells, output_path(spark, name))
