"""Saved outputs: earlier results stay readable, finished parts follow their inputs,
and estimates keep a row for everything asked for."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cohortrd.operators.bandwidth import select_bandwidth
from cohortrd.plans import discontinuity, extract, quality, rates
from cohortrd.session import output_path
from cohortrd.sinks import datasets
from cohortrd.sources.tables import STUDY_TABLES, read_table


def small(data_dir: str) -> str:
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


def test_first_result_stays_readable_after_a_second_call(spark, data_dir):
    first = rates.monthly_outcome_rates(spark, small(data_dir))
    before = first.agg(F.sum("total_population")).first()[0]
    second = rates.monthly_outcome_rates(spark, data_dir)
    assert first.agg(F.sum("total_population")).first()[0] == before < second.agg(F.sum("total_population")).first()[0]


def test_unfinished_version_is_not_current(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/set"
    datasets.replace_dataset(spark.range(3), path)
    spark.range(5).write.parquet(datasets.new_version(path))  # written, but stopped before it counted
    assert datasets.current_dataset(spark, path).count() == 3


def test_names_show_the_latest_version_and_old_ones_go(spark):
    path = output_path(spark, "nested/kept")
    first, second = (datasets.replace_dataset(spark.range(n), path) for n in (3, 5))
    assert (first.count(), second.count(), spark.table("nested_kept").count()) == (3, 5, 5)
    third = datasets.replace_dataset(spark.range(7).withColumnRenamed("id", "other"), path)
    assert spark.table("nested_kept").columns == third.columns == ["other"] and second.count() == 5
    assert len(os.listdir(path.removeprefix("file:"))) == 2


def test_year_by_year_extract_notices_added_episodes(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STUDY_TABLES:
        read_table(spark, small(data_dir), name).write.parquet(f"{folder}/{name}.parquet")
    before = extract.episode_extract_restartable(spark, folder, name="added", years=[2015]).count()
    more = read_table(spark, small(data_dir), "apc_episodes").where("fyear = 2015 and trim(newnhsno) <> ''").limit(4)
    more.write.mode("append").parquet(f"{folder}/apc_episodes.parquet")
    assert extract.episode_extract_restartable(spark, folder, name="added", years=[2015]).count() == before + 4


def test_constant_uptake_gives_the_sharp_bandwidth():
    rng = np.random.default_rng(1)
    x = np.arange(60.0)
    y, w = 50 + x + 20 * (x >= 36) + rng.normal(0, 4, 60), rng.uniform(500, 900, 60)
    uptake = np.where(x < 36, 0.0001, 0.4 + 0.01 * (x - 36))
    sharp = select_bandwidth(x, y, w, 36.0)
    assert np.isfinite(sharp).all() and select_bandwidth(x, y, w, 36.0, uptake) == sharp


def test_outcomes_without_events_keep_their_rows(spark, data_dir):
    found = discontinuity.fuzzy_rd_outcomes(spark, small(data_dir)).toPandas()
    assert len(found) == 39 and not found.duplicated(["outcome", "statistic"]).any()


def test_late_report_leaves_out_rows_without_start(spark, data_dir):
    got = quality.late_episode_report(spark, data_dir).where("setting = 'APC'").agg(F.sum("rows")).first()[0]
    assert got == read_table(spark, data_dir, "apc_episodes").where("epistart is not null").count()
