"""Restartable jobs: a stopped year-by-year extract resumes to the full table, and
the flag stream equals the batch flags however often it is restarted."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortrd.plans import extract, persons
from cohortrd.session import output_path
from cohortrd.sinks.datasets import current_dataset
from cohortrd.sources.tables import read_table
from cohortrd.streaming import episodes as streaming


def test_year_by_year_extract_resumes_to_the_full_table(spark, data_dir):
    name = "restart_check"
    # A run stopped after three years...
    extract.episode_extract_restartable(spark, data_dir, name=name, years=[2009, 2010, 2011])
    # ...then resumed over all years, and run once more when finished.
    extract.episode_extract_restartable(spark, data_dir, name=name)
    final = extract.episode_extract_restartable(spark, data_dir, name=name)
    full = extract.episode_extract_frame(spark, data_dir)
    assert final.count() == full.count()
    cols = [c for c in full.columns]
    assert final.select(*cols).exceptAll(full).count() == 0
    assert full.exceptAll(final.select(*cols)).count() == 0


def test_flag_stream_equals_batch_flags_after_restart(spark, data_dir):
    first = streaming.streaming_person_outcome_flags(spark, data_dir, name="stream_flags_check")
    again = streaming.streaming_person_outcome_flags(spark, data_dir, name="stream_flags_check")
    batch = persons.person_outcome_flags(spark, data_dir)
    for got in (first, again):
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_flag_stream_over_many_batches(spark, data_dir):
    """Episodes that arrive in parts, some twice, with stops between them, give the batch flags."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("census_deaths", "diagnosis_code_list"):
        read_table(spark, data_dir, table).write.parquet(f"{folder}/{table}.parquet")
    # A neighbour whose name begins alike belongs to another table.
    read_table(spark, data_dir, "apc_episodes").write.parquet(f"{folder}/apc_episodes.parquet_old")
    parts = {t: read_table(spark, data_dir, t).randomSplit([0.3, 0.3, 0.4], seed=1) for t in ("apc_episodes", "op_appointments")}
    run = lambda: streaming.streaming_person_outcome_flags(spark, folder, name="arriving", files_per_batch=2, batches_to_merge=3)
    table = output_path(spark, "arriving")
    for k in (0, 1, 2, 1):
        for t, rows in parts.items():
            rows[k].repartition(3).write.mode("append").parquet(f"{folder}/{t}.parquet")
        found = run()
        want = persons.person_outcome_flags(spark, folder)
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
    # The last part had arrived before, so its batches changed nobody and wrote nothing.
    last = max(int(f.removeprefix("batch=")) for f in os.listdir(table.removeprefix("file:") + "/changes") if f.startswith("batch="))
    done = max(int(f) for f in os.listdir(table.removeprefix("file:") + "_stream_checkpoint/commits") if f.isdigit())
    assert last == done - 2 and streaming._merged(spark, table)[1] >= 2


def test_monthly_count_stream_totals(spark, data_dir):
    counts = streaming.streaming_monthly_episode_counts(spark, data_dir, name="stream_counts_check")
    total = counts.agg(F.sum("episodes")).first()[0]
    assert total == extract.episode_extract_frame(spark, data_dir).count()
