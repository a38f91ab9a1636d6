"""The release tables hold rounded counts only, and study views show the latest results."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from cohortrd.plans import persons, rates, views
from cohortrd.session import output_path
from cohortrd.sinks import datasets
from cohortrd.sources.tables import input_state


def nearest_five(n):
    return 5 * round(n / 5)


def test_views_follow_the_latest_run(spark, data_dir):
    first = {r.view_name: r.rows for r in views.study_views(spark, data_dir, run_date="2024-01-31").collect()}
    assert len(first) == 6
    name = "persons_routine_vs_catch_up"
    want = persons.analysis_person_table(spark, data_dir, "routine_vs_catch_up")
    assert spark.table(name).columns == want.columns and spark.table(name).exceptAll(want).isEmpty() and first[name] == want.count()
    # A result saved again under a later date, here with fewer rows, is shown from then on; an earlier one isn't.
    base = output_path(spark, f"study_views/{input_state(spark, data_dir)}/{name}")
    datasets.replace_dataset(want.limit(3), f"{base}_20240229")
    datasets.replace_dataset(want.limit(2), f"{base}_20231231")
    assert {r.view_name: r.rows for r in views.study_views(spark, data_dir).collect()}[name] == 3 == spark.sql(f"SELECT * FROM {name}").count()


def test_rates_file_is_in_order(spark, odd_dir):
    rates.monthly_outcome_rates(spark, odd_dir, name="ordered_rates")
    folder = datasets.current_version(spark, output_path(spark, "ordered_rates_csv")).removeprefix("file:")
    (file,) = glob.glob(f"{folder}/*.csv")
    with open(file) as f:
        months = [line.split(",")[0] for line in f.read().splitlines()[1:]]
    known = [int(m) for m in months if m.strip('"')]
    assert known == sorted(known) and months[: len(known)] == [str(m) for m in known]


def test_only_saved_tables_are_replaced(spark):
    spark.sql("CREATE TABLE own_table USING parquet AS SELECT 1 AS a")
    with pytest.raises(ValueError, match="not saved by this library"):
        datasets.replace_dataset(spark.range(1), output_path(spark, "own_table"))
    assert spark.table("own_table").agg(F.max("a")).first()[0] == 1
    spark.sql("DROP TABLE own_table")
