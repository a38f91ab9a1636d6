"""Results at a data cut equal the ordinary job on tables reduced to what had arrived."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cohortrd.plans import cuts, persons
from cohortrd.session import output_path
from cohortrd.sources.tables import read_table


def test_cut_equals_the_job_on_reduced_tables(spark, data_dir):
    cut = dt.date(2019, 5, 1)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("diagnosis_code_list", "cancer_codes"):
        read_table(spark, data_dir, table).write.parquet(f"{folder}/{table}.parquet")
    for table in ("apc_episodes", "op_appointments"):
        read_table(spark, data_dir, table).where("fyear <= 2018").write.parquet(f"{folder}/{table}.parquet")
    census = read_table(spark, data_dir, "census_deaths")
    late = census.where(F.col("dor_deaths") > F.lit(cut))
    alive = late.withColumns({c: F.lit(None).cast(t) for c, t in late.dtypes if c.endswith("_deaths")})
    census.where(F.col("dor_deaths").isNull() | (F.col("dor_deaths") <= F.lit(cut))).unionByName(alive).write.parquet(f"{folder}/census_deaths.parquet")
    found = {r.comparison: r for r in cuts.results_by_data_cut(spark, data_dir, [cut, cut], name="cut_check").collect()}
    assert len(found) == 2 and late.count() > 0
    for comparison, row in found.items():
        want = persons.person_dataset(spark, folder, comparison, name="reduced")
        saved = spark.table(f"cut_check_{comparison}_20190501")
        assert saved.exceptAll(want).isEmpty() and want.exceptAll(saved).isEmpty() and row.persons == want.count()
        assert row.death == want.agg(F.sum("death")).first()[0]


def test_rerun_leaves_no_copy_and_empty_cuts_have_rows(spark, odd_dir):
    early, late = dt.date(1980, 1, 1), dt.date(2022, 3, 31)
    for _ in range(2):
        found = cuts.results_by_data_cut(spark, odd_dir, [late, early], name="again").toPandas()
    assert len(found) == 4 and found.persons.min() > 0
    assert found[found.data_cut == early][cuts.SUMS].to_numpy().sum() == 0
    assert len(os.listdir(output_path(spark, "again_routine_vs_catch_up_20220331").removeprefix("file:"))) == 1
