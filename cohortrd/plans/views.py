"""Fixed SQL names for the results of the latest study run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COMPARISONS
from ..session import file_system, output_path
from ..sinks import datasets
from ..sources.tables import input_state
from . import common, persons, rates

# Fixed name, the job behind it, and the function that saves its result.
SOURCES: list[tuple[str, str, Callable[..., DataFrame]]] = [
    ("persons", "analysis_person_table", persons.analysis_person_table),
    ("rates_by_month", "monthly_outcome_rates", rates.monthly_outcome_rates),
    ("rates_by_quarter", "quarterly_outcome_rates", rates.quarterly_outcome_rates),
]


def latest_saved(spark: SparkSession, path: str) -> str | None:
    """The data set at ``path`` with the latest run-date suffix, of those that are complete."""
    files, pattern = file_system(spark, f"{path}_" + "[0-9]" * 8)
    saved = sorted(f.getPath().getName() for f in files.globStatus(pattern) or [])
    folder = path.rsplit("/", 1)[0]
    return next((f"{folder}/{s}" for s in reversed(saved) if datasets.current_version(spark, f"{folder}/{s}")), None)


def study_views(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Make persons and rates of both comparisons readable in SQL by names without a run date.

    ``persons_<comparison>``, ``rates_by_month_<comparison>`` and ``rates_by_quarter_<comparison>``
    are views of the results with the latest run date. Results are saved first where there
    are none from these input tables, or, with a ``run_date``, none of that date. Returns for each view
    its name, the job that it shows (``source``) and its number of ``rows``.
    """
    state = input_state(spark, data_dir)
    counted = None
    for comparison in COMPARISONS:
        built = None
        for view, source, save in SOURCES:
            base = f"study_views/{state}/{view}_{comparison}"
            path = output_path(spark, base)
            wanted = datasets.suffixed(path, run_date) if run_date else latest_saved(spark, path)
            if wanted is None or datasets.current_version(spark, wanted) is None:
                if built is None:
                    built = common.analysis_persons(spark, data_dir, comparison).persist()
                save(spark, data_dir, comparison, name=datasets.suffixed(base, run_date), persons=built)
            table = datasets.register_saved(spark, latest_saved(spark, path))
            name = f"{view}_{comparison}"
            spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM `{table}`")
            rows = spark.table(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("view_name"), F.lit(source).alias("source"), "rows")
            counted = rows if counted is None else counted.unionByName(rows)
        if built is not None:
            built.unpersist()
    return counted
