"""Code lists and the uptake lookup, normalised and validated before use.

Lookups are small, fixed-size tables; validation makes them safe to join:
codes are trimmed and upper-cased, malformed lines are set aside with a
reason, and repeated lines collapse so that a join on the code never
multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import VALID_CODE_PATTERN, normalise, trimmed
from ..sinks import datasets
from ..session import output_path
from .tables import CANCER_CODES, CODE_LIST, UPTAKE, read_table


def _normalised(df: DataFrame) -> DataFrame:
    return df.select(
        trimmed("name").alias("name"),
        normalise("code").alias("code"),
        F.col("name").alias("raw_name"),
        F.col("code").alias("raw_code"),
    )


def _reason(require_name: bool) -> F.Column:
    reason = F.when(F.col("code").isNull() | (F.col("code") == ""), F.lit("missing_code")).when(
        ~F.col("code").rlike(VALID_CODE_PATTERN), F.lit("malformed_code")
    )
    if require_name:
        reason = reason.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("missing_name"))
    return reason


def split_code_list(codes: DataFrame, require_name: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split raw ``(name, code)`` lines into normalised valid lines and rejects.

    Returns ``(valid, invalid)``; ``valid`` keeps repeats (callers collapse
    them), ``invalid`` carries the raw line and a ``reason``.
    """
    tagged = _normalised(codes).withColumn("reason", _reason(require_name))
    valid = tagged.where(F.col("reason").isNull()).select("name", "code")
    invalid = tagged.where(F.col("reason").isNotNull()).select(
        F.col("raw_name").alias("name"), F.col("raw_code").alias("code"), "reason"
    )
    return valid, invalid


def validated_code_list(codes: DataFrame) -> DataFrame:
    """Distinct valid ``(name, code)`` lines of a diagnosis code list."""
    valid, _ = split_code_list(codes)
    return valid.distinct()


def validated_cancer_codes(codes: DataFrame) -> DataFrame:
    """One row per distinct valid cancer code with its (smallest) name and length."""
    valid, _ = split_code_list(codes, require_name=False)
    return valid.groupBy("code").agg(F.min("name").alias("name")).select(
        "code", "name", F.length("code").alias("code_length")
    )


def code_list_validated(
    spark: SparkSession, data_dir: str, quarantine_name: str = "code_list_quarantine"
) -> DataFrame:
    """Validated diagnosis code list; malformed lines are written to a quarantine table."""
    raw = read_table(spark, data_dir, CODE_LIST)
    valid, invalid = split_code_list(raw)
    datasets.replace_dataset(invalid, output_path(spark, quarantine_name))
    return valid.distinct()


def cancer_code_list_validated(
    spark: SparkSession, data_dir: str, report_name: str = "cancer_code_list_report"
) -> DataFrame:
    """Validated all-cancer code list; counts of repeated and invalid lines are reported."""
    raw = read_table(spark, data_dir, CANCER_CODES)
    tagged = _normalised(raw).withColumn("reason", _reason(False))
    is_valid = F.col("reason").isNull()
    report = tagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~is_valid, 1)).alias("invalid_lines"),
        (F.count(F.when(is_valid, 1)) - F.count_distinct(F.when(is_valid, F.col("code"))))
        .alias("repeated_lines"),
    )
    datasets.replace_dataset(report, output_path(spark, report_name))
    return validated_cancer_codes(raw)


def uptake_long(uptake: DataFrame, unit: float = 100.0) -> DataFrame:
    """Uptake per (cohort, definition) as a fraction; ``unit`` is 100 for percentages."""
    return uptake.select(
        "cohort",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("definition"), F.col(c).cast("double").alias("value"))
                    for k, c in ((1, "vaccinationrate_1"), (2, "vaccination_rate_2"), (3, "vaccination_rate_3"))
                ]
            )
        ).alias("u"),
    ).select("cohort", F.col("u.definition").alias("definition"), (F.col("u.value") / F.lit(unit)).alias("uptake"))


def uptake_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uptake per cohort and definition (1-3), converted from percent to a fraction."""
    return uptake_long(read_table(spark, data_dir, UPTAKE))
