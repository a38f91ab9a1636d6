"""Reading the study's input tables.

Every table is one Parquet dataset named ``{name}.parquet`` inside a data
folder. Reads are lazy: Catalyst prunes columns and pushes filters into the
scan, so callers select only what they use.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import file_system

CENSUS = "census_deaths"
APC = "apc_episodes"
OP = "op_appointments"
AE = "ae_attendances"
CODE_LIST = "diagnosis_code_list"
CANCER_CODES = "cancer_codes"
UPTAKE = "cohort_uptake"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


STUDY_TABLES = (CENSUS, APC, OP, AE, CODE_LIST, CANCER_CODES, UPTAKE)


def input_state(spark: SparkSession, data_dir: str, names: Sequence[str] = STUDY_TABLES) -> str:
    """A short key of the tables' files, with their sizes and times of change."""
    files = []
    for name in names:
        system, place = file_system(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        listed = system.listFiles(place, True)
        found = []
        while listed.hasNext():
            file = listed.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        files += sorted(found)
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:12]


CODE_LIST_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("code", T.StringType())]
)


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed lookup CSV with an explicit schema.

    Column names come from ``schema`` (the header line is skipped), so a byte
    order mark on the first header cell does not matter; CRLF line ends and a
    missing final newline are handled by the CSV reader; fields are trimmed.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
