"""Saving results under names.

Each save goes to a new version folder inside the data set's folder and counts only when
it is complete, so a stop inside a write loses nothing and a result read before stays
readable. A table of the data set's name then shows the new version: ``spark.table(name)``
and SQL read the latest result. Where the session's catalogue is not kept between sessions,
:func:`register_saved` makes the names of earlier sessions readable again.

The version before the current one is kept for jobs that still read it. Older ones are
removed if this process wrote them; those of other processes are left to the storage's
own retention rules.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import file_system, output_root

COMPLETE = "_complete"
_own_versions: dict[str, list[str]] = defaultdict(list)


def new_version(path: str) -> str:
    """A folder for the next version of the data set at ``path``."""
    version = f"{path}/version-{uuid.uuid4().hex}"
    _own_versions[path].append(version)
    return version


def commit_version(spark: SparkSession, path: str, version: str, keep: int = 1) -> None:
    """Make a completely written ``version`` the current one, and remove all but ``keep`` earlier ones of this process."""
    files, marker = file_system(spark, f"{version}/{COMPLETE}")
    files.create(marker, True).close()
    own = _own_versions[path]
    own.remove(version)
    own.append(version)
    for old in own[: len(own) - 1 - keep]:
        if _is_complete(spark, old):
            files.delete(file_system(spark, old)[1], True)
            own.remove(old)


def _is_complete(spark: SparkSession, version: str) -> bool:
    files, marker = file_system(spark, f"{version}/{COMPLETE}")
    return files.exists(marker)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the version completed last, or None before the first."""
    files, pattern = file_system(spark, f"{path}/version-*/{COMPLETE}")
    found = files.globStatus(pattern) or []
    if not len(found):
        return None
    # The catalogue's version wins among those completed in the same millisecond: it was registered last.
    shown = _registered(spark, table_name(spark, path))
    latest = max(found, key=lambda f: (f.getModificationTime(), f.getPath().getParent().toString() == shown))
    return latest.getPath().getParent().toString()


def table_name(spark: SparkSession, path: str) -> str:
    """The table that shows the data set at ``path``: its place under the output folder, with ``_`` for other characters."""
    root = output_root(spark).rstrip("/") + "/"
    return re.sub(r"\W+", "_", path.removeprefix(root) if path.startswith(root) else path.rstrip("/").rsplit("/", 1)[-1]).lower()


def _registered(spark: SparkSession, name: str) -> str | None:
    """Location of the table ``name``, or None where there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").where("col_name in ('Location', 'Type')").collect()
    about = {r.col_name: r.data_type for r in rows}
    if about.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} is a table or view that was not saved by this library")
    return about["Location"]


def _withdraw(spark: SparkSession, name: str) -> None:
    """Free the name of a table that this library saved; its files stay."""
    location = _registered(spark, name)
    if location is not None:
        if "/version-" not in location:
            raise ValueError(f"{name} is a table that was not saved by this library")
        spark.sql(f"DROP TABLE `{name}`")


def register(spark: SparkSession, name: str, version: str, schema: T.StructType | None, fmt: str = "parquet") -> None:
    """Let the table ``name`` show ``version``. Only a table whose files this library wrote is replaced.

    Without a ``schema``, columns and partitions are taken from the files."""
    _withdraw(spark, name)
    options = {"header": "true", "inferSchema": "true"} if fmt == "csv" else {}
    spark.catalog.createTable(name, path=version, source=fmt, schema=schema, **options)
    if schema is None:
        spark.catalog.recoverPartitions(name)


def register_saved(spark: SparkSession, path: str, fmt: str = "parquet") -> str:
    """Make the current version of the data set at ``path`` readable by its table name, which is returned."""
    name = table_name(spark, path)
    register(spark, name, _needed_version(spark, path), current_dataset(spark, path, fmt).schema, fmt)
    return name


def _needed_version(spark: SparkSession, path: str) -> str:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing has been saved to {path}")
    return version


def current_dataset(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).option("header", True).load(_needed_version(spark, path))


def replace_dataset(df: DataFrame, path: str, keep: int = 1) -> DataFrame:
    """Save ``df`` as the current version of the data set at ``path``; return the saved rows.

    ``keep`` earlier versions stay for jobs that still read them."""
    spark, version = df.sparkSession, new_version(path)
    df.write.parquet(version)
    commit_version(spark, path, version, keep)
    register(spark, table_name(spark, path), version, df.schema)
    return spark.read.schema(df.schema).parquet(version)


def replace_by_key(df: DataFrame, path: str, key: str, hot: Column) -> DataFrame:
    """Like :func:`replace_dataset`, with the rows of each ``key`` together and in order.

    The table has as many buckets as the session has shuffle partitions, so joins and
    groupings by ``key`` read it without another exchange. Rows for which ``hot`` holds,
    such as those of a key that stands for "unknown", are written by many tasks.
    """
    spark, version = df.sparkSession, new_version(path)
    name, buckets = table_name(spark, path), int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    spread = F.when(hot, F.floor(F.rand(seed=1) * buckets)).otherwise(0)
    staged = f"{name}_{version.rsplit('-', 1)[1]}"
    df.repartition(buckets, bucket, spread).write.bucketBy(buckets, key).sortBy(key).option("path", version).format("parquet").saveAsTable(staged)
    spark.sql(f"DROP TABLE `{staged}`")  # its files stay
    commit_version(spark, path, version)
    _withdraw(spark, name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{version}'")
    return spark.table(name)


def append_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None, order_by: str | None = None) -> None:
    """Save a small result table as headed CSV, in one file or one for each value of ``partition_by``.

    Rows are in rising order of ``order_by``, nulls last.
    """
    spark, version = df.sparkSession, new_version(path)
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(F.asc_nulls_last(order_by))
    out = out.write.option("header", True)
    (out.partitionBy(partition_by) if partition_by else out).csv(version)
    commit_version(spark, path, version)
    register(spark, table_name(spark, path), version, None if partition_by else df.schema, "csv")


def suffixed(name: str, run_date: dt.date | str | None = None) -> str:
    """``name`` with a run-date suffix ``_YYYYMMDD`` (today when not given)."""
    if run_date is None:
        run_date = dt.date.today()
    text = run_date.strftime("%Y%m%d") if isinstance(run_date, dt.date) else str(run_date).replace("-", "")
    return f"{name}_{text}"
