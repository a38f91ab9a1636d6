"""Intermediate results that several later jobs read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Lineage ends there, so losing executors costs no recomputation of what lies
    before, and every later job reads the same rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like :func:`kept`, but as compressed Parquet in a new folder there; for large columns that are read again in part."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
