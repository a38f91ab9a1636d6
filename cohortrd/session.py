"""Session-level helpers: where to write and where to checkpoint."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.cohortrd.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for written outputs.

    Taken from ``spark.cohortrd.output.dir`` when set, else a folder under the
    session's warehouse directory, which a cluster places on shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/cohortrd_outputs"
    return root


def input_key(data_dir: str) -> str:
    """Short stable key of an input folder, so restartable outputs of different
    inputs never share progress records."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, wherever Spark reads it from, and its path object there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark).rstrip("/"), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder: ``spark.checkpoint.dir`` as the cluster names it.

    Only where the session has none is one set, under the output root (shared
    storage on a cluster), never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None) or output_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(path)
    return path


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (reliably, to the checkpoint folder) and cut its lineage.

    Used for small intermediate results that several later stages read, such
    as the cells of a family of fits, so they are computed once.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: the checkpoint write then reads the cached rows instead
    # of running the upstream plan a second time.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
