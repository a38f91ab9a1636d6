"""Documents with exactly the same text.

Copies are combined three times before anything is decided: inside each task, then
per salted digest group, then over the salts. Text takes part in every grouping key,
so equal digests never merge different texts, and no group of copies, however large,
meets in one task as more than one row per salt and task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept

SALTS = 8


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty. The largest ``doc_id`` of a group stays. Returns
    ``doc_id``, ``keep_id``, ``group_size`` (rows, repeated ones included), ``kept``
    and ``text_sha256``. Rows repeated with the same ``doc_id`` share their values; a
    null ``doc_id`` stays only where its whole group has none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), digest(text).alias("text_sha256"))
    salted = rows.groupBy("text_sha256", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    texts = salted.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    digests = kept(
        texts.groupBy("text_sha256").agg(
            F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        )
    )
    found = rows.drop("text").join(digests.where("texts = 1").drop("texts"), "text_sha256")
    clashing = digests.where("texts > 1").select("text_sha256")
    if not clashing.isEmpty():
        own = rows.join(clashing, "text_sha256", "left_semi").join(texts, ["text_sha256", "text"])
        found = found.unionByName(own.drop("text"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, that of the largest ``doc_id``."""
    stays = kept(
        exact_duplicates(docs).where("kept").groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")).agg(F.count("*").alias("_rows"))
    )
    digest = sha256(F.coalesce("text", F.lit("")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))
    left = docs.join(stays.where("_rows = 1"), same, "left_semi")
    repeated = stays.where("_rows > 1")
    if repeated.isEmpty():
        return left
    # Only rows that repeat id and text have to meet once more.
    once = docs.join(repeated, same, "left_semi").withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).drop("_digest")
    return left.unionByName(once)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
