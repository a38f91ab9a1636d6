"""Preparing a training corpus from the ``documents`` table, stage by stage.

Each stage works on all documents that the one before it kept; its result is written
as Parquet and read again. The last one returns packed sequences instead of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortrd.llm import exact_duplicates, languages, mixing, near_duplicates, packing
from cohortrd.session import checkpoint_dir
from pyspark.sql import functions as F


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told, with the prediction in ``lang`` where it has none."""
    found = languages.predict_languages(docs, languages.learn_languages(docs))
    # Where no language is known yet, a text with letters has to stay.
    known = (F.col("lang_pred") != languages.UNDETERMINED) | F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the documents in padded batches."""
    return packing.pack(packing.with_tokens(docs.select("doc_id", "text")))


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; their results go to a new folder in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
