"""Packing token sequences into padded batches.

Sequences of similar length share a bucket and are padded to its upper bound. Dynamic
programming over the histogram of all lengths chooses the bounds with the least
padding. Inside a bucket, each batch takes as many padded sequences as its token
budget allows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept, written

# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Texts that are encoded before their tokens are handed on.
RUN = 200


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    """The encoding of a rank file's content; made once in each task."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def with_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the ``tokens`` of the whole ``text`` (none for null), by a byte-level BPE rank file, and their number ``n_tokens``.

    The file is read where the job starts; by default it is ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoder(shared.value).encode_to_numpy
        try:
            # A few texts at a time, so that never the tokens of a whole batch are held.
            for few in (batch[at : at + RUN] for batch in texts for at in range(0, len(batch), RUN)):
                found = [encode(text.as_py() or "", disallowed_special=()).view(np.int32) for text in few]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
        finally:
            # Workers live on for other jobs, which need the memory.
            del encode
            _encoder.cache_clear()

    # Spark may repeat a deterministic function, once for a filter and once for the result.
    return docs.withColumn("tokens", tokens.asNondeterministic()("text")).withColumn("n_tokens", F.size("tokens").cast("long"))


def bucket_bounds(histogram: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``histogram[n]`` is the number of sequences of length ``n``. The last bound is the
    greatest length that occurs.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    upto = np.concatenate(([0], np.cumsum(histogram[lengths])))
    # padded[j]: tokens after padding the j shortest lengths in the buckets so far.
    padded, cuts = np.where(np.arange(len(upto)) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, len(lengths))):
        more, cut = np.full_like(padded, np.inf), np.zeros(len(padded), dtype=np.int64)
        more[0] = 0
        for j in range(1, len(padded)):
            costs = padded[:j] + float(lengths[j - 1]) * (upto[j] - upto[:j])
            cut[j] = costs.argmin()
            more[j] = costs[cut[j]]
        padded = more
        cuts.append(cut)
    bounds, j = [], len(lengths)
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def pack(docs: DataFrame, longest: int = 2048, buckets: int = 12, budget: int = 65_536) -> DataFrame:
    """Batches of the documents' token sequences.

    ``docs`` needs ``doc_id`` and ``n_tokens``; its ``tokens``, if there are any, come back in
    the sequences. A document over ``longest`` tokens becomes several sequences, in order;
    one without tokens becomes none. Returns a row for each sequence: ``doc_id``, ``part``
    (from 0), ``first_token``, ``n_tokens``, ``padded_to`` (its bucket's bound), ``batch``
    (from 0 in each bucket) and ``tokens``. A batch holds at most ``budget`` tokens, padding
    included; ``budget`` must not be below ``longest``. Only the last batch of a bucket may
    have room for more. Repeated rows are packed as often as they occur.
    """
    if budget < longest:
        raise ValueError("a batch must have room for the longest sequence")
    with_ids = "tokens" in docs.columns
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_tokens") - 1) / longest))
    piece = lambda part: F.struct(
        part.alias("part"), (part * longest).alias("first_token"), F.least(F.lit(longest), F.col("n_tokens") - part * longest).alias("n_tokens"),
        *([F.slice("tokens", (part * longest + 1).cast("int"), F.lit(longest)).alias("tokens")] if with_ids else []),
    )
    # Each task writes its sequences by length, so those of a bucket lie together: where a bucket starts among
    # a task's sequences tells the place of each, and token ids need no exchange.
    sequences = written(
        docs.where("n_tokens > 0").select("doc_id", F.explode(F.transform(parts, piece)).alias("s")).select("doc_id", "s.*")
        .sortWithinPartitions("n_tokens").withColumn("sequence", F.monotonically_increasing_id())
    )
    task, at = F.shiftright("sequence", 33), F.col("sequence").bitwiseAND((1 << 33) - 1)
    lengths = kept(sequences.groupBy(task.alias("task"), "n_tokens").agg(F.count("*").alias("n"), F.min(at).alias("first")))
    histogram = np.zeros(longest + 1, dtype=np.int64)
    for row in lengths.groupBy("n_tokens").agg(F.sum("n").alias("n")).collect():
        histogram[row.n_tokens] = row.n
    bounds = bucket_bounds(histogram, buckets)
    if not bounds:
        return sequences.select(
            "doc_id", "part", "first_token", "n_tokens", F.col("n_tokens").alias("padded_to"), F.col("part").alias("batch"), *(["tokens"] if with_ids else [])
        )
    padded = F.element_at(
        F.array(*[F.lit(b).cast("long") for b in bounds]), F.lit(1) + sum(((F.col("n_tokens") > b).cast("int") for b in bounds[:-1]), F.lit(0))
    )
    starts = lengths.groupBy("task", padded.alias("padded_to")).agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    ahead = F.sum("n").over(Window.partitionBy("padded_to").orderBy("task")) - F.col("n")
    # A row for each task and bucket, so this table is small however many sequences there are.
    starts = starts.select("task", "padded_to", (ahead - F.col("first")).alias("shift"))
    return (
        sequences.withColumns({"task": task, "at": at, "padded_to": padded}).join(F.broadcast(starts), ["task", "padded_to"])
        .withColumn("batch", F.floor((F.col("at") + F.col("shift")) / F.floor(F.lit(budget) / F.col("padded_to"))))
        .select("doc_id", "part", "first_token", "n_tokens", "padded_to", "batch", *(["tokens"] if with_ids else []))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches for all texts of ``documents``."""
    return pack(with_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text")))
