"""Near-duplicate documents by word-shingle similarity.

Documents are sets of five-word shingles. Fast similarity sketching fills a fixed
number of bins: each round throws every shingle into one bin with a value that is
smaller in earlier rounds, and later rounds fill the bins still empty, one by one,
so that all are full after a bounded number of rounds. Bands of bins bring likely
partners together; links are confirmed on the full sets.

Crowded bands are resolved without comparing everything with everything. Texts
with the same set count once. In each round a few members of a band are compared
with those not yet in the same component; compared members leave the band, and
more are taken each round, until every band lies in one component or has been
compared in full. So no link between components is missed, whatever a band holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .storage import kept
from .words import PARITY, column_words, mix, parity_near, parity_sketches, runs

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 25, 5
BINS = 256
_EMPTY = np.uint64(2**64 - 1)
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes of one document; fewer than five words make one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, min(SHINGLE_WORDS, len(hashes))) + np.uint64(min(SHINGLE_WORDS, len(hashes))))


def sketches(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of bins for each of ``n`` sets, given all their shingles and whose each is.

    Two sets agree in a bin with a chance equal to their similarity.
    """
    bins = np.full(n * BINS, _EMPTY, dtype=np.uint64)
    rows = bins.reshape(n, BINS)
    for step in range(2 * BINS):
        thrown = mix(values ^ _SEEDS[step])
        at = (thrown >> np.uint64(48)).astype(np.int64) % BINS if step < BINS else step - BINS
        np.minimum.at(bins, owner * BINS + at, (thrown & np.uint64(0xFFFFFFFFFFFF)) | np.uint64(step << 48))
        unfilled = (rows == _EMPTY).any(axis=1)[owner]
        values, owner = values[unfilled], owner[unfilled]
        if not len(values):
            break
    return rows


_BAND_SEEDS = mix(np.arange(1001, 1001 + BANDS, dtype=np.uint64))
_WEIGHTS = mix(np.arange(3001, 3001 + BAND_BINS, dtype=np.uint64)) | np.uint64(1)

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_a long, set_b long, " + "".join(f"{b} long, " for b in PARITY) + "bands array<long>"
)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        sizes = np.zeros(n, dtype=np.int64)
        values = np.zeros((n, 2 + len(PARITY)), dtype=np.uint64)
        bands = np.zeros((n, BANDS), dtype=np.uint64)
        for at, to, _, _, words in column_words(batch.column(1), lower=True):
            sets = [shingles(words.hashes[words.first[d] : words.first[d + 1]]) for d in range(to - at)]
            sizes[at:to] = own = np.array([len(s) for s in sets])
            held = np.flatnonzero(own)
            if not len(held):
                continue
            members = np.concatenate(sets)
            starts = (np.cumsum(own) - own)[held]
            bins = sketches(members, np.repeat(np.arange(len(held)), own[held]), len(held))
            values[at + held, 0] = np.add.reduceat(mix(members), starts)
            values[at + held, 1] = np.add.reduceat(mix(members ^ _SEEDS[0]), starts)
            values[at + held, 2:] = parity_sketches(members, np.repeat(np.arange(len(held)), own[held]), len(held)).view(np.uint64)
            banded = bins[:, : BANDS * BAND_BINS].reshape(len(held), BANDS, BAND_BINS)
            bands[at + held] = mix(mix(banded * _WEIGHTS).sum(axis=2) ^ _BAND_SEEDS)
        held = sizes > 0
        lists = pa.ListArray.from_arrays(
            np.concatenate(([0], np.cumsum(held * BANDS))).astype(np.int32), pa.array(bands[held].ravel().view(np.int64))
        )
        columns = [pa.array(values[:, k].copy().view(np.int64)) for k in range(values.shape[1])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), *columns, lists],
            names=["doc_id", "n_shingles", "set_a", "set_b", *PARITY, "bands"],
        )


def _linked_batches(percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for ids, column in ((batch.column(0), batch.column(2)), (batch.column(1), batch.column(3))):
                _, first, own = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
                sets: list[np.ndarray] = []
                for at, to, _, _, words in column_words(column.take(pa.array(first)), lower=True):
                    sets += [shingles(words.hashes[words.first[d] : words.first[d + 1]]) for d in range(to - at)]
                sides.append([sets[k] for k in own])
            flags = []
            for x, y in zip(*sides, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                flags.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(flags, type=pa.bool_())], names=["a", "b", "linked"]
            )

    return linked


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    A to Z count as lower case. A null text, or one without words, has an empty
    set and links with nothing. Repeated rows, and rows with the same set, are one
    group. Returns for each row ``doc_id``, ``n_shingles``, ``component_id``
    (smallest ``doc_id`` of its group) and ``kept`` (whether it is that one). Rows
    with a null ``doc_id`` are their own group, with a null ``component_id``, and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = kept(texts.mapInArrow(_sketch_batches, SKETCH_SCHEMA))
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    nodes = filled.join(classes.select("node").distinct(), F.col("doc_id") == F.col("node")).dropDuplicates(["node"])

    banded = nodes.select(F.explode("bands").alias("band"), "node", "n_shingles", *PARITY)
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = kept(banded.join(shared, "band").withColumn("component", F.col("node")))
    # The original of many edited copies shares the most bands with the others, so it is compared early.
    central = members.groupBy("node").agg(F.sum("n").alias("central"))
    members = kept(members.drop("n").join(central, "node"))
    compared_texts = kept(
        texts.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    )
    labels, compared = None, None
    for step in count():
        # The most central member in each of 1, 16, 256, ... classes of a band meets the others this time.
        pivots = members.groupBy("band", F.pmod(F.xxhash64("node", F.lit(step)), F.lit(16**step)).alias("slot")).agg(
            F.max(F.struct("central", "node", "n_shingles", *PARITY, "component")).alias("p")
        ).select("band", "p.*")
        pairs = (
            members.alias("a")
            .join(pivots.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.component") != F.col("b.component")) & parity_near(percent))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
            .distinct()
        )
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        judged = kept(
            pairs.join(compared_texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(compared_texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_linked_batches(percent), "a long, b long, linked boolean")
        )
        compared = judged.select("a", "b") if compared is None else compared.union(judged.select("a", "b"))
        links = judged.where("linked").select("a", "b")
        if not links.isEmpty():
            if labels is not None:
                of = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"{side}_c"))
                links = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
                    F.coalesce("a_c", "a").alias("a"), F.coalesce("b_c", "b").alias("b")
                )
            merged = connected_components(links)
            if labels is not None:
                moved = merged.select(F.col("node").alias("component"), F.col("component").alias("to"))
                labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
                merged = labels.union(merged.join(labels.select("node"), "node", "left_anti"))
            labels = kept(merged)
        rest = members.join(pivots.select("band", "node"), ["band", "node"], "left_anti")
        if labels is not None:
            rest = rest.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        divided = rest.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        members = kept(rest.join(divided.select("band"), "band").select(*members.columns))
        if members.isEmpty():
            break

    found = sketched.select("doc_id", *same_set).join(classes, same_set, "left")
    if labels is not None:
        found = found.join(labels, "node", "left")
    else:
        found = found.withColumn("component", F.lit(None).cast("long"))
    component = F.coalesce("component", "node", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, that of the smallest ``doc_id``.

    Rows with a null ``doc_id`` stay.
    """
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
