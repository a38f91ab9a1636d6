"""Similarity join of documents on their word shingles, by parity sketches.

A document is a set of shingles. Every shingle flips one bit of a parity sketch, so
what two sets share cancels out and the Hamming distance of their sketches is never
more than the number of shingles that only one of them has. A similarity allows a
known number of such shingles for each band of set sizes. With one segment more than
that, two similar sets have the same content in at least one segment, so joining on
segments finds every similar pair. Pairs whose sketches are near enough are verified
on the full sets.

Only the groups matter, not every pair in them. So each member of a segment first
meets one other member, and what is then in one group needs no further comparison.
Segments that still hold several groups are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .storage import kept
from .words import PARITY, Words, column_words, mix, parity_near, parity_sketches, runs

SHINGLE_WORDS = 3
# How much larger the largest set of a size band may be than its smallest.
BAND_WIDTH = 1.4
STAR_ROUNDS = 2
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, " + "".join(f"{b} long, " for b in PARITY) + "segments array<long>"
_SEED_A, _SEED_B, _SEED_SEGMENT = mix(np.arange(11, 14, dtype=np.uint64))


def most_apart(total: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many shingles may belong to only one of two linked sets with ``total`` members together."""
    return (100 - percent) * total // (100 + percent)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of the size bands up to ``largest``; linked sets are in one band or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, -int(-bounds[-1] * max(BAND_WIDTH, 100 / percent) // 1)))
    return np.array(bounds, dtype=np.int64)


def segmentations(sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each set size, the comparisons it takes part in: the key of each and its number of segments.

    One comparison is within the size's band, the others are across the band's lower and
    upper bound, for sizes near enough to them. No segments: no part in it.
    """
    bounds = size_bands(int(sizes.max(initial=1)), percent)
    band = np.searchsorted(bounds, sizes, side="right") - 1
    yield 2 * band, most_apart(2 * (bounds[band + 1] - 1), percent) + 1
    for side in (0, 1):
        bound = bounds[band + side]
        below = bound - 1
        above = 100 * below // percent
        near = (100 * sizes >= percent * bound) if side else (sizes <= above)
        yield 2 * (band + side) + 1, np.where(near & (below > 0) & (above >= bound), most_apart(below + above, percent) + 1, 0)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents, and whose each is; fewer than ``width`` words make one shingle."""
    sets, sizes = [], []
    for first, last in zip(words.first[:-1], words.first[1:]):
        n = min(width, last - first)
        own = np.unique(runs(words.hashes[first:last], n) + np.uint64(n)) if n else words.hashes[:0]
        sets.append(own)
        sizes.append(len(own))
    return np.concatenate(sets), np.repeat(np.arange(len(sizes)), sizes)


def _sketch_batches(percent: int, width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, _, _, words in column_words(batch.column(1), lower=True):
                n = to - at
                members, owner = shingle_sets(words, width)
                sizes = np.bincount(owner, minlength=n)
                digests = np.zeros((2, n), dtype=np.uint64)
                np.add.at(digests[0], owner, mix(members ^ _SEED_A))
                np.add.at(digests[1], owner, mix(members ^ _SEED_B))
                packed = parity_sketches(members, owner, n)
                found, whose = [], []
                for key, count in segmentations(sizes, percent):
                    # Sets that allow no difference are equal or not linked, which their digests tell.
                    count = np.where((count > 1) & (sizes > 0), count, 0)
                    seed = mix(key.astype(np.uint64) ^ _SEED_SEGMENT)
                    start = np.cumsum(count) - count
                    part = count[owner] > 0
                    own, mine = members[part], owner[part]
                    place = (mix(own ^ seed[mine]) % count[mine].astype(np.uint64)).astype(np.int64)
                    content = np.zeros(int(count.sum()), dtype=np.uint64)
                    np.bitwise_xor.at(content, start[mine] + place, own)
                    docs = np.repeat(np.arange(n), count)
                    index = (np.arange(len(docs)) - start[docs]).astype(np.uint64)
                    found.append(mix(content ^ mix(index + seed[docs])))
                    whose.append(docs)
                segments, whose = np.concatenate(found), np.concatenate(whose)
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(np.bincount(whose, minlength=n)))).astype(np.int32),
                    pa.array(segments[np.argsort(whose, kind="stable")].view(np.int64)),
                )
                columns = [pa.array(c) for c in (sizes, *digests.view(np.int64), *np.ascontiguousarray(packed.T))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), *columns, lists], names=["doc_id", "n_shingles", "set_a", "set_b", *PARITY, "segments"]
                )

    return sketch


def _verify_batches(percent: int, width: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for ids, texts in ((batch.column(0), batch.column(2)), (batch.column(1), batch.column(3))):
                # A text that is in many pairs of the batch is split once.
                _, first, own = np.unique(ids.to_numpy(), return_index=True, return_inverse=True)
                sets: list[np.ndarray] = []
                for at, to, _, _, words in column_words(texts.take(pa.array(first)), lower=True):
                    members, owner = shingle_sets(words, width)
                    sets += np.split(members, np.searchsorted(owner, np.arange(1, to - at)))
                sides.append([sets[k] for k in own])
            linked = []
            for x, y in zip(*sides, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, type=pa.bool_()))

    return verify


def _labelled(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``rows`` with the ``component`` of their ``node``: itself where it has no link yet."""
    if labels is None:
        return rows.withColumn("component", F.col("node"))
    return rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents that share ``percent`` of their ``width``-word shingles or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A to Z
    count as lower case. A text of fewer words is one shingle; a null text, or one without
    words, has none and links with nothing. Repeated rows, and texts with the same set, are
    one group. Returns for each row ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. Rows with a null ``doc_id`` link with nothing
    and have a null ``component_id``.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = kept(texts.mapInArrow(_sketch_batches(percent, width), SKETCH_SCHEMA))
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    nodes = (
        sketched.where("n_shingles > 0").join(classes.select("node"), F.col("doc_id") == F.col("node"))
        .dropDuplicates(["node"])
    )

    segments = nodes.select(F.explode("segments").alias("segment"), "node")
    shared = segments.groupBy("segment").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = kept(segments.join(shared, "segment"))
    sketches = nodes.select("node", "n_shingles", *PARITY)
    pairs = (
        members.where("node != hub").select("node", "hub").distinct()
        .join(sketches.alias("a"), "node")
        .join(sketches.withColumnRenamed("node", "hub").alias("b"), "hub")
        .where(parity_near(percent)).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    )
    labels = None
    for step in range(STAR_ROUNDS + 1):
        links = kept(
            pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).dropDuplicates(["a"]), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).dropDuplicates(["b"]), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_verify_batches(percent, width), "a long, b long")
        )
        if not links.isEmpty():
            known = links if labels is None else links.union(labels.select("node", "component"))
            labels = kept(connected_components(known))
        if step == STAR_ROUNDS:
            break
        placed = _labelled(members.select("segment", "node"), labels)
        divided = placed.groupBy("segment").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n")).where("lo < hi")
        members = kept(placed.join(divided.select("segment", "n"), "segment"))
        if members.isEmpty():
            break
        # The original of many edited copies shares the most segments with others, so it comes first.
        central = members.groupBy("node").agg(F.sum("n").alias("central"))
        known = members.select("segment", "node", "component").join(central.join(sketches, "node"), "node")
        other = known
        if step < STAR_ROUNDS - 1:
            hub = F.max(F.struct("central", *[c for c in known.columns if c not in ("central", "segment")]))
            other = known.groupBy("segment").agg(hub.alias("hub")).select("segment", "hub.*")
        one_way = F.col("a.component") != F.col("b.component") if step < STAR_ROUNDS - 1 else F.col("a.component") < F.col("b.component")
        pairs = (
            known.alias("a").join(other.alias("b"), (F.col("a.segment") == F.col("b.segment")) & one_way & parity_near(percent))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
        )

    found = sketched.select("doc_id", *same_set).join(classes, same_set, "left")
    found = _labelled(found, labels)
    return found.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the whole ``documents`` table that share 90% of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), percent=90, width=SHINGLE_WORDS)
