"""Scoring documents by cross-entropy difference.

Two bigram models, one of wanted documents and one of all documents, share their
vocabulary, their smoothing and their weight of evidence. A document's score is the mean,
over its words, of the loss under the wanted model minus that under the other: the lower,
the more it resembles the wanted documents. What a document itself adds to the counts is
left out of both models when it is scored, so a wanted one isn't judged by its own text.

Every different word, context and pair has a count of its own, under a 64-bit key. Tasks
put documents together in pieces. A piece sends each of its keys once to the shard that
counts it, gets the counts back and scores its documents with them, so no process holds
a whole model and a frequent word costs a piece no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept, written
from .words import column_words, mix

PIECE_WORDS = 1 << 21
SMOOTHING = 50.0
_BEFORE = np.uint64(0x51_7C_C1_B7_27_22_0A_95)
# The last two bits of a key tell what it counts.
_WORD, _CONTEXT, _PAIR = (np.uint64(k) for k in range(3))


def _packed(values: np.ndarray, width: int = 4) -> bytes:
    """Compressed numbers of ``width`` bytes; as most are small, bytes of the same weight lie together."""
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, width: int = 4) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=width * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(f"<u{width}").ravel()


def _piece(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ids, sizes, hashes = zip(*parts)
    ids, sizes = pa.concat_arrays(ids), np.concatenate(sizes)
    vocabulary, places, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return pa.RecordBatch.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(places)], pa.int64()), pa.array([_packed(sizes)], pa.binary()),
            pa.array([vocabulary[order].tobytes()], pa.binary()), pa.array([_packed(rank[places])], pa.binary()),
        ],
        names=["ids", "n_words", "sizes", "vocabulary", "places"],
    )


def _piece_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, n = [], 0
    for batch in batches:
        for at, to, _, _, words in column_words(batch.column(1), lower=True):
            parts.append((batch.column(0).slice(at, to - at), np.diff(words.first), words.hashes))
            n += to - at + len(words.hashes)
            if n >= PIECE_WORDS:
                yield _piece(parts)
                parts, n = [], 0
    if parts:
        yield _piece(parts)


def _pieces(docs: DataFrame) -> DataFrame:
    """Documents put together: their ids, numbers of words, different words and the place of each word among these."""
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_piece_task, f"ids array<{docs.schema['doc_id'].dataType.simpleString()}>, n_words long, sizes binary, vocabulary binary, places binary")


def _keys(piece: dict) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each document, and for each word the keys of itself, its context and both (in three rows)."""
    sizes = _unpacked(piece["sizes"], len(piece["ids"])).astype(np.int64)
    hashes = np.frombuffer(piece["vocabulary"], dtype=np.uint64)[_unpacked(piece["places"], piece["n_words"])]
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = _BEFORE
    pair = mix(hashes ^ (before * np.uint64(0x9E3779B97F4A7C15)))
    return sizes, np.stack([(x & ~np.uint64(3)) | kind for x, kind in ((hashes, _WORD), (before, _CONTEXT), (pair, _PAIR))])


def _marked(piece: dict) -> np.ndarray:
    """Which documents of a piece are wanted."""
    marks = np.zeros(len(piece["ids"]), dtype=bool)
    marks[piece["chosen"] or []] = True
    return marks


def _start(shard: int, shards: int) -> int:
    """The least key that a shard may have."""
    return (shard << 64) // shards


def _send(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different keys of each piece in order, with their counts, cut into one range for each shard."""
    starts = np.array([_start(k, shards) for k in range(shards)], dtype=np.uint64)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                piece = batch.slice(at, 1).to_pylist()[0]
                sizes, found = _keys(piece)
                keys, counts = np.unique(found, return_counts=True)
                own, n = np.unique(found[:, np.repeat(_marked(piece), sizes)], return_counts=True)
                wanted = np.zeros_like(counts)
                wanted[np.searchsorted(keys, own)] = n
                cuts = [*np.searchsorted(keys, starts), len(keys)]
                held = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(held, pa.int32()), pa.array([piece["piece"]] * len(held), pa.int64()),
                        pa.array([cuts[k + 1] - cuts[k] for k in held], pa.int64()),
                        # Keys in order travel as the steps between them, which have fewer bytes.
                        pa.array([_packed(np.diff(keys[cuts[k] : cuts[k + 1]], prepend=starts[k]), 8) for k in held], pa.binary()),
                        *(pa.array([_packed(x[cuts[k] : cuts[k + 1]]) for k in held], pa.binary()) for x in (wanted, counts)),
                    ],
                    names=["shard", "piece", "n", "steps", "wanted", "every"],
                )

    return task


def _count(sent: pa.Table, shards: int) -> pa.Table:
    """For each piece its keys' counts in the wanted and in all documents of other pieces; one more row has the numbers of different and of wanted words.

    Most keys occur in one piece only, so these counts are mostly 0 and take little room.
    """
    rows = sent.to_pylist()
    start = np.uint64(_start(rows[0]["shard"], shards))
    keys = [start + np.cumsum(_unpacked(row["steps"], row["n"], 8), dtype=np.uint64) for row in rows]
    ends = np.cumsum([len(k) for k in keys])
    different, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros((2, len(different)), dtype=np.int64)
    for row, own, end in zip(rows, keys, ends):
        for total, name in zip(totals, ("wanted", "every")):
            total[places[end - len(own) : end]] += _unpacked(row[name], len(own))
    back = [(row, places[end - len(own) : end]) for row, own, end in zip(rows, keys, ends)]
    words = different & np.uint64(3) == _WORD
    return pa.table(
        {
            "piece": pa.array([None, *(row["piece"] for row, _ in back)], pa.int64()), "shard": pa.array([rows[0]["shard"]] * (len(back) + 1), pa.int32()),
            "n": pa.array([int(words.sum()), *(len(own) for _, own in back)], pa.int64()),
            "wanted_words": pa.array([int(totals[0, words].sum()), *(0 for _ in back)], pa.int64()),
            **{
                name: pa.array([None, *(_packed(total[own] - _unpacked(row[name], len(own))) for row, own in back)], pa.binary())
                for total, name in zip(totals, ("wanted", "every"))
            },
        }
    )


def losses(word: np.ndarray, context: np.ndarray, pair: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Bits of words after the ones before them, given their counts; rare contexts lean on the word's own frequency."""
    alone = (word + 1.0) / (total + vocabulary)
    return -np.log2((pair + SMOOTHING * alone) / (context + SMOOTHING))


def _within(places: np.ndarray, document: np.ndarray) -> np.ndarray:
    """How often the key at each place occurs in the same document."""
    _, at, counts = np.unique(document * (int(places.max(initial=0)) + 1) + places, return_inverse=True, return_counts=True)
    return counts[at]


def _score(wanted_words: int, every_words: int, vocabulary: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    # Both models rest on as many words, so that smoothing weighs the same in each.
    scale = wanted_words / max(1, every_words)

    def scored(pieces: pa.Table, counted: pa.Table) -> pa.Table:
        piece = pieces.to_pylist()[0]
        sizes, keys = _keys(piece)
        _, places, here = np.unique(keys, return_inverse=True, return_counts=True)
        places, rows = places.reshape(keys.shape), counted.sort_by("shard").to_pylist()
        held, found = np.flatnonzero(sizes), np.zeros((2, len(sizes)))
        if len(held):
            marks, document = _marked(piece), np.repeat(np.arange(len(sizes)), sizes)
            wanted = marks[document]
            own = [_within(row, document) for row in places]
            wanted_here = np.bincount(places[:, wanted].ravel(), minlength=len(here))
            models = (("wanted", wanted_here, wanted, wanted_words - sizes * marks, 1.0), ("every", here, True, every_words - sizes, scale))
            for k, (name, added, counts_itself, total, weight) in enumerate(models):
                counts = np.concatenate([_unpacked(row[name], row["n"]) for row in rows]) + added
                bits = losses(*((counts[at] - n * counts_itself) * weight for at, n in zip(places, own)), total[document] * weight, vocabulary)
                found[k, held] = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[held]) / sizes[held]
        ids = pieces.column("ids").combine_chunks().flatten()
        return pa.table({"doc_id": ids, "n_words": pa.array(sizes), "target_loss": pa.array(found[0]), "background_loss": pa.array(found[1])})

    return scored


def score_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cross-entropy difference of every row of ``docs`` (``doc_id``, ``text``).

    ``wanted`` holds the ``doc_id`` of those of the wanted kind. Returns ``doc_id``, ``n_words``,
    ``target_loss`` and ``background_loss`` (bits a word) and ``score``, their difference;
    these three are null without words. Neither loss counts the document itself. Without
    wanted texts both models know nothing and all scores are 0.
    """
    spark = docs.sparkSession
    pieces = kept(_pieces(docs).withColumn("piece", F.monotonically_increasing_id()))
    words = pieces.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    # Only ids are joined, so no text is exchanged.
    chosen = pieces.select("piece", F.posexplode("ids").alias("place", "doc_id")).join(wanted.select("doc_id"), "doc_id", "left_semi")
    # As the size of a written table is known, Spark brings a small one to the pieces instead of exchanging them.
    marked = pieces.join(written(chosen.groupBy("piece").agg(F.collect_list("place").alias("chosen"))), "piece", "left")
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), words // PIECE_WORDS)
    sent = marked.mapInArrow(_send(shards), "shard int, piece long, n long, steps binary, wanted binary, every binary")
    counted = kept(sent.groupBy("shard").applyInArrow(lambda sent: _count(sent, shards), "piece long, shard int, n long, wanted_words long, wanted binary, every binary"))
    vocabulary, wanted_words = counted.where("piece is null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("wanted_words"), F.lit(0))).first()

    scored = _score(wanted_words, words, vocabulary)
    found = marked.groupBy("piece").cogroup(counted.where("piece is not null").groupBy("piece")).applyInArrow(
        scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, target_loss double, background_loss double"
    )
    worded = F.col("n_words") > 0
    return found.select(
        "doc_id", "n_words", F.when(worded, F.col("target_loss")).alias("target_loss"), F.when(worded, F.col("background_loss")).alias("background_loss"),
        F.when(worded, F.col("target_loss") - F.col("background_loss")).alias("score"),
    )


def documents_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each row of ``documents`` resembles those labelled as of good quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return score_documents(docs, good)
