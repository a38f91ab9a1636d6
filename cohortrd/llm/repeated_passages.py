"""Removing passages that an earlier document already has.

A window of thirteen words is a repeat if the same words start anywhere in a document
with a smaller id. Every window names an anchor, the three of its words with the smallest
hash, so equal windows name equal anchors. Consecutive windows with one anchor form a
segment. Segments meet by anchor in shards; each shard indexes its segments as a compressed
full-text index, and backward search tells for every window where else it occurs.

Two measures keep the exchange small without changing results: anchors that only one
document has are mostly sorted out by a bitmap of fixed size, and each task sends a segment
that several of its documents share only once, for the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .wavelet import TextIndex
from .words import column_words, mix, runs

WINDOW, ANCHOR = 13, 3
FILTER_BITS = 25
INDEXED_WORDS = 1 << 20
_OFFSETS = np.uint64(15)


def segments(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, anchor, first word and end of each run of windows with one anchor."""
    none = np.zeros(0, dtype=np.int64)
    if len(hashes) < WINDOW:
        return none, none, none, none
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(of[: len(of) - WINDOW + 1] == of[WINDOW - 1 :])
    if not len(start):
        return none, none, none, none
    grams = runs(hashes, ANCHOR) & ~_OFFSETS
    least = grams[start]
    for k in range(1, WINDOW - ANCHOR + 1):
        np.minimum(least, grams[start + k] | np.uint64(k), out=least)
    at = start + (least & _OFFSETS).astype(np.int64)
    opens = np.flatnonzero(np.diff(at, prepend=-1))
    closes = np.append(opens[1:], len(start)) - 1
    return of[start[opens]], (least[opens] & ~_OFFSETS).view(np.int64), start[opens], start[closes] + WINDOW


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for at, _, _, _, words in column_words(batch.column(1)):
            of, anchor, _, _ = segments(words.hashes, words.first)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids[at + of])], names=["anchor", "doc_id"])


def _filter_place(anchor: np.ndarray) -> np.ndarray:
    return (mix(anchor.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = np.unique(_filter_place(batch.column(0).to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32))], names=["place"])


SEGMENT_SCHEMA = "anchor long, doc_id long, start int, stop int, words binary"


def _segment_task(shared):
    """A function giving the segments of one task that other documents may have.

    Where several documents of the task share one, only the first has to be looked up; it
    is a repeat in the others, whose rows carry no words.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, texts = np.frombuffer(shared.value, dtype=np.uint8), [], []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, _, _, _, words in column_words(batch.column(1)):
                of, anchor, start, stop = segments(words.hashes, words.first)
                place = _filter_place(anchor)
                held = np.flatnonzero(known[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                if not len(held):
                    continue
                of, anchor, start, stop = of[held], anchor[held], start[held], stop[held]
                size = stop - start
                ends = np.cumsum(size)
                # 48 bits a word are enough to tell windows with the same anchor apart.
                flat = words.hashes[np.arange(ends[-1]) + np.repeat(start - (ends - size), size)]
                content = np.add.reduceat(mix(flat + (np.arange(ends[-1]) - np.repeat(ends - size, size)).astype(np.uint64)), ends - size)
                parts.append(np.stack([anchor, ids[at + of], start - words.first[of], stop - words.first[of], content.view(np.int64)]))
                texts.append(flat.view(np.uint16).reshape(-1, 4)[:, 1:].copy())
        if not parts:
            return
        anchor, doc, start, stop, content = np.concatenate(parts, axis=1)
        text = np.concatenate(texts).tobytes()
        order = np.lexsort((doc, content))
        opens = np.flatnonzero(np.diff(content[order], prepend=~content[order[0]]))
        least = np.empty_like(doc)
        least[order] = np.repeat(doc[order[opens]], np.diff(np.append(opens, len(order))))
        ends = np.cumsum(stop - start) * 6
        for at in range(0, len(doc), 20_000):
            part = slice(at, at + 20_000)
            repeat = doc[part] > least[part]
            words = [None if r else text[e - n : e] for r, e, n in zip(repeat.tolist(), ends[part].tolist(), ((stop - start)[part] * 6).tolist())]
            routed = np.where(repeat, doc[part], anchor[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(routed), pa.array(doc[part]), pa.array(start[part].astype(np.int32)), pa.array(stop[part].astype(np.int32)), pa.array(words, pa.binary())],
                names=["anchor", "doc_id", "start", "stop", "words"],
            )

    return found


def repeated_windows(words: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment and place of each window that a segment of a smaller document has too.

    ``words`` holds the words of all segments, one after the other, ``sizes`` and ``docs``
    the length and document of each segment.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    text = np.zeros(len(words) + len(sizes), dtype=np.int64)
    at = np.arange(len(words)) + owner
    text[at] = np.unique(words, return_inverse=True)[1] + 1
    index = TextIndex(text, WINDOW)
    of = np.full(len(text) + 1, np.iinfo(np.int64).max)
    of[at] = docs[owner]
    windows = sizes - WINDOW + 1
    segment = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (np.cumsum(sizes + 1) - sizes - 1)[segment] + place
    last = text[start + WINDOW - 1]
    searched, low, high = np.arange(len(start)), index.first[last], index.first[last + 1]
    for k in reversed(range(WINDOW - 1)):
        # Words found in one place only are the window's own.
        several = high - low > 1
        searched, low, high = searched[several], low[several], high[several]
        # Windows that agree so far share their limits, and are extended once for each word before them.
        before = text[start[searched] + k]
        _, first, own = np.unique(low * len(index.first) + before, return_index=True, return_inverse=True)
        low, high = (limits[own] for limits in np.split(index.extend(np.tile(before[first], 2), np.concatenate((low[first], high[first]))), 2))
    several = high - low > 1
    searched, low, high = searched[several], low[several], high[several]
    low, first, own = np.unique(low, return_index=True, return_inverse=True)
    earliest = np.minimum.reduceat(of[np.append(index.order, len(text))], np.stack([low, high[first]], axis=1).ravel())[::2]
    repeat = searched[earliest[own] < docs[segment[searched]]]
    return segment[repeat], place[repeat]


def _shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among segments that come in the order of their anchors."""

    def looked_up(table: pa.Table) -> pa.RecordBatch:
        anchor, doc = table.column("anchor").to_numpy(), table.column("doc_id").to_numpy()
        opens = np.flatnonzero(np.diff(anchor, prepend=~anchor[0]))
        several = np.minimum.reduceat(doc, opens) < np.maximum.reduceat(doc, opens)
        # An anchor that one document has alone came through the bitmap by chance.
        table = table.filter(pa.array(np.repeat(several, np.diff(np.append(opens, len(doc))))))
        doc, start, stop = (table.column(name).to_numpy() for name in ("doc_id", "start", "stop"))
        texts, first = table.column("words").to_pylist(), {}
        for text, own in zip(texts, doc.tolist()):
            first[text] = min(own, first.get(text, own))
        # Only the first document with the same segment has to be looked up.
        whole = doc > np.array([first[text] for text in texts], dtype=np.int64)
        begin, end, of = [start[whole]], [stop[whole]], [doc[whole]]
        if not whole.all():
            read = np.frombuffer(b"".join(t for t, w in zip(texts, whole.tolist()) if not w), dtype=np.uint16).reshape(-1, 3).astype(np.int64)
            sizes = (stop - start)[~whole].astype(np.int64)
            segment, place = repeated_windows(read[:, 0] | read[:, 1] << 16 | read[:, 2] << 32, sizes, doc[~whole])
            begin.append((start[~whole][segment] + place).astype(np.int32))
            end.append(begin[-1] + np.int32(WINDOW))
            of.append(doc[~whole][segment])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (of, begin, end)], names=["doc_id", "start", "stop"])

    held, size = [], 0
    for batch in batches:
        yield batch.filter(batch.column("words").is_null()).select(["doc_id", "start", "stop"])
        batch = batch.filter(batch.column("words").is_valid())
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.column("words").nbytes // 6
        if size < INDEXED_WORDS:
            continue
        table = pa.Table.from_batches(held)
        anchors = table.column("anchor").to_numpy()
        ready = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
        if ready:
            yield looked_up(table.slice(0, ready))
            held = table.slice(ready).to_batches()
            size = sum(b.column("words").nbytes for b in held) // 6
    if held:
        yield looked_up(pa.Table.from_batches(held))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word ranges of ``docs`` (``doc_id``, ``text``) that repeat a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``stop`` (word numbers from 0, ``stop`` left out);
    ranges overlap. Null texts and texts under thirteen words have none, nor do rows with a
    null ``doc_id``. Rows with the same ``doc_id`` never repeat each other.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    anchors = texts.mapInArrow(_anchor_batches, "anchor long, doc_id long").groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    places = anchors.where("a < b").select("anchor").mapInArrow(_place_batches, "place int").distinct().toArrow()
    known = np.zeros(1 << FILTER_BITS, dtype=np.uint8)
    known[places.column("place").to_numpy()] = 1
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(known, bitorder="little").tobytes())
    return (
        texts.mapInArrow(_segment_task(shared), SEGMENT_SCHEMA).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_shard_batches, "doc_id long, start int, stop int")
    )


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            words = (text.as_py() or "").encode().split()
            removed = np.zeros(len(words) + 1, dtype=np.int64)
            if ranges.is_valid:
                flat = ranges.values.flatten()
                np.add.at(removed, flat[0].to_numpy(), 1)
                np.add.at(removed, flat[1].to_numpy(), -1)
            stays = np.cumsum(removed)[:-1] == 0
            left = b" ".join(words if stays.all() else [w for w, s in zip(words, stays.tolist()) if s])
            rows.append((len(words), len(words) - int(stays.sum()), left.decode()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.large_string())))],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of repeated passages.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay joined
    by one space (empty for a null text).
    """
    ranges = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(ranges, "doc_id", "left")
    return joined.mapInArrow(_without_ranges, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every row of ``documents``, with a digest in place of the text."""
    cleaned = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
