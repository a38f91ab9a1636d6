"""The language of documents, by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with counts of the byte
that follows. Its statistics are frozen after training. A byte's code length comes from
the longest context its language has seen; a byte new to a context pays for an escape
and is coded by the next shorter one. The language that codes a text in the fewest bits
is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import pieces, text_bytes

UNDETERMINED = "und"
ORDER = 3
_BITS = 8
# Lower-case ASCII letters and the bytes of all other letters stand for themselves, the rest for a gap.
_GAP = 0
_SYMBOL = np.zeros(256, dtype=np.uint8)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
SYMBOLS = 155


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Symbols of several texts, where each text starts, and the 1 to ``ORDER`` symbols before each.

    A run of gaps counts once. Before its start, a text has gaps.
    """
    read = _SYMBOL[data]
    wanted = np.ones(len(read), dtype=bool)
    wanted[1:] = (read[1:] != _GAP) | (read[:-1] != _GAP)
    wanted[offsets[:-1][offsets[:-1] < len(read)]] = True
    upto = np.concatenate(([0], np.cumsum(wanted)))
    read, starts = read[wanted], upto[offsets]
    first = starts[:-1][starts[:-1] < len(read)]
    before, last = [], read
    for _ in range(ORDER):
        shifted = np.empty_like(last)
        shifted[1:] = last[:-1]
        shifted[first] = _GAP
        before.append(shifted)
        last = shifted
    return read, starts, before


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each symbol after each full context; shorter contexts follow by adding up."""
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for lang in np.unique(langs):
            data, offsets = text_bytes(batch.column(1).filter(pa.array(langs == lang)))
            for at, to in pieces(offsets):
                read, _, before = symbols(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
                keys = read.astype(np.int64)
                for k, shifted in enumerate(before):
                    keys |= shifted.astype(np.int64) << (_BITS * (k + 1))
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], names=["lang", "key", "n"])


@dataclass
class LanguageModel:
    """``child[node, symbol]`` leads to the context one symbol longer; ``bits[node, symbol]`` has a code length for each language."""

    langs: list[str]
    child: np.ndarray
    bits: np.ndarray


def _model(langs: list[str], counts: list[tuple[np.ndarray, np.ndarray]], least: int) -> LanguageModel:
    keys = np.unique(np.concatenate([k for k, _ in counts])) if counts else np.zeros(0, dtype=np.int64)
    totals = np.zeros((len(keys), len(langs)))
    for at, (k, n) in enumerate(counts):
        totals[np.searchsorted(keys, k), at] = n
    mask = (1 << _BITS) - 1
    contexts, parents, symbol = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)], keys & mask
    for length in range(1, ORDER + 1):
        of, own = np.unique((keys >> _BITS) & ((1 << (_BITS * length)) - 1), return_inverse=True)
        often = np.zeros((len(of), len(langs)))
        np.add.at(often, own, totals)
        of = of[(often >= least).any(axis=1)]
        shorter = of & ((1 << (_BITS * (length - 1))) - 1)
        known = np.isin(shorter, contexts[-1])
        contexts.append(of[known])
        parents.append(shorter[known])
    first = np.cumsum([0, *map(len, contexts)])
    nodes = first[-1]
    # Each node has a closed twin, from which no longer context is reached.
    child = np.tile(np.arange(nodes, 2 * nodes, dtype=np.int32)[:, None], (2, SYMBOLS))
    bits = np.empty((nodes, SYMBOLS, len(langs)), dtype=np.float32)
    chances = np.full((1, SYMBOLS, len(langs)), 1 / SYMBOLS)
    for length, of in enumerate(contexts):
        if length:
            up = np.searchsorted(contexts[length - 1], parents[length])
            child[first[length - 1] + up, of >> (_BITS * (length - 1))] = first[length] + np.arange(len(of))
            chances = chances[up]
        seen = np.zeros((len(of), SYMBOLS, len(langs)))
        own = (keys >> _BITS) & ((1 << (_BITS * length)) - 1)
        here = np.isin(own, of)
        np.add.at(seen, (np.searchsorted(of, own[here]), symbol[here]), totals[here])
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        left = np.where(seen > 0, 0, chances)
        escape = np.where(kinds < SYMBOLS, kinds, 0) / np.maximum(total + np.where(kinds < SYMBOLS, kinds, 0), 1)
        coded = seen / np.maximum(total, 1) * (1 - escape) + escape * left / np.maximum(left.sum(axis=1, keepdims=True), 1e-300)
        chances = np.where(total > 0, coded, chances)
        bits[first[length] : first[length + 1]] = -np.log2(chances)
    return LanguageModel(langs, child, bits.reshape(nodes * SYMBOLS, len(langs)))


def learn_languages(docs: DataFrame, sample: int = 3000, least: int = 20) -> LanguageModel:
    """Context trees of the languages in ``docs`` (``doc_id``, ``text``, ``lang``).

    About ``sample`` whole documents of each language, chosen by a hash of their id,
    are counted. A context stays if some language has it ``least`` times. Rows without
    language or text teach nothing.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.lower("text").alias("text"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return _model([], [], least)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))
    found = chosen.select("lang", "text").mapInArrow(_count_batches, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(sizes)
    column = found.column("lang").to_numpy()
    keys, counts = found.column("key").to_numpy(), found.column("n").to_numpy()
    return _model(langs, [(keys[column == lang], counts[column == lang]) for lang in langs], least)


def code_lengths(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each text (rows) under each language (columns)."""
    total = np.zeros((len(offsets) - 1, len(model.langs)))
    read, starts, before = symbols(data, offsets)
    if not len(read):
        return total
    node = model.child[0, before[0]]
    for shifted in before[1:]:
        node = model.child[node, shifted]
    node %= len(model.child) // 2
    held = np.flatnonzero(np.diff(starts))
    total[held] = np.add.reduceat(model.bits[node * SYMBOLS + read], starts[held], axis=0, dtype=np.float64)
    return total


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    ``score`` is the probability of the predicted language, all being as likely before
    the text is read. A null text, one without letters, or any text if the model knows
    no language, is ``und`` with a score of 0. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def coded(texts: pa.Array) -> pa.Array:
        known = shared.value
        data, offsets = text_bytes(texts)
        bits = np.concatenate([np.zeros((0, len(known.langs)))] + [
            code_lengths(known, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]) for at, to in pieces(offsets)
        ])
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        named = pa.array(known.langs, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([named, pa.array(score)], names=["lang_pred", "score"])

    if not model.langs:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_coded", coded(F.lower(F.coalesce("text", F.lit("")))))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("_coded.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(lettered, F.col("_coded.score")).otherwise(0.0),
    }).drop("_coded")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learnt from three quarters of the ids.

    ``held_out`` marks the rest, whose labels nothing was learnt from.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    model = learn_languages(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
