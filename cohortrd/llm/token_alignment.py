"""Aligning the tokens of two tokenizers on the same texts.

Both cut the same bytes, so tokens are related by the bytes they cover. Within each
batch, an as-of merge finds for every token start the other side's token that covers
it; both directions together give all overlaps. Where tokens of both sides end at the
same byte, a group ends.

How often two ids overlap is counted over all texts. Most overlaps belong to few pairs
of ids: the counts of the most frequent ones are sent to every worker, up to a fixed
number, and the counts of the rest are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .packing import SPLIT
from .storage import kept, written
from .words import pieces, text_bytes

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# At most so many counts are sent to every worker.
FREQUENT = 2_000_000
_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Side:
    """One tokenizer's way to encode texts, the bytes of each of its ids, and the ids'
    names as they stand inside a group and at its end."""

    def __init__(self, encode, tokens: list[bytes], end: str) -> None:
        self.encode = encode
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.names = np.array([[f"{k}{mark}" for k in range(len(tokens))] for mark in (",", end)], dtype=object)

    def restores(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


@lru_cache(maxsize=1)
def _byte_level(model: bytes) -> Side:
    """A byte-level BPE tokenizer file; each text is encoded after a space."""
    import tiktoken

    content = json.loads(model)
    alphabet = byte_alphabet()
    vocabulary = {bytes(alphabet[c] for c in token): k for token, k in content["model"]["vocab"].items() if all(c in alphabet for c in token)}
    special = {t["id"] for t in content["added_tokens"]}
    ranks = {token: k for token, k in vocabulary.items() if k not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    # The file's merges are in the order of the ids that they make, which is how ranks are applied.
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], tokens, "|")


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Side:
    """A SentencePiece model file; the model adds the space itself."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece = processor.id_to_piece
    tokens = [
        bytes([int(piece(k)[3:5], 16)]) if processor.is_byte(k) else piece(k).replace("▁", " ").encode()
        for k in range(processor.get_piece_size())
    ]
    return Side(lambda texts: processor.encode(texts, num_threads=1), tokens, ";")


def covering(starts: np.ndarray, doc: np.ndarray, other_starts: np.ndarray, other_doc: np.ndarray) -> np.ndarray:
    """Index of the other side's token that covers each start. Positions rise over all documents."""
    left = pd.DataFrame({"start": starts, "doc": doc})
    right = pd.DataFrame({"start": other_starts, "doc": other_doc, "token": np.arange(len(other_starts))})
    return pd.merge_asof(left, right, on="start", by="doc")["token"].to_numpy(dtype=np.int64)


def aligned(a: list[list[int]], b: list[list[int]], side_a: Side, side_b: Side) -> tuple[list[np.ndarray], list[int], list[str]]:
    """For documents that both sides cut without loss: links (``a * len(b's vocabulary) + b``), number of groups and their text."""
    ids, doc, first, start, end = [], [], [], [], []
    for tokens, side in ((a, side_a), (b, side_b)):
        n = np.array([len(t) for t in tokens])
        ids.append(np.concatenate([np.array(t, dtype=np.int64) for t in tokens]))
        doc.append(np.repeat(np.arange(len(tokens)), n))
        first.append(np.concatenate(([0], np.cumsum(n))))
        end.append(np.cumsum(side.sizes[ids[-1]]))
        start.append(end[-1] - side.sizes[ids[-1]])
    forward = covering(start[0], doc[0], start[1], doc[1])
    back = covering(start[1], doc[1], start[0], doc[0])
    # Tokens that start together are found from both directions; they count once.
    apart = start[0][back] != start[1]
    links = np.concatenate((ids[0] * len(side_b.tokens) + ids[1][forward], (ids[0][back] * len(side_b.tokens) + ids[1])[apart]))
    owner = np.concatenate((doc[0], doc[1][apart]))
    links = np.split(links[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(a)))[:-1])

    closes = [np.isin(end[0], end[1], assume_unique=True), np.isin(end[1], end[0], assume_unique=True)]
    group = [np.cumsum(c) - c for c in closes]
    # In the text, all of a group's tokens of side A come before those of side B.
    upto = [np.concatenate(([0], np.cumsum(np.bincount(g)))) for g in group]
    text = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
    text[np.arange(len(ids[0])) + upto[1][group[0]]] = side_a.names[closes[0].astype(np.int8), ids[0]]
    text[np.arange(len(ids[1])) + upto[0][group[1] + 1]] = side_b.names[closes[1].astype(np.int8), ids[1]]
    both = first[0] + first[1]
    groups = np.bincount(doc[0][closes[0]], minlength=len(a))
    return links, groups.tolist(), ["".join(text[x:y])[:-1] for x, y in zip(both[:-1], both[1:])]


def _align_batches(models):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = _byte_level(models.value[0]), _pieces(models.value[1])
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for at, to in pieces(offsets):
                texts = batch.column(1).slice(at, to - at).to_pylist()
                filled = [k for k, t in enumerate(texts) if t]
                a, b = (side.encode([texts[k] for k in filled]) for side in (side_a, side_b))
                # Ranks cut the text's own bytes, so only side B can lose any.
                same = [k for k, i in enumerate(filled) if side_b.restores(b[k], b" " + texts[i].encode())]
                a, b, held = [a[k] for k in same], [b[k] for k in same], [filled[k] for k in same]
                counts = np.zeros((4, to - at), dtype=np.int64)
                digests, links = [""] * (to - at), [np.zeros(0, dtype=np.int64)] * (to - at)
                if held:
                    found, groups, written_out = aligned(a, b, side_a, side_b)
                    counts[:, held] = [len(t) for t in a], [len(t) for t in b], groups, [len(x) for x in found]
                    for k, x, text in zip(held, found, written_out):
                        links[k], digests[k] = x, hashlib.sha256(text.encode()).hexdigest()
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts[3]))).astype(np.int32), pa.array(np.concatenate(links)))
                rows = pa.array(np.arange(row, row + to - at))
                row += to - at
                yield pa.RecordBatch.from_arrays(
                    [rows, batch.column(0).slice(at, to - at), *map(pa.array, counts), pa.array(digests, pa.string()), lists],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
                )

    return align


def _score_batches(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            links, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            ends = np.concatenate(([0], np.cumsum(sizes)))
            place = np.searchsorted(known, links)
            hit = known[place] == links
            # Sums of each document's links, as differences of running sums.
            within = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[ends])
            sums = within(best[place] * hit), within(counts[place] * hit)
            rest = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(within(~hit)))).astype(np.int32), pa.array(links[~hit]))
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, sums), rest], names=[*names, "n_best", "count_sum", "rest"])

    return score


def link_counts(links: DataFrame, vocabulary: int) -> DataFrame:
    """How often each of the ``links`` occurs (``n``), and as 0 or 1 whether no other link of its second id is more frequent (``best``)."""
    counts = kept(links.groupBy("link").agg(F.count("*").alias("n")))
    second = F.pmod("link", F.lit(vocabulary))
    top = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(top, second == F.col("second")).select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def token_alignment(docs: DataFrame, byte_level: str | None = None, piece_model: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of two tokenizers relate in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``byte_level`` is the
    path of a byte-level BPE file (side A, which gets a space before each text) and
    ``piece_model`` that of a SentencePiece model (side B); by default they are taken from
    the folder that the environment variable TOKENIZER_DIR names. Special tokens' strings
    are plain text. Returns for each row ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links whose
    pair of ids is the most frequent of its B id in all documents), ``count_sum`` (over its
    links, how often the pair of ids is linked in all documents) and ``groups_sha256``
    (of the groups' ids as ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and those that a
    tokenizer can't give back byte for byte, have zeros and an empty string. Repeated rows
    count as often as they occur; a null ``doc_id`` stays null.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    models = []
    for path, name in ((byte_level, BYTE_LEVEL), (piece_model, PIECES)):
        with open(path or os.path.join(folder, name), "rb") as file:
            models.append(file.read())
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = written(texts.mapInArrow(_align_batches(context.broadcast(models)), f"row long, doc_id long, {_COUNTS}, links array<long>"))
    counts = kept(link_counts(cut.select(F.explode("links").alias("link")), len(_pieces(models[1]).tokens)))

    # Powers of two: the lowest one from which on at most `frequent` pairs are as frequent.
    power = F.floor(F.log2("n")).cast("int")
    least, total = 64, 0
    for size in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        total += size["count"]
        if total > frequent:
            break
        least = size.power
    high = counts.where(power >= least).toPandas().sort_values("link")
    # An end mark that equals no link, so that every search finds a place.
    marked = [np.append(high[c].to_numpy(dtype=np.int64), end) for c, end in (("link", np.iinfo(np.int64).max), ("n", 0), ("best", 0))]
    shared = context.broadcast(marked)
    found = cut.mapInArrow(_score_batches(shared), f"row long, doc_id long, {_COUNTS}, n_best long, count_sum long, rest array<long>")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if total <= frequent:
        return found.select(*columns)
    found = kept(found)
    rare = (
        found.select("row", F.explode("rest").alias("link")).join(counts.where(power < least), "link")
        .groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more_count"))
    )
    more = lambda name, by: (F.col(name) + F.coalesce(by, F.lit(0))).alias(name)
    return found.join(rare, "row", "left").select(
        *[more("n_best", "more_best") if c == "n_best" else more("count_sum", "more_count") if c == "count_sum" else c for c in columns]
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table."""
    return token_alignment(read_table(spark, data_dir, "documents"))
