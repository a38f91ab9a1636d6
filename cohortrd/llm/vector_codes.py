"""Compressing vectors to short codes.

Vectors are cut into parts, and each part is stored as the index of the nearest entry
in the codebook of its position. Components are integers, so distances and codebooks
are exact and do not depend on how the rows are distributed.

The nearest entry is found in a geometric near-neighbour access tree over the entries:
some of them split the others into subtrees, and each split point knows the range of
its distances to every subtree. The distance of a part to a split point then rules out
subtrees that cannot hold a nearer entry, nor an equally near one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
FAN_OUT = 4
SALTS = 16


@dataclass
class Tree:
    """Split points (indices of entries), their subtrees, and ``low[i, j]`` to ``high[i, j]``:
    distances of split point ``i`` to the entries of subtree ``j``, split point ``j`` included."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    subtrees: list[Tree | None]


def _squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = points - entry
    return (apart * apart).sum(axis=-1)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Tree:
    """The tree over the ``members`` (all by default) of a codebook of integer ``entries``."""
    members = np.arange(len(entries)) if members is None else members
    splits, nearest = [members[0]], _squares(entries[members], entries[members[0]])
    while len(splits) < min(FAN_OUT, len(members)) and nearest.max() > 0:
        splits.append(members[nearest.argmax()])
        nearest = np.minimum(nearest, _squares(entries[members], entries[splits[-1]]))
    splits = np.array(splits)
    rest = members[~np.isin(members, splits)]
    home = np.array([_squares(entries[splits], entries[k]).argmin() for k in rest], dtype=np.int64)
    low, high = np.zeros((2, len(splits), len(splits)))
    for j, split in enumerate(splits):
        for i, other in enumerate(splits):
            distances = np.sqrt(_squares(entries[np.append(rest[home == j], split)], entries[other]))
            low[i, j], high[i, j] = distances.min(), distances.max()
    return Tree(splits, low, high, [build_tree(entries, rest[home == j]) if (home == j).any() else None for j in range(len(splits))])


def nearest_entries(points: np.ndarray, entries: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry; the lower index wins ties."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    index = np.full(len(points), len(entries))

    def search(node: Tree, rows: np.ndarray) -> None:
        open_ = np.ones((len(rows), len(node.splits)), dtype=bool)
        for i, split in enumerate(node.splits):
            at = np.flatnonzero(open_[:, i])
            here = rows[at]
            squares = _squares(points[here], entries[split])
            better = (squares < best[here]) | ((squares == best[here]) & (split < index[here]))
            best[here[better]], index[here[better]] = squares[better], split
            distance, radius = np.sqrt(squares)[:, None], np.sqrt(best[here])[:, None]
            # Wider than any rounding error of the roots, so that only entries truly farther away are ruled out.
            slack = 1e-9 * (1 + distance + radius + node.high[i])
            within = (distance - radius <= node.high[i] + slack) & (distance + radius >= node.low[i] - slack)
            within[:, i] = True
            open_[at] &= within
        for j, subtree in enumerate(node.subtrees):
            if subtree is not None and open_[:, j].any():
                search(subtree, rows[open_[:, j]])

    search(tree, np.arange(len(points)))
    return index, best


def part_bounds(dimension: int, parts: int) -> np.ndarray:
    """Where parts begin and end; if they can't be equal, the first ones are longer by one."""
    sizes = np.full(parts, dimension // parts) + (np.arange(parts) < dimension % parts)
    return np.concatenate(([0], np.cumsum(sizes)))


def integer_vectors(column: pa.Array, dimension: int) -> np.ndarray:
    """Floor of ``SCALE`` times each component. Components are held within what keeps squared distances in 64 bits."""
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, dimension)
    most = np.floor(np.sqrt(2.0**60 / dimension))
    return np.clip(np.floor(values * SCALE), -most, most).astype(np.int64)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose ``embedding`` can be coded, as ``array<double>``, and the dimension of all of them."""
    cast = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = cast.where(F.col("embedding").isNotNull() & F.forall("embedding", finite) & (F.size("embedding") > 0))
    lengths = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    dimension = lengths.n if lengths else 0
    return whole.where(F.size("embedding") == dimension), dimension


def learn_codebooks(vectors: DataFrame, dimension: int, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """One codebook for each part position, from all ``vectors`` (see :func:`usable_vectors`).

    They start as the parts of the vectors with the smallest ``vec_id`` (equal ones by
    their components, nulls last). Each round moves every entry to the mean of the parts
    nearest to it, rounded down; an entry without parts stays.
    """
    bounds = part_bounds(dimension, parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    start = integer_vectors(pa.array([r.embedding for r in first], pa.list_(pa.float64())), dimension)
    books = [start[:, a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books=books, trees=[build_tree(b) for b in books]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((parts, len(start)), dtype=np.int64)
            sums = np.zeros((len(start), dimension), dtype=np.int64)
            for batch in batches:
                points = integer_vectors(batch.column(0), dimension)
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    index, _ = nearest_entries(points[:, a:b], books[k], trees[k])
                    counts[k] += np.bincount(index, minlength=len(start))
                    np.add.at(sums[:, a:b], index, points[:, a:b])
            part, entry = np.divmod(np.flatnonzero(counts), len(start))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                 pa.array([sums[e, bounds[p] : bounds[p + 1]] for p, e in zip(part, entry)], pa.list_(pa.int64()))],
                names=["part", "entry", "n", "sums"],
            )

        found = vectors.select("embedding").mapInArrow(totals, "part long, entry long, n long, sums array<long>")
        # Partial sums are added up as decimals, which have room for any number of rows.
        moved = (
            found.select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
            .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        )
        books = [b.copy() for b in books]
        for row in moved.collect():
            books[row.part][row.entry, row.place] = int(row.total) // row.n
    return books


def encode(vectors: DataFrame, dimension: int, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error`` (squared distance to the entries)."""
    bounds, trees = part_bounds(dimension, len(books)), [build_tree(b) for b in books]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = integer_vectors(batch.column(2), dimension)
            codes, error = np.zeros((len(points), len(books)), dtype=np.uint8), np.zeros(len(points), dtype=np.int64)
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                codes[:, k], squares = nearest_entries(points[:, a:b], books[k], trees[k])
                error += squares
            text = pa.array([c.tobytes().hex() for c in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text, pa.array(error)], names=["vec_id", "label", "code", "error"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(
        coded, "vec_id long, label string, code string, error long"
    )


def decode(codes: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    """Approximate vectors of ``codes`` (one row of entry indices for each)."""
    return np.concatenate([book[codes[:, k]] for k, book in enumerate(books)], axis=1) / SCALE


def compressed_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors by codebooks learned from all of them.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other
    columns are ignored. Rows are dropped if the vector is null or empty, holds null or
    non-finite components, or has another length than most. Repeated rows are coded as
    often as they occur. With fewer vectors than ``entries``, codebooks are smaller; an
    empty table gives no rows. Returns ``vec_id``, ``code``, ``error`` (squared distance
    in units of 1/4096), ``label_error`` (sum of errors of the same label, nulls together;
    null beyond 64 bits) and ``codebooks_sha256`` (of all entries' components in order).
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    usable, dimension = usable_vectors(vectors)
    if not dimension:
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = learn_codebooks(usable, dimension, parts, entries, rounds)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    coded = kept(encode(usable, dimension, books))
    # A frequent label is dealt out over several keys.
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int"))
    return rows.alias("r").join(totals.alias("t"), F.col("r.label").eqNullSafe(F.col("t.label")) & (F.col("r.salt") == F.col("t.salt"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table: 8 parts, 16 entries for each."""
    return compressed_vectors(read_table(spark, data_dir, "embeddings"))
