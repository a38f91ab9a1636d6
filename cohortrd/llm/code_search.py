"""Exact nearest neighbours of binary codes, by incremental multi-index hashing.

Codes are cut into segments with a table each. A query looks up buckets at growing
distance from its own segments, one segment at a time. Codes nearer than the number of
lookup steps done must have been met by then, so the search ends once the k-th verified
distance lies below that number. Codes and queries meet in blocks of bounded size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import kept

BLOCK_CODES, BLOCK_QUERIES = 1 << 16, 1 << 12
QUERIES_AT_ONCE = 128


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``code`` (binary), a bit for each number above 0 in ``embedding``.

    Shorter vectors get zero bits at the end, missing numbers count as 0, and rows without
    a vector or an id have no code.
    """
    rows = vectors.where("embedding is not null and vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0

    @F.pandas_udf("binary")
    def code(vectors: pd.Series) -> pd.Series:
        bits = np.zeros((len(vectors), longest), dtype=bool)
        for k, vector in enumerate(vectors):
            bits[k, : len(vector)] = np.nan_to_num(np.asarray(vector, dtype=np.float64)) > 0
        return pd.Series([row.tobytes() for row in np.packbits(bits, axis=1)])

    return rows.select("vec_id", code("embedding").alias("code"))


def nearest_codes(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``codes`` for each query but itself, ties by id: query index, row index, distance."""
    by_id = np.argsort(ids, kind="stable")
    codes, ids = codes[by_id], ids[by_id]
    n, bits = len(codes), codes.shape[1] * 8
    width = int(np.clip(np.log2(max(n, 2)), 4, 16))
    segments = [slice(at, min(at + width, bits)) for at in range(0, bits, width)]
    value = lambda rows, s: np.unpackbits(rows, axis=1)[:, s].astype(np.int64) @ (1 << np.arange(s.stop - s.start))
    tables = []
    for s in segments:
        own = value(codes, s)
        tables.append((np.argsort(own, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(own, minlength=1 << (s.stop - s.start)))))))
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries[at : at + QUERIES_AT_ONCE]
        looked = [value(part, s) for s in segments]
        best, last = np.zeros(0, dtype=np.int64), np.full(len(part), bits + 1)
        active = np.arange(len(part))
        steps = 0
        while len(active):
            radius, turn = divmod(steps, len(segments))
            s = segments[turn]
            flips = [sum(1 << b for b in c) for c in combinations(range(s.stop - s.start), radius)] if radius < 6 else []
            if radius >= 6 or len(flips) >= n:
                # So many buckets hold no fewer codes than there are: verify all.
                query, row, steps = np.repeat(active, n), np.tile(np.arange(n), len(active)), bits + 1
            else:
                order, starts = tables[turn]
                bucket = looked[turn][active][:, None] ^ np.array(flips, dtype=np.int64)[None, :]
                sizes = starts[bucket + 1] - starts[bucket]
                query = np.repeat(active, sizes.sum(axis=1))
                sizes, first = sizes.ravel(), starts[bucket].ravel()
                row = order[np.arange(len(query)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)]
                steps += 1
            other = ids[row] != query_ids[at + query]
            query, row = query[other], row[other]
            distance = np.bitwise_count(part[query] ^ codes[row]).sum(axis=1, dtype=np.int64)
            near = distance <= last[query]
            # One number for query, distance and row: rows are in the order of their ids.
            best = np.unique(np.concatenate([best, (query[near] * (bits + 2) + distance[near]) * n + row[near]]))
            of = best // n // (bits + 2)
            best = best[np.arange(len(best)) - np.searchsorted(of, np.arange(len(part)))[of] < k]
            ends = np.searchsorted(best // n // (bits + 2), np.arange(len(part)), side="right")
            full = np.diff(ends, prepend=0) == k
            last[full] = best[ends[full] - 1] // n % (bits + 2)
            active = active[(last[active] >= steps) & (steps <= bits)]
        pairs, row = np.divmod(best, n)
        query, distance = np.divmod(pairs, bits + 2)
        found.append(np.stack([query + at, by_id[row], distance]))
    return tuple(np.concatenate(found, axis=1)) if found else tuple(np.zeros((3, 0), dtype=np.int64))


def nearest_neighbours(codes: DataFrame, wanted: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes, by Hamming distance and then id, of all rows for which ``wanted`` holds.

    ``codes`` has ``vec_id`` and ``code``, all codes of one length. A row is not its own
    neighbour, nor are rows with the same id. Returns ``vec_id``, ``rank`` (from 1),
    ``neighbour_id`` and ``distance``; fewer than ``k`` rows where the table has no more.
    """
    codes = kept(codes.distinct())
    # Of equal codes, only those with the smallest ids can be among the nearest.
    same = Window.partitionBy("code").orderBy("vec_id")
    rows = kept(codes.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place"))
    asked = codes.where(wanted)
    blocks, parts = rows.count() // BLOCK_CODES + 1, asked.count() // BLOCK_QUERIES + 1
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("part", spread(parts, 1)).withColumn("block", each(blocks))
    right = rows.withColumn("block", spread(blocks, 2)).withColumn("part", each(parts))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        unpacked = lambda table: np.frombuffer(b"".join(table.column("code").to_pylist()), dtype=np.uint8).reshape(table.num_rows, -1)
        ids, asking = held.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
        if not len(ids) or not len(asking):
            return pa.table({"vec_id": asking[:0], "neighbour_id": ids[:0], "distance": pa.array([], pa.int32())})
        query, row, distance = nearest_codes(unpacked(held), ids, unpacked(asked), asking, k)
        return pa.table({"vec_id": asking[query], "neighbour_id": ids[row], "distance": distance.astype(np.int32)})

    met = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, "vec_id long, neighbour_id long, distance int")
    order = Window.partitionBy("vec_id").orderBy("distance", "neighbour_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("vec_id", "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest sign codes for every hundredth vector of ``embeddings``, among all of them."""
    codes = sign_codes(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(codes, F.col("vec_id") % 100 == 0)
