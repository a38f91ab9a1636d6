"""Codes of vectors against a search of every entry, on vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cohortrd.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def codes(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    vectors = np.floor(4096 * np.array([r[1] for r in rows], dtype=np.float32).astype(float)).astype(np.int64)
    cut = vectors.reshape(len(rows), parts, -1)
    books = [cut[:entries, k].copy() for k in range(parts)]
    squares = lambda k: ((cut[:, k, None] - books[k][None]) ** 2).sum(-1)
    for _ in range(rounds):
        for k, book in enumerate(books):
            nearest = squares(k).argmin(1)
            for e in range(len(book)):
                if (nearest == e).any():
                    book[e] = cut[nearest == e, k].sum(0) // (nearest == e).sum()
    errors = sum(squares(k).min(1) for k in range(parts))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    total = {label: int(sum(e for r, e in zip(rows, errors) if r[2] == label)) for label in {r[2] for r in rows}}
    return [
        (r[0], "".join(f"{squares(k)[i].argmin():02x}" for k in range(parts)), int(errors[i]), total[r[2]], digest)
        for i, r in enumerate(rows)
    ]


@pytest.mark.parametrize(("entries", "n"), [(16, 200), (16, 5), (60, 300)])
def test_codes_equal_full_search(spark, entries, n):
    rng = np.random.default_rng(n)
    # Few different values, so that many distances tie.
    rows = [(int(k), [float(x) for x in rng.integers(-3, 4, 16) / 8], int(k % 3) or None, "x", 1) for k in rng.permutation(n)]
    rows += [rows[0], rows[0], (None, rows[1][1], 2, "x", 1)]
    odd = [(1000, None, 1, "", 1), (1001, [None] * 16, 1, "", 1), (1002, [float("nan")] * 16, 1, "", 1), (1003, [float("-inf")] + [0.0] * 15, 1, "", 1), (1004, [], 1, "", 1), (-1, [1.0, 2.0], 1, "", 1)]
    found = vector_codes.compressed_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), entries=entries).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(codes(rows, 8, entries, 6), key=key)


def test_tree_search_equals_full_search():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 100):
        entries = rng.integers(-5, 5, (size, 3)) * rng.choice([1, 10**8])
        points = rng.integers(-6, 6, (500, 3)) * rng.choice([1, 10**8])
        squares = ((points[:, None] - entries[None]) ** 2).sum(-1)
        index, best = vector_codes.nearest_entries(points, entries, vector_codes.build_tree(entries))
        assert (index == squares.argmin(1)).all() and (best == squares.min(1)).all()


def test_extreme_and_missing_vectors(spark):
    assert vector_codes.compressed_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    huge = vector_codes.compressed_vectors(spark.createDataFrame([(k, [3e38 * (-1) ** k] * 8, 1, "", 1) for k in range(4)], SCHEMA), entries=1)
    assert huge.count() == 4 and huge.where("error < 0").count() == 0


def test_decoded_vectors_are_near():
    books = [np.array([[0, 4096], [8192, 0]]), np.array([[-4096], [2048]])]
    assert vector_codes.decode(np.array([[1, 0], [0, 1]]), books).tolist() == [[2, 0, -1], [0, 1, 0.5]]
