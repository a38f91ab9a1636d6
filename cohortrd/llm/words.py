"""Word hashing over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled as the UTF-8 bytes Arrow holds, many
documents at a time, so no Python string is made for a word. Words are compared
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are worked on in runs of about so many bytes, which bounds a worker's memory.
PIECE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd base and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of the result is usable as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a run of documents: bytes ``start`` to ``end``, ``hashes``; those of
    document ``d`` are ``first[d]`` to ``first[d + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    solid = ~_SPACE[data]
    opens = np.empty(n, dtype=bool)
    opens[0] = True
    np.logical_not(solid[:-1], out=opens[1:])
    inner = offsets[:-1]
    opens[inner[inner < n]] = True
    opens &= solid
    start = np.flatnonzero(opens)
    closes = np.empty(n, dtype=bool)
    closes[-1] = True
    closes[:-1] = opens[1:] | ~solid[1:]
    closes &= solid
    end = np.flatnonzero(closes) + 1
    values = _BYTE_VALUES[_LOWER[data] if lower else data]
    values *= _power_table(_BASE, n)
    values *= solid
    hashes = np.add.reduceat(values, start) if len(start) else np.zeros(0, dtype=np.uint64)
    hashes = mix(hashes * _power_table(_INVERSE, n)[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole documents of about ``limit`` bytes at most; a longer document is a run of its own."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def column_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    """For each run of documents: its first and last index, bytes, offsets and words."""
    data, offsets = text_bytes(column)
    for at, to in pieces(offsets):
        part, own = data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        yield at, to, part, own, split_words(part, own, lower)


PARITY_BITS = 512
PARITY = [f"parity_{k}" for k in range(PARITY_BITS // 64)]


def parity_sketches(members: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of 64-bit values for each of ``n`` sets, in which every member has flipped one bit.

    What two sets share cancels out, so the bits in which they differ are never more
    than the members that only one of them has.
    """
    bits = np.zeros(n * PARITY_BITS, dtype=np.uint8)
    place = mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(PARITY_BITS)
    np.bitwise_xor.at(bits, owner * PARITY_BITS + place.astype(np.int64), 1)
    return np.packbits(bits).view(np.int64).reshape(n, -1)


def parity_near(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` may share ``percent`` of their members, by set sizes and parity sketches. Loses no pair."""
    size = lambda side: F.col(f"{side}.n_shingles")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in PARITY), F.lit(0))
    return (
        (100 * size("a") >= percent * size("b"))
        & (100 * size("b") >= percent * size("a"))
        & ((100 + percent) * apart <= (100 - percent) * (size("a") + size("b")))
    )


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= np.uint64(_BASE)
        total += hashes[k : k + n]
    return mix(total)
