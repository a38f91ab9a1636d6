"""Groups of similar documents against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cohortrd.llm import shingle_join

SCHEMA = "doc_id long, text string, node long, segment string, component long"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(texts, percent, width):
    sets = {k: shingles(t, width) for k, t in texts}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.fixture(scope="module")
def texts():
    """Copies of a few texts with ever more edits, so that many pairs lie just above or below the limit."""
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdeéio", k=3)) for _ in range(n)]
    made = []
    for length in (1, 2, 3, 9, 12, 15, 40, 120, 400):
        original = words(length)
        made.append(" ".join(original))
        for edits in range(12):
            copy = list(original)
            for _ in range(edits * length // 200 + edits % 3):
                copy[rng.randrange(len(copy))] = words(1)[0]
            made.append(" ".join(copy))
    made += ["\t".join(made[-1].split()).upper().replace("É", "é"), None, None, "", " \n ", "one", "One", "x " * 50, "x " * 90]
    return list(enumerate(made))


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5), (50, 2), (100, 3)])
def test_groups_equal_comparison_of_all_pairs(spark, texts, percent, width):
    docs = spark.createDataFrame([(k, t, k, "own", 1) for k, t in texts], SCHEMA).repartition(4)
    found = shingle_join.similar_documents(docs, percent, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, percent, width)


def test_odd_tables(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", 1, "", 1), (None, "a b c", 1, "", 1), (7, "a b c", 1, "", 1), (7, "a b c", 1, "", 1), (9, "A B C", 1, "", 1)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 1, 0), (0, 1, 0), (7, 1, 7), (7, 1, 7), (9, 1, 7)]


def test_similar_sizes_share_a_comparison():
    """Any two sizes that allow a link take part in one comparison with enough segments."""
    sizes = np.arange(1, 400)
    for percent in (50, 80, 90):
        parts = [dict(zip(sizes, zip(*found))) for found in shingle_join.segmentations(sizes, percent)]
        for a in sizes:
            for b in range(a, min(100 * a // percent, sizes[-1]) + 1):
                common = {p[a] for p in parts if p[a][1]} & {p[b] for p in parts if p[b][1]}
                assert any(count > shingle_join.most_apart(a + b, percent) for _, count in common), (percent, a, b)
