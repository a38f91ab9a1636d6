"""Alignment of two tokenizers against a walk along both token lists, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from cohortrd.llm import token_alignment

SCHEMA = "doc_id long, text string, row int, links int, n int"
TEXTS = [
    "The internationalisation of unbelievable café menus, 12345 times!", "the the the", "The the\n\n  tabs\tand   spaces ",
    "<s> plain <|endoftext|> text </s> <unk>", "日本語 and ελληνικά 🙂 é", "a" * 3000, " " * 500, "ﬁne ½ ㍿", "x\u0000y\r\n", "▁", None, "", "the the the",
]


@pytest.fixture(scope="module")
def want():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    alphabet = token_alignment.byte_alphabet()
    rows, pairs = {}, Counter()
    for doc, text in enumerate(TEXTS):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [
            [bytes(alphabet[c] for c in first.id_to_token(k)) for k in a],
            [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b],
        ]
        if not text or any(b"".join(s) != b" " + text.encode() for s in sides):
            rows[doc] = (0, 0, [], [])
            continue
        spans = []
        for side in sides:
            ends = [sum(map(len, side[: k + 1])) for k in range(len(side))]
            spans.append([(e - len(t), e) for e, t in zip(ends, side)])
        links, j = [], 0
        for i, (start, end) in enumerate(spans[0]):
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][0] < end:
                links.append((a[i], b[k]))
                k += 1
        groups, cuts = [], sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        for low, high in zip([0, *cuts], cuts):
            inside = [",".join(str(k) for k, (s, e) in zip(ids, span) if low <= s and e <= high) for ids, span in zip((a, b), spans)]
            groups.append("|".join(inside))
        rows[doc] = (len(a), len(b), groups, links)
        pairs.update(links)
    best = {}
    for (_, second_id), n in pairs.items():
        best[second_id] = max(n, best.get(second_id, 0))
    return {
        doc: (n_a, n_b, len(groups), len(links), sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links),
              hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc, (n_a, n_b, groups, links) in rows.items()
    }


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20, 0])
def test_alignment(spark, want, frequent):
    """The result doesn't depend on how many counts are sent to the workers."""
    docs = spark.createDataFrame([(k, t, 1, 1, 1) for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.token_alignment(docs, frequent=frequent).collect()}
    assert found == want
    assert {k for k, v in want.items() if not v[0]} >= {10, 11}


def test_no_rows(spark):
    assert token_alignment.token_alignment(spark.createDataFrame([], SCHEMA)).count() == 0
    assert token_alignment.token_alignment(spark.createDataFrame([(1, None, 1, 1, 1)], SCHEMA)).first().n_links == 0
