"""Removed passages against a search for every string in all texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from storeline.llm.repeated_passages import remove_repeated_passages


def removed(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), len(d) - len(left), spans, hashlib.sha256(left).hexdigest()


@pytest.mark.parametrize("length", [40, 400])
def test_equal_to_searching_every_string(spark, prose, length):
    rng = random.Random(length)
    passages = [prose(rng.randrange(length // 12, length // 3), seed) for seed in range(8)]
    texts = [None, "", "a" * (length - 1), "b" * length, "b" * (length + 3), "é" * length, prose(40, 99), prose(40, 99)]
    texts += ["xyz" * length, "0" + "ab" * length, "1" + "ab" * length]
    for k in range(60):
        parts = [prose(rng.randrange(1, 30), 1000 + 7 * k + i) for i in range(4)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            parts.insert(rng.randrange(5), passage[rng.randrange(9):len(passage) - rng.randrange(9)])
        texts.append(rng.choice(["", " "]).join(parts))
    rows = [(None if k in (3, 9) else k // 2 * 2, t, "x") for k, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, gram string"), length)
    expected = [(row[0], *r) for row, r in zip(rows, removed(texts, length))]
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r[:5]) for r in got.collect()), key=key) == sorted(expected, key=key)


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
