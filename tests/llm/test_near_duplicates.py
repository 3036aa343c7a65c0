"""Near-duplicate groups against comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from storeline.llm.near_duplicates import near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size, percent):
    """doc_id -> smallest doc_id of its group, by comparing all pairs."""
    sets = [(i, shingles(t, size)) for i, t in rows]
    root = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


@pytest.mark.parametrize(("size", "part_rows"), [(2, 512), (2, 8), (5, 16)])
def test_equal_to_comparing_all_pairs(spark, prose, size, part_rows):
    rng, rows = random.Random(5), []
    for seed in range(12):
        words = prose(60, seed).split()
        for _ in range(rng.choice([1, 2, 3, 25])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(60)] = prose(1, rng.randrange(10**6))
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "Ä b"), (906, "ä b")]
    rows.append((907, prose(30_000, 77)))
    df = spark.createDataFrame([(t, i, "x", -1) for i, t in rows],
                               "text string, doc_id long, node string, n_shingles int")
    got = near_duplicates(df, size, 80, part_rows).collect()
    expected = groups(rows, size, 80)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)
    texts = dict(rows)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id], size)) for r in got)


def test_rows_without_or_with_repeated_ids(spark, prose):
    a, b = prose(30, 1), prose(30, 2)
    df = spark.createDataFrame([(None, a), (7, a), (7, b), (7, b), (None, b + " end"), (None, None)],
                               "doc_id long, text string")
    got = near_duplicates(df, 2).collect()
    assert len(got) == 6 and sum(r.kept for r in got) == 4
    assert {r.component_id for r in got if r.n_shingles} == {7}


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(df).collect() == []
