"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeline.llm import hard_negatives as mining

ROWS = "vec_id long, embedding array<double>, label int, rank string"


def all_scores(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    """The same result by sorting every score of every anchor; rows that repeat stand for themselves."""
    vectors, out = np.array([r[1] for r in rows]), []
    for a, (anchor, _, label, _) in enumerate(rows):
        if anchor not in anchors:
            continue
        scores = vectors @ vectors[a]
        order = sorted((k for k in range(len(rows)) if k != a), key=lambda k: (-scores[k], rows[k][0]))
        for p in [k for k in order if rows[k][2] == label][:5]:
            fits = [k for k in order if rows[k][2] != label and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out += [(anchor, rows[p][0], rank, rows[k][0], scores[p], scores[k]) for rank, k in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [1, 40])
def test_equal_to_sorting_all_scores(spark, monkeypatch, longest):
    monkeypatch.setattr(mining, "QUERY_ROWS", 30)
    monkeypatch.setattr(mining, "ITEM_ROWS", 90)
    draw = np.random.default_rng(longest)
    vectors = np.floor(draw.normal(size=(400, 6)) * 20 * draw.uniform(1, longest, (400, 1)))
    vectors[50:80] = vectors[50]
    vectors[200] = 0
    rows = [(k, v.tolist(), k % 4, "") for k, v in enumerate(vectors)]
    rows += [rows[10], rows[10], rows[33]]
    odd = [(501, None, 1, ""), (502, [None] * 6, 1, ""), (503, [1.0] * 6, None, ""), (504, [float("nan")] * 6, 0, ""), (505, [], 2, "")]
    got = mining.hard_negatives(spark.createDataFrame([*rows, *odd], ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == all_scores(rows, set(range(0, 400, 10)))


def test_empty_tables_and_rows_without_ids(spark):
    pair = [(None, [2.0, 0.0], 1, ""), (0, [3.0, 0.0], 1, ""), (None, [1.0, 0.0], 2, "")]
    assert not mining.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") == 0).collect()
    got = mining.hard_negatives(spark.createDataFrame(pair, ROWS), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, None, 1, None, 6.0, 3.0)]


def test_feasible_ranges_spare_scores_but_lose_none(monkeypatch):
    draw = np.random.default_rng(8)
    items = draw.normal(size=(4000, 5)) * np.array([9, 3, 1, 1, 1])
    scored = []
    plain = mining.Search.verified
    monkeypatch.setattr(mining.Search, "verified", lambda self, q, some, *rest: scored.append(len(some)) or plain(self, q, some, *rest))

    def rows(vectors: np.ndarray, low: float) -> pa.RecordBatch:
        n = len(vectors)
        return pa.RecordBatch.from_pydict({
            "row": np.arange(n), "id": np.arange(n), "label": np.zeros(n, int), "low": np.full(n, low),
            "high": np.full(n, np.inf), "vector": pa.array(vectors.tolist(), pa.list_(pa.float64()))})

    search = mining.Search([rows(items[:20], 100 * 150.0)], 4000, same_label=True)
    search.meet(mining.Bucket(rows(items, 0)))
    scores = items @ items[:20].T
    want = {(q, k) for k, q in zip(*np.nonzero(scores >= 150)) if k != q}
    assert set(zip(search.best[0].tolist(), search.best[1].tolist())) == want
    assert sum(scored) < 20 * 4000 / 3
