"""Linked vectors against comparison of all pairs."""

from __future__ import annotations

import numpy as np

from storeline.llm.vector_duplicates import near_duplicate_vectors


def test_equal_to_comparing_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 12))
    vectors = [(centres[k % 40] + draw.normal(scale=0.12, size=12) * (k % 4)).tolist() for k in range(400)]
    rows = [(k, v, k % 3) for k, v in enumerate(vectors)]
    rows += [(500, None, 1), (501, [0.0] * 12, 1), (502, [float("nan")] + [1.0] * 11, 1), (503, vectors[0], None), (504, [], 1),
             (505, [None] + [1.0] * 11, 1), (506, [3.0], 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98, 32).collect()
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(400) % 3
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(400, dtype=bool)
    root = np.arange(400)
    while (new := np.minimum(root, np.where(near, root, 999).min(axis=1))).tolist() != root.tolist():
        root = new
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == (
        {k: (int(near[k].sum()), int(root[k])) for k in range(400)} | {k: (0, k) for k in range(500, 507)})
