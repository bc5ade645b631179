"""The metric range join against all pairs, over small made-up vectors."""

import numpy as np
import pytest

from fieldtally.llm import vectors


@pytest.mark.parametrize("cell", [20_000, 30])
def test_near_vectors(spark, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    x = np.concatenate([centres[rng.integers(0, 12, 200)] + rng.normal(size=(200, 8)) * 0.25, np.repeat(centres[:1], 20, axis=0)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [None, 1.0], [float("nan")] * 8, [float("inf")] * 8, x[0].tolist(), x[0].tolist()[:7]]
    rows += [(1000 + i, v, None if i == 6 else 0) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(220)[:, None] % 2 == np.arange(220) % 2)
    group = np.arange(220)
    for _ in range(220):
        group = np.where(near, group[None, :], 220).min(axis=1)
    assert [(found[i].n_links, found[i].component_id) for i in range(220)] == list(zip((near.sum(axis=1) - 1).tolist(), group.tolist()))
    assert all((found[1000 + i].n_links, found[1000 + i].kept) == (0, True) for i in range(len(odd)))


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
