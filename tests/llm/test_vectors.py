"""Vector links against all pairs, with odd vectors among them."""

import numpy as np

from shelfrank.llm import vectors


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None)]
    x = np.array([r[1] for r in rows[:205]])
    label = np.array([r[2] for r in rows[:205]])
    n = np.linalg.norm(x, axis=1)
    linked = (x @ x.T / np.outer(n, n) >= 0.98) & (label[:, None] == label) & ~np.eye(205, dtype=bool)
    reach = np.arange(205)
    for _ in range(205):
        reach = np.minimum(reach, np.where(linked, reach[None, :], 999).min(axis=1))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for size in (2000, 3):
        monkeypatch.setattr(vectors, "TASK_ROWS", size)
        monkeypatch.setattr(vectors, "TASK_COORDINATES", size)
        found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
        assert {i: found[i] for i in range(205)} == {i: (int(linked[i].sum()), int(reach[i])) for i in range(205)}
        assert all(found[i] == (0, i) for i in (300, 301, 302, 303, 304, 400))


def test_partners_equal_all_distances():
    """Halving along the coordinates loses no pair, with crowded spots and equal points among them."""
    rng = np.random.default_rng(2)
    for spread, shared in ((1.0, 500), (0.0, 100), (0.02, 3000)):
        points = np.column_stack([np.arange(3000), rng.normal(size=(3000, 4)) * spread])
        points[:50, 1:] = points[50:100, 1:]
        x, y = points[:shared], points[shared // 2 :]
        apart = np.sqrt(((x[:, None, 1:] - y[None, :, 1:]) ** 2).sum(axis=2))
        near = (apart <= 0.1) & (x[:, :1] != y[:, 0])
        one, two = vectors._partners(x, y, 0.1)
        assert (one == near.any(axis=1)).all() and (two == near.any(axis=0)).all()


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(table).collect() == []
