"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pytest

from barwise.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def plain(rows: list[tuple], every: int) -> list[tuple]:
    """All results, pair by pair."""
    kept = {}
    for i, vector, label, _ in sorted(rows, key=lambda r: (r[0], r[2] is None, r[2] or 0)):
        if None not in (vector, label) and None not in vector and np.isfinite(vector).all():
            kept.setdefault(i, (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    results = []
    for a in (i for i in kept if i % every == 0):
        scores = sorted((-score(a, i), i) for i in kept if i != a)
        same = [(-s, i) for s, i in scores if kept[i][0] == kept[a][0]][:5]
        for s, p in same:
            fits = [(-t, i) for t, i in scores if kept[i][0] != kept[a][0] and 50 * s <= -100 * t <= 95 * s][:3]
            results += [(a, p, rank, i, s, t) for rank, (t, i) in enumerate(fits, 1)]
    return sorted(results)


@pytest.mark.parametrize("anchors_at_once", [7, hn.ANCHORS_AT_ONCE])
def test_equals_search_over_all_pairs(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", anchors_at_once)
    monkeypatch.setattr(hn, "RUN_ROWS", 16)
    draw = np.random.default_rng(1)
    center = draw.normal(size=8)
    points = [*draw.normal(size=(150, 8)), *(center + 0.02 * draw.normal(size=(150, 8))), *([center] * 20)]
    rows = [(i, [float(np.float32(x)) for x in p], int(draw.integers(4)), 0) for i, p in enumerate(points)]
    # Made up for the test: rows that take no part, zeros, other lengths, a repeated id, a label of its own.
    bad = [None, [None, 1.0], [float("nan")] * 8, [float("inf")] * 8]
    rows += [(1000 + i, v, 1, 0) for i, v in enumerate(bad)] + [(1010, [1.0] * 8, None, 0)]
    rows += [(1020, [0.0] * 8, 1, 0), (1030, [], 2, 0), (1040, [1.0, 2.0], 3, 0), (1050, [1.0] * 8, 9, 0), rows[0]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.hard_negatives(vectors, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)
    assert hn.hard_negatives(vectors.limit(0), "vec_id % 10 = 0").count() == 0


def test_runs_out_of_reach_are_bounded():
    draw = np.random.default_rng(2)
    groups = [draw.normal(size=6) + 0.01 * draw.normal(size=(50, 6)) for _ in range(4)]
    directions = hn.pick_directions(np.concatenate(groups))
    rows = []
    for points in groups:
        some = object.__new__(hn.Rows)
        some.vectors, some.norms = points, np.linalg.norm(points, axis=1)
        some.angles = hn.angles_to(points, directions)
        rows.append(some)
    for a in rows:
        for b in rows:
            low, high = a.bounds(b)
            scores = a.vectors @ b.vectors.T
            assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
    assert (rows[0].bounds(rows[1])[1] < (rows[0].norms**2)).mean() > 0.5
