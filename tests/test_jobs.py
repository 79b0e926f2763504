"""Jobs whose result has no single exact SQL: checked by brute force or by their own invariants."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from barwise.operators import dashboard
from barwise.plans import bars, warehouse


def test_approx_percentiles_within_rank_error(spark):
    rng = np.random.default_rng(7)
    rows = [("big", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(x)) for i, x in enumerate(rng.normal(0, 0.01, 3000))]
    rows += [("one", dt.date(2020, 1, 1), 0.25), ("none", dt.date(2020, 1, 1), None)]
    rows += [("ties", dt.date(2020, 1, 1) + dt.timedelta(days=i), 0.0 if i % 3 else 1.0) for i in range(90)]
    df = spark.createDataFrame(rows, "index_name string, date date, daily_return double")
    got = {r["index_name"]: r for r in dashboard.approx_return_percentiles(df).collect()}
    assert set(got) == {"big", "one", "ties"}
    assert [got["one"][c] for c in ("p01", "p05", "p50", "p95", "p99")] == [0.25] * 5
    for name in ("big", "ties"):
        values = np.sort([r[2] for r in rows if r[0] == name])
        n = len(values)
        assert got[name]["n"] == n
        for q, col in zip((0.01, 0.05, 0.5, 0.95, 0.99), ("p01", "p05", "p50", "p95", "p99")):
            ranks = np.flatnonzero(values == got[name][col]) + 1
            target = math.ceil(q * n)
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n


def test_stage_row_counts_agree_with_each_stage(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = {(r["index_name"], r["stage"]): r["row_count"] for r in warehouse.stage_row_counts(spark, root).collect()}
    raw = dict(bars.ingest_bars(spark, root).groupBy("index_name").count().collect())
    feats = dict(bars.compute_features(spark, root).groupBy("index_name").count().collect())
    for name, n in raw.items():
        assert counts[(name, "raw")] == n
        assert counts[(name, "features")] == feats.get(name, 0)
        assert counts[(name, "loaded")] in (0, feats.get(name, 0))
        assert counts[(name, "raw")] >= counts[(name, "clean")] >= counts[(name, "features")]


def test_merge_bar_fetches_rerun_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, bars.merge_bar_fetches(spark, root).collect()), key=repr)
    second = sorted(map(tuple, bars.merge_bar_fetches(spark, root).collect()), key=repr)
    assert first == second
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_volatility_heatmap_is_the_monthly_grid(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    grid = warehouse.volatility_heatmap(spark, root)
    summary = warehouse.monthly_summary(spark, root).collect()
    cells = {(r["index_name"], r["month"].strftime("%Y-%m")): r["avg_volatility"] for r in summary}
    months = sorted({m for _, m in cells})
    assert grid.columns == ["index_name", *months]
    rows = grid.collect()
    assert len(rows) == len({n for n, _ in cells})
    for row in rows:
        for m in months:
            assert row[m] == cells.get((row["index_name"], m))
