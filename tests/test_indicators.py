"""Indicators against brute-force definitions on made-up series.

The long series spans more than two RSI blocks and holds NULL closes and a
flat run, so the blocked weighted sums are checked where they are hardest.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from barwise.operators import indicators


def _series(name: str, n: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    close = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
    rows = []
    day = dt.date(2010, 1, 1)
    for i in range(n):
        c = float(close[i])
        if 1200 <= i < 1500:  # a flat run
            c = float(close[1200])
        if i % 97 == 5:  # a missing close
            c = None
        rows.append((name, day + dt.timedelta(days=i), c))
    return rows


def _brute(closes: list) -> list[dict]:
    w = 13 / 14
    out = []
    gains, losses, idx = [], [], []
    for t, c in enumerate(closes):
        prev = closes[t - 1] if t > 0 else None
        change = None if (c is None or prev is None) else c - prev
        if change is not None:
            gains.append(max(change, 0.0))
            losses.append(max(-change, 0.0))
            idx.append(t)
        ret = None if (c is None or prev is None or prev == 0) else c / prev - 1
        row = {"daily_return": ret, "rsi": None}
        if len(idx) >= 14:
            ages = t - np.array(idx)
            wt = w**ages
            g = float(np.dot(wt, gains) / wt.sum())
            l_ = float(np.dot(wt, losses) / wt.sum())
            row["avg_gain"], row["avg_loss"] = g, l_
            row["rsi"] = 100 * g / (g + l_) if g + l_ > 0 else None
        for n in (20, 50):
            win = closes[max(0, t - n + 1) : t + 1]
            row[f"sma_{n}"] = sum(win) / n if len(win) == n and None not in win else None
        out.append(row)
    rets = [r["daily_return"] for r in out]
    for t, r in enumerate(out):
        for n in (7, 30):
            win = rets[max(0, t - n + 1) : t + 1]
            r[f"volatility_{n}d"] = (
                float(np.std(win, ddof=1)) if len(win) == n and None not in win else None
            )
    return out


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def test_indicators_match_definitions(spark):
    rows = _series("Long Series", 2600, 1) + _series("Short", 20, 2)
    clean = spark.createDataFrame(
        [(n, d, c, c, c, c, 1) for n, d, c in rows],
        "index_name string, date date, open double, high double, low double, close double, volume long",
    )
    got = indicators.with_indicators(clean).orderBy("index_name", "date").collect()
    frame = indicators.indicator_frame(clean).orderBy("index_name", "date").collect()
    by_name: dict[str, list] = {}
    for n, _, c in rows:
        by_name.setdefault(n, []).append(c)
    want = _brute(by_name["Long Series"]) + _brute(by_name["Short"])
    assert len(got) == len(want)
    for g, f, w in zip(got, frame, want):
        for col in ("daily_return", "sma_20", "sma_50", "volatility_7d", "volatility_30d", "rsi"):
            assert _close(g[col], w[col], 1e-7), (g["index_name"], g["date"], col, g[col], w[col])
        if "avg_gain" in w:
            assert _close(f["avg_gain"], w["avg_gain"], 1e-7)
            assert _close(f["avg_loss"], w["avg_loss"], 1e-7)
        if g["rsi"] is not None:
            assert 0.0 <= g["rsi"] <= 100.0


def test_rsi_examples(spark):
    def rsi_of(closes):
        df = spark.createDataFrame(
            [("s", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)],
            "index_name string, date date, close double",
        )
        return [r["rsi"] for r in indicators.rsi(df).orderBy("date").collect()]

    up_then_down = rsi_of(list(range(1, 15)) + [13])
    assert up_then_down[:14] == [None] * 14
    assert math.isclose(up_then_down[14], 88.9372, abs_tol=1e-4)
    falling = rsi_of(list(range(60, 0, -1)))
    assert falling[14:] == [0.0] * (60 - 14)
    flat = rsi_of([5.0] * 30)
    assert flat == [None] * 30


def test_weighted_means_over_a_long_flat_run(spark):
    rng = np.random.default_rng(5)
    moves = rng.normal(0, 1, 5000)
    moves[1000:4000] = 0.0
    closes = [float(c) for c in 1000 + np.cumsum(moves)]
    day = dt.date(2000, 1, 1)
    clean = spark.createDataFrame(
        [("s", day + dt.timedelta(days=i), c) for i, c in enumerate(closes)], "index_name string, date date, close double"
    )
    found = indicators.ewm_mean(clean).orderBy("date").collect()
    gain = loss = weight = 0.0
    for i, row in enumerate(found[1:], 1):
        change = closes[i] - closes[i - 1]
        gain, loss, weight = (x * 13 / 14 + y for x, y in ((gain, max(change, 0.0)), (loss, max(-change, 0.0)), (weight, 1.0)))
        if i >= 14:
            assert math.isclose(row["avg_gain"], gain / weight, rel_tol=1e-9)
            assert math.isclose(row["avg_loss"], loss / weight, rel_tol=1e-9)


def test_rsi_thresholds_are_exclusive_and_can_be_chosen(spark):
    values = spark.createDataFrame([(70.0,), (70.1,), (30.0,), (29.9,), (None,)], "rsi double")
    label = lambda **limits: [r[0] for r in values.select(indicators.signal_label(F.col("rsi"), **limits)).collect()]
    assert label() == ["Neutral", "Overbought", "Neutral", "Oversold", None]
    assert label(overbought=60.0, oversold=20.0) == ["Overbought", "Overbought", "Neutral", "Neutral", None]


def test_indicators_sort_each_series_twice_at_most(spark):
    bar = ("a", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1)
    clean = spark.createDataFrame([bar], "index_name string, date date, open double, high double, low double, close double, volume long")
    plan = indicators.compute_features(clean)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2
