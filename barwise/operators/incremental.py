"""Incremental and corrective indicator updates.

``backfill_revised`` recomputes only the series whose bars changed, from
their first changed date on.

``append_features`` extends stored features with dates after a cutoff
without recomputing history.  It reads only a bounded tail of each series'
clean history: the RSI sums of a block depend only on that block and the one
before it (see ``operators.indicators``), so starting at the block before the
first new row, with the true row index as offset, reproduces the full
computation for every new row; one extra row gives the first tail row its
change, and the last stored RSI carries across a flat run longer than the
tail.  The SMA and volatility windows (at most 50 rows) fit in the tail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators import cleaning
from barwise.functions.windows import series_window
from barwise.operators.indicators import RSI_BLOCK, compute_features, indicator_frame, trim_warmup
from barwise.schemas import FEATURE_COLUMNS


def append_features(
    stored: DataFrame,
    clean: DataFrame,
    cutoff: dt.date,
    key: str = "index_name",
    block: int = RSI_BLOCK,
) -> DataFrame:
    """Feature rows dated after ``cutoff``, equal to those of a full recompute.

    ``stored`` holds the feature rows up to the cutoff (only ``key, date,
    rsi`` are read); ``clean`` holds the clean bars of all dates.
    """
    # Counts come from windows over the bars at hand: a join would derive the clean bars again for each side.
    known = F.count(F.when(F.col("date") <= F.lit(cutoff), F.lit(1))).over(Window.partitionBy(key))
    indexed = clean.withColumn("_i", F.row_number().over(series_window(key)) - 1).withColumn("_n", known)
    start = (F.floor(F.col("_n") / block) - 1) * block
    offset = F.when(start > 0, start - 1).otherwise(F.lit(0))
    tail = indexed.withColumn("_offset", offset).where(F.col("_i") >= F.col("_offset")).drop("_i", "_n")
    seeds = stored.groupBy(key).agg((F.max_by("rsi", "date") / 100.0).alias("_seed"))
    rows = tail.join(seeds, key, "left")
    frame = indicator_frame(rows, key, block=block, row_offset="_offset", ratio_seed="_seed")
    cols = [key if c == "index_name" else c for c in FEATURE_COLUMNS]
    return trim_warmup(frame.where(F.col("date") > F.lit(cutoff))).select(*cols)


def backfill_revised(raw: DataFrame, changed: DataFrame, key: str = "index_name") -> DataFrame:
    """Feature rows of the changed series from their first changed date on.

    ``raw`` holds the raw bars after the revisions arrived.

    ``changed`` holds ``key, first_changed`` (one row per series, so it is
    broadcast behind a size check).  Only the changed series are cleaned and
    recomputed; indicators of a series depend on its own rows only, and every
    window reaches back over the earlier rows, so the result equals a full
    recompute restricted to those dates.
    """
    marks = changed.select(key, "first_changed")
    series = cleaning.clean_bars(raw.join(marks.select(key), key, "left_semi"), key)
    cols = [key if c == "index_name" else c for c in FEATURE_COLUMNS]
    features = compute_features(series, key).select(*cols)
    return features.join(marks, key).where(F.col("date") >= F.col("first_changed"))


# Reference SQL (DuckDB dialect).  ``features`` is the trimmed feature view over
# all fetches; ``bar_fetches`` and ``index_tickers`` are the input tables.

REVISED_SERIES_SQL = """
SELECT t.index_name, min(n.date) AS first_changed
FROM (
  SELECT ticker, date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM bar_fetches
  WHERE date >= DATE '2019-01-01' AND date < DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
) n
LEFT JOIN (
  SELECT ticker, date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    TRUE AS present
  FROM bar_fetches
  WHERE date >= DATE '2019-01-01' AND date < DATE '2024-12-31'
    AND fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
) o ON o.ticker = n.ticker AND o.date = n.date
JOIN index_tickers t ON t.ticker = n.ticker
WHERE o.present IS NULL
  OR n.open IS DISTINCT FROM o.open OR n.high IS DISTINCT FROM o.high
  OR n.low IS DISTINCT FROM o.low OR n.close IS DISTINCT FROM o.close
  OR n.volume IS DISTINCT FROM o.volume
GROUP BY t.index_name
"""

REVISION_BACKFILL_SQL = """
SELECT f.*, r.first_changed
FROM features f JOIN revised_series r ON f.index_name = r.index_name
WHERE f.date >= r.first_changed
"""

INCREMENTAL_FEATURES_SQL = """
SELECT * FROM features WHERE date > DATE '2023-12-31'
"""
