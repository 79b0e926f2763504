"""Vendor fetches -> bars.

The vendor returns one bar per ticker and date per fetch, and the same bar
comes back many times (history downloads, revisions, intraday polls of the
benchmark).  The latest fetch of a bar wins.  Picking it is a hash
aggregation on ``(ticker, date)`` with ``max_by``: every task pre-aggregates
its own rows before the shuffle, so a ticker that is polled all day (a large
share of all rows) shrinks to one row per date on the map side instead of
landing whole in one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.config import END_DATE, START_DATE
from barwise.functions.numeric import nan_to_null

BAR_VALUES = ("open", "high", "low", "close", "volume")


def _in_range(start: dt.date, end: dt.date) -> Column:
    return (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))


def latest_fetches(fetches: DataFrame, key: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """One row per ``key``: the values and ``fetched_at`` of its latest fetch.

    NaN values become NULL; a NULL in the latest fetch stays NULL.  Rows equal
    in key and ``fetched_at`` are copies, so ties cannot disagree.  Each
    column gets its own ``max_by`` so every aggregation buffer is a primitive
    and Spark keeps the hash aggregate (a struct value would force the
    sort-based one).
    """
    return fetches.groupBy(*key).agg(
        *[F.max_by(nan_to_null(c), "fetched_at").alias(c) for c in BAR_VALUES],
        F.max("fetched_at").alias("fetched_at"),
    )


def merge_bar_fetches(fetches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Upsert ``fetches`` into a bar table keyed by ticker and date.

    A fetch replaces a stored bar only when it is newer, so applying fetches
    in any order or batching, or twice, gives the same table.
    """
    incoming = fetches.select("ticker", "date", *BAR_VALUES, "fetched_at")
    if stored is not None:
        incoming = incoming.unionByName(stored.select(incoming.columns))
    return latest_fetches(incoming).select("ticker", "date", *BAR_VALUES, "fetched_at")


def select_universe(
    fetches: DataFrame,
    tickers: DataFrame,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> DataFrame:
    """Every fetch of a configured ticker in ``[start, end)``, tagged with its series name.

    Repeated fetches are kept; a ticker configured under two names gives two rows.
    """
    universe = tickers.select("index_name", "ticker")
    return (
        fetches.where(_in_range(start, end))
        .join(universe, "ticker")
        .select(
            "index_name",
            "ticker",
            "date",
            *[nan_to_null(c).alias(c) for c in BAR_VALUES],
            "fetched_at",
        )
    )


def ingest_bars(
    fetches: DataFrame,
    tickers: DataFrame,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> DataFrame:
    """Raw daily bars per configured series: the latest fetch of each bar.

    Unconfigured tickers are dropped by a broadcast semi join before the
    aggregation, so only wanted rows are shuffled.
    """
    universe = tickers.select("index_name", "ticker")
    wanted = fetches.where(_in_range(start, end)).join(
        universe.select("ticker"), "ticker", "left_semi"
    )
    return series_bars(latest_fetches(wanted), universe, start, end)


def series_bars(
    bars: DataFrame,
    universe: DataFrame,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> DataFrame:
    """Bars of a ticker/date bar table as raw bars of the configured series in ``[start, end)``.

    ``universe`` is the ``index_name, ticker`` configuration (already marked
    for broadcast by the caller); a ticker under two names gives two series.
    """
    return (
        bars.where(_in_range(start, end))
        .join(universe, "ticker")
        .select("index_name", "date", *BAR_VALUES)
    )


def bar_revisions(
    fetches: DataFrame,
    tickers: DataFrame,
    as_of: dt.datetime,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> tuple[DataFrame, DataFrame]:
    """``(raw bars now, series changed by fetches at or after as_of)`` from one aggregation.

    Per ticker and date, one partial-aggregating pass keeps both the latest
    fetch overall and the latest fetch before ``as_of``.  The raw bars are
    the former, as ``ingest_bars`` returns them; a bar changed when it had no
    earlier fetch or any value differs (NULL against a value counts), and the
    changed series come back as ``index_name, first_changed``.  The result of
    the aggregation is kept in the checkpoint folder, where both outputs read it.
    """
    universe = tickers.select("index_name", "ticker")
    wanted = fetches.where(_in_range(start, end)).join(
        universe.select("ticker"), "ticker", "left_semi"
    )
    before = F.when(F.col("fetched_at") < F.lit(as_of), F.col("fetched_at"))
    both = wanted.groupBy("ticker", "date").agg(
        *[F.max_by(nan_to_null(c), "fetched_at").alias(f"new_{c}") for c in BAR_VALUES],
        *[F.max_by(nan_to_null(c), before).alias(f"old_{c}") for c in BAR_VALUES],
        F.max(before).alias("old_fetched_at"),
    ).checkpoint()
    raw = series_bars(
        both.select("ticker", "date", *[F.col(f"new_{c}").alias(c) for c in BAR_VALUES]),
        universe,
        start,
        end,
    )
    changed = F.col("old_fetched_at").isNull()
    for c in BAR_VALUES:
        changed = changed | ~F.equal_null(F.col(f"new_{c}"), F.col(f"old_{c}"))
    per_ticker = both.where(changed).groupBy("ticker").agg(F.min("date").alias("first_changed"))
    revised = per_ticker.join(universe, "ticker").select("index_name", "first_changed")
    return raw, revised


def revised_series(
    fetches: DataFrame,
    tickers: DataFrame,
    as_of: dt.datetime,
    start: dt.date = START_DATE,
    end: dt.date = END_DATE,
) -> DataFrame:
    """Series whose raw bars changed with the fetches arriving at or after ``as_of``.

    Returns ``index_name, first_changed`` (see ``bar_revisions``).
    """
    return bar_revisions(fetches, tickers, as_of, start, end)[1]


# Reference SQL (DuckDB dialect) over the input tables, one statement per stage.

NAN_TO_NULL_COLUMNS_SQL = ",\n".join(
    f"  CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in BAR_VALUES
)

SELECT_UNIVERSE_SQL = f"""
SELECT t.index_name, f.ticker, f.date,
{NAN_TO_NULL_COLUMNS_SQL},
  f.fetched_at
FROM bar_fetches f JOIN index_tickers t ON f.ticker = t.ticker
WHERE f.date >= DATE '2019-01-01' AND f.date < DATE '2024-12-31'
"""

MERGE_BAR_FETCHES_SQL = f"""
SELECT ticker, date,
{NAN_TO_NULL_COLUMNS_SQL},
  fetched_at
FROM bar_fetches
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
"""

INGEST_BARS_SQL = f"""
SELECT t.index_name, l.date, l.open, l.high, l.low, l.close, l.volume
FROM (
  SELECT ticker, date,
{NAN_TO_NULL_COLUMNS_SQL}
  FROM bar_fetches
  WHERE date >= DATE '2019-01-01' AND date < DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
) l JOIN index_tickers t ON l.ticker = t.ticker
"""
