"""Cleaning of raw daily bars, per series in date order.

Order matters: empty bars are dropped first and never filled; prices are then
forward-filled, and only after that are weekend rows removed, so a Saturday
price can fill the next Monday.  Volume is zero-filled and truncated last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.config import PRICE_COLUMNS
from barwise.functions.windows import running, series_window


def broken_rules(bars: DataFrame) -> DataFrame:
    """Add ``broken``, the names of the rules that each bar breaks; empty for a bar that can be true.

    price: a price is 0 or less. high: the high is below another price. low: the
    low is above the open or the close. volume: it is negative. A missing value
    breaks no rule.
    """
    rules = {
        "price": F.least(*PRICE_COLUMNS) <= 0,
        "high": F.col("high") < F.greatest("open", "low", "close"),
        "low": F.col("low") > F.least("open", "close"),
        "volume": F.col("volume") < 0,
    }
    names = [F.when(broken, F.lit(rule)) for rule, broken in rules.items()]
    return bars.withColumn("broken", F.array_compact(F.array(*names)))


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Remove bars whose four prices are all NULL, whatever their volume."""
    return bars.dropna(how="all", subset=list(PRICE_COLUMNS))


def forward_fill_prices(bars: DataFrame, key: str = "index_name") -> DataFrame:
    """Fill each NULL price from the latest earlier non-NULL value of its column.

    No gap limit; leading NULLs stay; no row is added.
    """
    w = running(series_window(key))
    return bars.select(
        *[
            F.last(c, ignorenulls=True).over(w).alias(c) if c in PRICE_COLUMNS else F.col(c)
            for c in bars.columns
        ]
    )


def drop_weekends(bars: DataFrame) -> DataFrame:
    """Keep Monday to Friday (``weekday`` 0-4); there is no holiday calendar."""
    return bars.where(F.weekday("date") < 5)


def coerce_bar_types(bars: DataFrame) -> DataFrame:
    """Prices as doubles; volume as BIGINT, NULL -> 0, fractions truncated toward zero."""
    return bars.select(
        *[
            F.coalesce(F.col(c), F.lit(0.0)).cast("long").alias(c)
            if c == "volume"
            else (F.col(c).cast("double").alias(c) if c in PRICE_COLUMNS else F.col(c))
            for c in bars.columns
        ]
    )


def clean_bars(bars: DataFrame, key: str = "index_name") -> DataFrame:
    """Drop empty bars, forward-fill prices, drop weekends, then coerce types."""
    return (
        bars.transform(drop_empty_bars)
        .transform(forward_fill_prices, key)
        .transform(drop_weekends)
        .transform(coerce_bar_types)
    )


# Reference SQL (DuckDB dialect); each reads the view ``ingest_bars``.

QUARANTINE_BAD_BARS_SQL = """
SELECT index_name, date, rule, open, high, low, close, volume
FROM ingest_bars, (VALUES ('price'), ('high'), ('low'), ('volume')) rules(rule)
WHERE CASE rule
  WHEN 'price' THEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
  WHEN 'high' THEN high < open OR high < low OR high < close
  WHEN 'low' THEN low > open OR low > close
  ELSE volume < 0 END
"""

DROP_EMPTY_BARS_SQL = """
SELECT * FROM ingest_bars
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL)
"""

FORWARD_FILL_PRICES_SQL = """
SELECT index_name, date,
  last_value(open IGNORE NULLS) OVER w AS open,
  last_value(high IGNORE NULLS) OVER w AS high,
  last_value(low IGNORE NULLS) OVER w AS low,
  last_value(close IGNORE NULLS) OVER w AS close,
  volume
FROM ingest_bars
WINDOW w AS (PARTITION BY index_name ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DROP_WEEKENDS_SQL = """
SELECT * FROM ingest_bars WHERE isodow(date) <= 5
"""

COERCE_BAR_TYPES_SQL = """
SELECT index_name, date, open, high, low, close,
  CAST(trunc(coalesce(volume, 0)) AS BIGINT) AS volume
FROM ingest_bars
"""

CLEAN_BARS_SQL = """
SELECT index_name, date, open, high, low, close,
  CAST(trunc(coalesce(volume, 0)) AS BIGINT) AS volume
FROM (
  SELECT index_name, date,
    last_value(open IGNORE NULLS) OVER w AS open,
    last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low,
    last_value(close IGNORE NULLS) OVER w AS close,
    volume
  FROM ingest_bars
  WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL)
  WINDOW w AS (PARTITION BY index_name ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) filled
WHERE isodow(date) <= 5
"""
