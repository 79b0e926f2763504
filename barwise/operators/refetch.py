"""What to download again: ranges of dates without a usable bar.

Weekdays are numbered without weekends, so two usable days whose numbers are not
neighbours have exactly one gap between them. Only the stored bars are read and
sorted; no calendar is joined to the series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.config import END_DATE, PRICE_COLUMNS, START_DATE

#: A Monday, the weekday with the number 0.
MONDAY = dt.date(1970, 1, 5)


def weekday_number(date: Column) -> Column:
    """Number of a weekday; of a Saturday or Sunday, that of the Monday after."""
    days = F.datediff(date, F.lit(MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def weekday_date(number: Column) -> Column:
    """The date of a weekday number."""
    days = F.floor(number / 5) * 7 + F.pmod(number, F.lit(5))
    return F.date_add(F.lit(MONDAY), days.cast("int"))


def refetch_plan(
    bars: DataFrame, tickers: DataFrame, start: dt.date = START_DATE, end: dt.date = END_DATE
) -> DataFrame:
    """Ranges to fetch so that every configured series has a bar on each weekday in ``[start, end)``.

    ``bars`` are raw bars per series. A bar without any price counts as missing.
    Returns one row per series and range: index_name, ticker, fetch_start,
    fetch_end (exclusive) and missing_days. Dates with only a weekend between
    them are one range; a series without bars is one range as a whole.
    """
    usable = bars.where(
        (F.weekday("date") < 5) & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
    ).dropna(how="all", subset=list(PRICE_COLUMNS))
    edges = F.array(weekday_number(F.lit(start)) - 1, weekday_number(F.lit(end)))
    present = usable.select("index_name", weekday_number(F.col("date")).alias("day")).unionByName(
        tickers.select("index_name", F.explode(edges).alias("day"))
    )
    following = F.lead("day").over(Window.partitionBy("index_name").orderBy("day"))
    gaps = present.withColumn("next", following).where(F.col("next") - F.col("day") > 1)
    return gaps.join(tickers.select("index_name", "ticker"), "index_name").select(
        "index_name",
        "ticker",
        weekday_date(F.col("day") + 1).alias("fetch_start"),
        F.date_add(weekday_date(F.col("next") - 1), 1).alias("fetch_end"),
        (F.col("next") - F.col("day") - 1).cast("long").alias("missing_days"),
    )


# Reference SQL (DuckDB dialect) over ``ingest_bars`` and ``index_tickers``, with a generated calendar.

REFETCH_PLAN_SQL = """
WITH calendar AS (
  SELECT CAST(d AS DATE) AS date, row_number() OVER (ORDER BY d) AS day
  FROM range(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) < 6
),
missing AS (
  SELECT t.index_name, t.ticker, c.date,
    c.day - row_number() OVER (PARTITION BY t.index_name ORDER BY c.day) AS island
  FROM index_tickers t CROSS JOIN calendar c
  LEFT JOIN ingest_bars b ON b.index_name = t.index_name AND b.date = c.date
    AND coalesce(b.open, b.high, b.low, b.close) IS NOT NULL
  WHERE b.date IS NULL
)
SELECT index_name, ticker, min(date) AS fetch_start, CAST(max(date) + 1 AS DATE) AS fetch_end,
  count(*) AS missing_days
FROM missing GROUP BY index_name, ticker, island
"""
