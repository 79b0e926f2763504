"""The analytical queries over the loaded star schema.

Inputs are fact rows named by the dimension (``named_ti``: index_name,
index_id, date and the indicator columns; ``named_ohlcv``: index_name,
index_id, date and the price columns).  Rounding is applied once, at the
output, with halves away from zero; comparisons and differences use the
unrounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.config import EQUAL_WITHIN, OUTCOME_ROWS, OVERBOUGHT, OVERSOLD, WORST_DRAWDOWNS_K
from barwise.functions.numeric import round_half_away, safe_div
from barwise.functions.ranking import global_rank
from barwise.functions.windows import running, series_window, trailing

ZONES = [OVERBOUGHT, OVERSOLD]


def monthly_volatility(named_ti: DataFrame) -> DataFrame:
    """Mean 30-day volatility per index and month (5 places)."""
    return named_ti.groupBy("index_name", F.trunc("date", "month").alias("month")).agg(
        round_half_away(F.avg("volatility_30d"), 5).alias("avg_volatility")
    )


def rsi_events(named_ti: DataFrame) -> DataFrame:
    """Every loaded day in the overbought or oversold zone; rsi to 2 places."""
    return named_ti.where(F.col("rsi_signal").isin(ZONES)).select(
        "index_name", "date", round_half_away("rsi", 2).alias("rsi"), "rsi_signal"
    )


def rolling_avg_close(named_ohlcv: DataFrame, rows: int = 20) -> DataFrame:
    """Mean close over the row and up to ``rows - 1`` earlier loaded rows (partial at the start)."""
    w = trailing(Window.partitionBy("index_id").orderBy("date"), rows)
    return named_ohlcv.select(
        "index_name",
        "date",
        "close",
        round_half_away(F.avg("close").over(w), 2).alias("rolling_avg_20d"),
    )


def monthly_returns(named_ti: DataFrame) -> DataFrame:
    """Unrounded mean daily return per index and month."""
    return named_ti.groupBy("index_name", F.trunc("date", "month").alias("month")).agg(
        F.avg("daily_return").alias("avg_monthly_return")
    )


def mom_return_change(named_ti: DataFrame) -> DataFrame:
    """Monthly mean return and its change from the previous month present (5 places)."""
    monthly = monthly_returns(named_ti)
    w = Window.partitionBy("index_name").orderBy("month")
    change = F.col("avg_monthly_return") - F.lag("avg_monthly_return").over(w)
    return monthly.select(
        "index_name",
        "month",
        round_half_away("avg_monthly_return", 5).alias("avg_monthly_return"),
        round_half_away(change, 5).alias("mom_change"),
    )


def volatility_rank(named_ti: DataFrame) -> DataFrame:
    """All-time mean 30-day volatility per index, ranked highest first (NULL first); ties share."""
    means = named_ti.groupBy("index_name").agg(F.avg("volatility_30d").alias("_mean"))
    ranked = global_rank(means, [F.col("_mean").desc_nulls_first()], "_rank", kind="rank")
    return ranked.select(
        "index_name",
        round_half_away("_mean", 5).alias("avg_volatility"),
        F.col("_rank").cast("int").alias("volatility_rank"),
    )


def drawdown_rows(named_ohlcv: DataFrame) -> DataFrame:
    """Unrounded running peak close and drawdown percent of every loaded row."""
    w = running(Window.partitionBy("index_id").orderBy("date"))
    peak = F.max("close").over(w)
    return named_ohlcv.select("index_name", "index_id", "date", "close", peak.alias("peak_close")).withColumn(
        "drawdown_pct", safe_div(F.col("close") - F.col("peak_close"), F.col("peak_close")) * 100
    )


def drawdown_series(named_ohlcv: DataFrame) -> DataFrame:
    """Close, running peak and drawdown percent of every loaded row (2 places)."""
    return drawdown_rows(named_ohlcv).select(
        "index_name",
        "date",
        round_half_away("close", 2).alias("close"),
        round_half_away("peak_close", 2).alias("peak_close"),
        round_half_away("drawdown_pct", 2).alias("drawdown_pct"),
    )


def worst_drawdowns(named_ohlcv: DataFrame, k: int = WORST_DRAWDOWNS_K) -> DataFrame:
    """The ``k`` single days with the lowest rounded drawdown over all indexes.

    Ties go to index_name, then date; NULL sorts last.  ``orderBy().limit()``
    plans a distributed top-k: each task keeps its own best ``k`` rows.
    """
    return drawdown_series(named_ohlcv).orderBy(
        F.col("drawdown_pct").asc_nulls_last(), "index_name", "date"
    ).limit(k)


def drawdown_periods(named_ohlcv: DataFrame) -> DataFrame:
    """Each stretch of days below an earlier peak close: peak, trough and recovery.

    A day that reaches the greatest close so far ends the period before it and
    may start the next one. recovery_date is NULL while the close has not come
    back; drawdown_pct is unrounded, and NULL for a peak of 0.
    """
    days = Window.partitionBy("index_id").orderBy("date")
    below = F.coalesce(F.col("close") < F.max("close").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    marked = named_ohlcv.select(
        "index_name", "index_id", "date", "close", below.alias("below"), F.lead("date").over(days).alias("next_date")
    ).withColumn("peaks", F.sum(F.when(F.col("below"), 0).otherwise(1)).over(running(days)))
    peak = F.max(F.when(~F.col("below"), F.col("close")))
    lowest = F.min(F.when(F.col("below"), F.struct("close", "date")))
    return (
        marked.groupBy("index_id", "index_name", "peaks")
        .agg(
            F.min("date").alias("peak_date"),
            lowest["date"].alias("trough_date"),
            F.max_by("next_date", "date").alias("recovery_date"),
            F.count_if("below").alias("days_below"),
            (safe_div(lowest["close"] - peak, peak) * 100).alias("drawdown_pct"),
        )
        .where("days_below > 0")
        .drop("index_id", "peaks")
    )


def rsi_crossover_outcomes(loaded: DataFrame, rows_ahead: int = OUTCOME_ROWS) -> DataFrame:
    """Mean return over the ``rows_ahead`` rows after an index enters an RSI zone, and its usual one.

    A row is a crossover when it is overbought or oversold and the loaded row
    before it has another signal or none; the first row of an index has nothing
    to cross from. A row too close to the end, or with a close of 0, has no
    outcome. Returns one row per index and zone with a crossover: crossovers,
    measured (those with an outcome), avg_outcome and usual_outcome, the mean
    over all rows of the index.
    """
    days = Window.partitionBy("index_id").orderBy("date")
    earlier = F.lag(F.coalesce("rsi_signal", F.lit(""))).over(days)
    rows = loaded.select(
        "index_name",
        F.when(earlier != F.col("rsi_signal"), F.col("rsi_signal")).alias("entered"),
        (safe_div(F.lead("close", rows_ahead).over(days), F.col("close")) - 1).alias("outcome"),
    )
    zones = [
        F.struct(
            F.lit(zone).alias("rsi_signal"),
            F.count_if(F.col("entered") == zone).alias("crossovers"),
            F.count(F.when(F.col("entered") == zone, F.col("outcome"))).alias("measured"),
            F.avg(F.when(F.col("entered") == zone, F.col("outcome"))).alias("avg_outcome"),
        )
        for zone in ZONES
    ]
    sums = rows.groupBy("index_name").agg(F.array(*zones).alias("zones"), F.avg("outcome").alias("usual_outcome"))
    return (
        sums.select("index_name", F.inline("zones"), "usual_outcome")
        .where("crossovers > 0")
        .select("index_name", "rsi_signal", "crossovers", "measured", "avg_outcome", "usual_outcome")
    )


def sma_trend_backtest(named_ti: DataFrame) -> DataFrame:
    """What an index returned while its short average stood above its long one, and throughout.

    A day counts as in when the loaded row before it had the short average above the
    long one, so the decision uses nothing that was unknown in the morning. The
    first row of an index is no day. A missing return, or one of -1 or less, which
    comes from a faulty close, counts as 0. Returns one row per index: days,
    days_in, entries, and for both ways the total return and the deepest drawdown in
    percent. There are no costs.
    """
    w = series_window()
    short, long = F.col("sma_20"), F.col("sma_50")
    above = F.coalesce(short - long > EQUAL_WITHIN * F.greatest(F.abs(short), F.abs(long)), F.lit(False))
    growth = 1 + F.when(F.col("daily_return") > -1, F.col("daily_return")).otherwise(0.0)
    days = named_ti.select("index_name", "date", F.lag(above).over(w).alias("held"), growth.alias("growth"))
    days = days.where("held is not null")
    values = days.select(
        "index_name",
        "date",
        "held",
        (F.col("held") & ~F.lag("held", 1, False).over(w)).alias("entry"),
        F.product(F.when(F.col("held"), F.col("growth")).otherwise(1.0)).over(running(w)).alias("trend"),
        F.product("growth").over(running(w)).alias("hold"),
    )

    def fall(value: str) -> Column:
        peak = F.greatest(F.lit(1.0), F.max(value).over(running(w)))
        return ((F.col(value) - peak) / peak * 100).alias(f"{value}_fall")

    return (
        values.select("*", fall("trend"), fall("hold"))
        .groupBy("index_name")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if("held").alias("days_in"),
            F.count_if("entry").alias("entries"),
            (F.max_by("trend", "date") - 1).alias("trend_return"),
            (F.max_by("hold", "date") - 1).alias("hold_return"),
            F.min("trend_fall").alias("trend_drawdown_pct"),
            F.min("hold_fall").alias("hold_drawdown_pct"),
        )
    )


def rsi_signal_counts(named_ti: DataFrame) -> DataFrame:
    """Overbought and oversold days per index and calendar year."""
    return (
        named_ti.where(F.col("rsi_signal").isin(ZONES))
        .groupBy("index_name", F.year("date").alias("year"), "rsi_signal")
        .agg(F.count(F.lit(1)).alias("signal_count"))
    )


# Reference SQL (DuckDB dialect) over the views ``named_ti`` and ``named_ohlcv``.

MONTHLY_VOLATILITY_SQL = """
SELECT index_name, CAST(date_trunc('month', date) AS DATE) AS month,
  round(CAST(avg(volatility_30d) AS DECIMAL(28,10)), 5)::DOUBLE AS avg_volatility
FROM named_ti GROUP BY 1, 2
"""

RSI_EVENTS_SQL = """
SELECT index_name, date, round(CAST(rsi AS DECIMAL(28,10)), 2)::DOUBLE AS rsi, rsi_signal
FROM named_ti WHERE rsi_signal IN ('Overbought', 'Oversold')
"""

ROLLING_AVG_CLOSE_SQL = """
SELECT index_name, date, close,
  round(CAST(avg(close) OVER (PARTITION BY index_id ORDER BY date
        ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DECIMAL(28,10)), 2)::DOUBLE AS rolling_avg_20d
FROM named_ohlcv
"""

MOM_RETURN_CHANGE_SQL = """
SELECT index_name, month,
  round(CAST(m AS DECIMAL(28,10)), 5)::DOUBLE AS avg_monthly_return,
  round(CAST(m - lag(m) OVER (PARTITION BY index_name ORDER BY month) AS DECIMAL(28,10)), 5)::DOUBLE
    AS mom_change
FROM (SELECT index_name, CAST(date_trunc('month', date) AS DATE) AS month, avg(daily_return) AS m
      FROM named_ti GROUP BY 1, 2) monthly
"""

VOLATILITY_RANK_SQL = """
SELECT index_name, round(CAST(avg(volatility_30d) AS DECIMAL(28,10)), 5)::DOUBLE AS avg_volatility,
  CAST(rank() OVER (ORDER BY avg(volatility_30d) DESC NULLS FIRST) AS INTEGER) AS volatility_rank
FROM named_ti GROUP BY index_name
"""

DRAWDOWN_SERIES_SQL = """
SELECT index_name, date,
  round(CAST(close AS DECIMAL(28,10)), 2)::DOUBLE AS close,
  round(CAST(peak_close AS DECIMAL(28,10)), 2)::DOUBLE AS peak_close,
  round(CAST((close - peak_close) / nullif(peak_close, 0) * 100 AS DECIMAL(28,10)), 2)::DOUBLE
    AS drawdown_pct
FROM (SELECT index_name, date, close,
        max(close) OVER (PARTITION BY index_id ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close
      FROM named_ohlcv) r
"""

WORST_DRAWDOWNS_SQL = """
SELECT * FROM drawdown_series ORDER BY drawdown_pct ASC NULLS LAST, index_name, date LIMIT 20
"""

DRAWDOWN_PERIODS_SQL = """
WITH days AS (
  SELECT *, max(close) OVER (PARTITION BY index_id ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM named_ohlcv),
peaks AS (
  SELECT *, lead(date) OVER (PARTITION BY index_id ORDER BY date) AS next_peak
  FROM days WHERE coalesce(close >= earlier, true))
SELECT p.index_name, p.date AS peak_date, first(d.date ORDER BY d.close, d.date) AS trough_date,
  p.next_peak AS recovery_date, count(*) AS days_below,
  (min(d.close) - p.close) / nullif(p.close, 0) * 100 AS drawdown_pct
FROM peaks p JOIN days d
  ON d.index_id = p.index_id AND d.date > p.date AND (p.next_peak IS NULL OR d.date < p.next_peak)
GROUP BY p.index_id, p.index_name, p.date, p.next_peak, p.close
"""

RSI_SIGNAL_COUNTS_SQL = """
SELECT index_name, CAST(year(date) AS INTEGER) AS year, rsi_signal, count(*) AS signal_count
FROM named_ti WHERE rsi_signal IN ('Overbought', 'Oversold')
GROUP BY 1, 2, 3
"""

RSI_CROSSOVER_OUTCOMES_SQL = """
WITH steps AS (
  SELECT index_name, rsi_signal, lag(rsi_signal) OVER w AS earlier, row_number() OVER w AS n,
    lead(close, 20) OVER w / nullif(close, 0) - 1 AS outcome
  FROM loaded WINDOW w AS (PARTITION BY index_id ORDER BY date)
)
SELECT s.index_name, s.rsi_signal, count(*) AS crossovers, count(s.outcome) AS measured,
  avg(s.outcome) AS avg_outcome, any_value(u.usual_outcome) AS usual_outcome
FROM steps s
JOIN (SELECT index_name, avg(outcome) AS usual_outcome FROM steps GROUP BY 1) u ON u.index_name = s.index_name
WHERE s.rsi_signal IN ('Overbought', 'Oversold') AND s.n > 1 AND s.earlier IS DISTINCT FROM s.rsi_signal
GROUP BY 1, 2
"""

SMA_TREND_BACKTEST_SQL = """
WITH steps AS (
  SELECT index_name, date, row_number() OVER w AS n,
    coalesce(lag(sma_20 - sma_50 > 1e-9 * greatest(abs(sma_20), abs(sma_50))) OVER w, false) AS held,
    CASE WHEN daily_return > -1 THEN 1 + daily_return ELSE 1 END AS growth
  FROM named_ti WINDOW w AS (PARTITION BY index_name ORDER BY date)
), grown AS (
  SELECT *, held AND NOT coalesce(lag(held) OVER w, false) AS entry,
    product(CASE WHEN held THEN growth ELSE 1 END) OVER w AS trend, product(growth) OVER w AS hold
  FROM steps WHERE n > 1 WINDOW w AS (PARTITION BY index_name ORDER BY date)
), peaks AS (
  SELECT *, greatest(1, max(trend) OVER w) AS trend_peak, greatest(1, max(hold) OVER w) AS hold_peak
  FROM grown WINDOW w AS (PARTITION BY index_name ORDER BY date)
)
SELECT index_name, count(*) AS days, count(*) FILTER (held) AS days_in, count(*) FILTER (entry) AS entries,
  arg_max(trend, date) - 1 AS trend_return, arg_max(hold, date) - 1 AS hold_return,
  min(100 * (trend / trend_peak - 1)) AS trend_drawdown_pct, min(100 * (hold / hold_peak - 1)) AS hold_drawdown_pct
FROM peaks GROUP BY 1
"""
