"""Dashboard measures and chart datasets.

``loaded`` is one row per loaded index_id and date with ``index_name,
index_id, date, close, daily_return, volatility_30d`` (indicator facts
joined to price facts).  Periods are anchored on the latest loaded date of
all series; 6M, 1Y and 5Y keep dates after the anchor minus 6, 12 or 60
months, YTD keeps dates from 1 January of the anchor's year.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.config import DAYS_PER_YEAR, HISTOGRAM_WIDTH, PERIOD_MONTHS, TRADING_DAYS_PER_YEAR
from barwise.functions.numeric import round_half_away, safe_div
from barwise.functions.windows import running
from barwise.operators.correlation import correlation_matrix
from barwise.operators.reports import monthly_summary

ANNUALISE = math.sqrt(TRADING_DAYS_PER_YEAR)
PERCENTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def _with_anchor(df: DataFrame) -> DataFrame:
    """``df`` plus ``_anchor``, the latest date of all its rows.

    The anchor is a scalar subquery (a distributed global aggregate) placed
    in its own column, so it is evaluated once rather than once per period.
    """
    return df.withColumn("_anchor", df.select(F.max("date")).scalar())


def _period_labels(include_all: bool = False) -> Column:
    """Array of period labels, NULL where the row's date falls outside the period.

    Reads ``_anchor``; callers explode the array and drop the NULL labels.
    """
    anchor = F.col("_anchor")
    labels = []
    for name, months in PERIOD_MONTHS.items():
        if months is None:
            cond = F.col("date") >= F.trunc(anchor, "year")
        else:
            cond = F.col("date") > F.add_months(anchor, -months)
        labels.append(F.when(cond, F.lit(name)))
    if include_all:
        labels.append(F.lit("ALL"))
    return F.array(*labels)


def period_slice(loaded: DataFrame) -> DataFrame:
    """One row per period and loaded row in it; a row may fall in several periods.

    Each row is expanded into its periods in a single pass (no union of
    four scans).
    """
    return _with_anchor(loaded).select(
        F.explode(_period_labels()).alias("period"),
        "index_name",
        "date",
        "close",
        "daily_return",
        "volatility_30d",
    ).where(F.col("period").isNotNull())


def _return_stats(ret: str = "daily_return") -> list[Column]:
    sd = F.stddev_samp(ret)
    sharpe = safe_div(F.avg(ret), sd)
    return [
        F.avg(ret).alias("avg_daily_return"),
        sd.alias("daily_volatility"),
        (sd * ANNUALISE).alias("annualized_volatility"),
        sharpe.alias("sharpe_daily"),
        (sharpe * ANNUALISE).alias("sharpe_annualized"),
    ]


def avg_daily_return(named_ti: DataFrame) -> DataFrame:
    """Mean daily return per index over its whole loaded history."""
    return named_ti.groupBy("index_name").agg(F.avg("daily_return").alias("avg_daily_return"))


def annualized_volatility(named_ti: DataFrame) -> DataFrame:
    """Sample deviation of daily returns per index, and that times sqrt(252)."""
    sd = F.stddev_samp("daily_return")
    return named_ti.groupBy("index_name").agg(
        sd.alias("daily_volatility"), (sd * ANNUALISE).alias("annualized_volatility")
    )


def sharpe_ratio(named_ti: DataFrame) -> DataFrame:
    """Mean over sample deviation of daily returns per index, daily and annualised."""
    sharpe = safe_div(F.avg("daily_return"), F.stddev_samp("daily_return"))
    return named_ti.groupBy("index_name").agg(
        sharpe.alias("sharpe_daily"), (sharpe * ANNUALISE).alias("sharpe_annualized")
    )


def _cagr_parts() -> list[Column]:
    has_close = F.when(F.col("close").isNotNull(), F.col("date"))
    return [
        F.min(has_close).alias("first_date"),
        F.max(has_close).alias("last_date"),
        F.min_by("close", has_close).alias("first_close"),
        F.max_by("close", has_close).alias("last_close"),
    ]


def _cagr_value() -> Column:
    days = F.datediff("last_date", "first_date")
    growth = F.pow(
        safe_div(F.col("last_close"), F.col("first_close")), safe_div(F.lit(DAYS_PER_YEAR), days)
    )
    return F.when((days > 0) & (F.col("first_close") > 0), growth - 1)


def cagr(named_ohlcv: DataFrame) -> DataFrame:
    """Compound annual growth rate of the close between the first and last non-NULL close."""
    parts = named_ohlcv.groupBy("index_name").agg(*_cagr_parts())
    return parts.select(
        "index_name", "first_date", "last_date", "first_close", "last_close", _cagr_value().alias("cagr")
    )


def _with_drawdown(named_ohlcv: DataFrame) -> DataFrame:
    w = running(Window.partitionBy("index_id").orderBy("date"))
    peak = F.max("close").over(w)
    return named_ohlcv.withColumn(
        "drawdown_pct", safe_div(F.col("close") - peak, peak) * 100
    )


def max_drawdown(named_ohlcv: DataFrame) -> DataFrame:
    """Least drawdown percent per index (peak over all earlier history) and its earliest date."""
    dd = _with_drawdown(named_ohlcv)
    worst = F.min(F.when(F.col("drawdown_pct").isNotNull(), F.struct("drawdown_pct", "date")))
    return dd.groupBy("index_name").agg(worst.alias("_w")).select(
        "index_name",
        F.col("_w.drawdown_pct").alias("max_drawdown_pct"),
        F.col("_w.date").alias("trough_date"),
    )


def kpi_summary(loaded: DataFrame) -> DataFrame:
    """All KPIs per index and period, including 'ALL'.

    Drawdown peaks come from the whole history before the period is cut, and
    every row is expanded into its periods once, then aggregated once.
    """
    rows = _with_anchor(_with_drawdown(loaded)).select(
        F.explode(_period_labels(include_all=True)).alias("period"),
        "index_name",
        "date",
        "close",
        "daily_return",
        "drawdown_pct",
    ).where(F.col("period").isNotNull())
    agg = rows.groupBy("index_name", "period").agg(
        *_return_stats(), *_cagr_parts(), F.min("drawdown_pct").alias("max_drawdown_pct")
    )
    return agg.select(
        "index_name",
        "period",
        "avg_daily_return",
        "daily_volatility",
        "annualized_volatility",
        _cagr_value().alias("cagr"),
        "sharpe_daily",
        "sharpe_annualized",
        "max_drawdown_pct",
    )


def close_performance(named_ohlcv: DataFrame) -> DataFrame:
    """Close of every index on every loaded date."""
    return named_ohlcv.select("index_name", "date", "close")


def volatility_series(named_ti: DataFrame) -> DataFrame:
    """30-day volatility of every index on every loaded date, NULL kept."""
    return named_ti.select("index_name", "date", "volatility_30d")


def monthly_return_heatmap(named_ti: DataFrame) -> DataFrame:
    """Summed daily return per index and year, one column per calendar month (4 places).

    One aggregation with twelve conditional sums instead of a pivot, so the
    column set is fixed.
    """
    month = F.month("date")
    cells = [
        round_half_away(F.sum(F.when(month == m, F.col("daily_return"))), 4).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return named_ti.groupBy("index_name", F.year("date").alias("year")).agg(*cells)


def return_histogram(periods: DataFrame, width: float = HISTOGRAM_WIDTH, period: str = "5Y") -> DataFrame:
    """Histogram of pooled non-NULL daily returns of ``period`` in bins of ``width``."""
    rets = periods.where((F.col("period") == period) & F.col("daily_return").isNotNull())
    bins = rets.groupBy(F.floor(F.col("daily_return") / F.lit(width)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return bins.select(
        F.col("bin").cast("long").alias("bin"),
        (F.col("bin") * F.lit(width)).alias("bin_start"),
        ((F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
        "n",
    )


def dashboard_selection(loaded: DataFrame, chosen: DataFrame, period: str = "1Y") -> DataFrame:
    """Every figure of the dashboard for the indexes in ``chosen`` and one period, in long form.

    Returns visual, index_name, point and value. The visuals are ``kpi`` (point
    is the measure), ``close``, ``volatility`` and ``drawdown`` (the date),
    ``monthly_return`` (the month), ``correlation`` (the other index) and
    ``distribution`` (the bin of pooled returns, always over five years, without
    an index_name). Periods end with the latest date of all indexes, chosen or
    not, and drawdowns count from the peak of the whole history.
    """
    if period not in PERIOD_MONTHS:
        raise ValueError(f"period must be one of {', '.join(PERIOD_MONTHS)}")
    names = chosen.select("index_name").distinct()
    rows = (
        _with_drawdown(_with_anchor(loaded).join(names, "index_name", "left_semi"))
        .withColumn("period", F.explode(_period_labels()))
        .where(F.col("period").isin(period, "5Y"))
        .select("period", "index_name", "date", "close", "daily_return", "volatility_30d", "drawdown_pct")
        .checkpoint()
    )
    mine = rows.where(F.col("period") == period)
    measures = ["avg_daily_return", "daily_volatility", "cagr", "sharpe_annualized", "max_drawdown_pct"]
    kpis = (
        mine.groupBy("index_name")
        .agg(*_return_stats(), *_cagr_parts(), F.min("drawdown_pct").alias("max_drawdown_pct"))
        .withColumn("cagr", _cagr_value())
        .unpivot("index_name", measures, "point", "value")
    )
    daily = mine.select(
        "index_name",
        F.date_format("date", "yyyy-MM-dd").alias("point"),
        "close",
        F.col("volatility_30d").alias("volatility"),
        F.col("drawdown_pct").alias("drawdown"),
    ).unpivot(["index_name", "point"], ["close", "volatility", "drawdown"], "visual", "value")
    months = monthly_summary(mine).select(
        "index_name", F.date_format("month", "yyyy-MM").alias("point"), F.col("total_monthly_return").alias("value")
    )
    pairs = correlation_matrix(mine).toDF("index_name", "point", "value")
    bins = return_histogram(rows).select(
        F.lit(None).cast("string").alias("index_name"), F.col("bin").cast("string").alias("point"), F.col("n").alias("value")
    )
    parts = {"kpi": kpis, "monthly_return": months, "correlation": pairs, "distribution": bins}
    for visual, part in parts.items():
        daily = daily.unionByName(part.withColumn("visual", F.lit(visual)).withColumn("value", F.col("value").cast("double")))
    return daily.select("visual", "index_name", "point", "value")


def approx_return_percentiles(named_ti: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of daily returns per index.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and
    merges partial summaries across tasks, so one index never needs its
    values in one place; the rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("daily_return", list(PERCENTILES), accuracy)
    agg = named_ti.groupBy("index_name").agg(
        F.count("daily_return").alias("n"), q.alias("_q")
    )
    names = ["p01", "p05", "p50", "p95", "p99"]
    return agg.where(F.col("n") >= 1).select(
        "index_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def _extreme(df: DataFrame, finding: str, value: Column, subject: Column, period: Column, greatest: bool) -> DataFrame:
    """One row: the greatest or least ``value``; ties to the smallest subject, then period."""
    cand = df.select(value.alias("v"), subject.alias("s"), period.alias("p")).where(
        F.col("v").isNotNull()
    )
    ordering = -F.col("v") if greatest else F.col("v")
    best = cand.agg(F.min(F.struct(ordering.alias("o"), "s", "p", "v")).alias("b"))
    return best.select(
        F.lit(finding).alias("finding"),
        F.col("b.s").alias("subject"),
        F.col("b.p").alias("period"),
        F.col("b.v").alias("value"),
    )


def _extreme_pairs(pairs: DataFrame) -> DataFrame:
    """The most and the least correlated pair from one pass; ties to the smallest subject."""
    found = pairs.where(F.col("correlation").isNotNull()).select(
        F.col("correlation").alias("v"), F.concat_ws(" / ", "index_a", "index_b").alias("s")
    )
    ends = found.agg(
        F.min(F.struct((-F.col("v")).alias("o"), "s", "v")).alias("most"), F.min(F.struct("v", "s")).alias("least")
    )
    rows = [
        F.struct(
            F.lit(f"{end}_correlated_pair").alias("finding"),
            F.col(f"{end}.s").alias("subject"),
            F.lit(None).cast("string").alias("period"),
            F.col(f"{end}.v").alias("value"),
        )
        for end in ("most", "least")
    ]
    return ends.select(F.inline(F.array(*rows)))


def key_findings(
    pairs: DataFrame, summary: DataFrame, named_ti: DataFrame, drawdowns: DataFrame
) -> DataFrame:
    """Six headline findings as ``finding, subject, period, value``.

    ``pairs`` is the rounded pair correlation, ``summary`` the monthly
    summary, ``drawdowns`` the rounded drawdown series.
    """
    yearly = named_ti.groupBy("index_name", F.year("date").alias("year")).agg(
        round_half_away(F.sum("daily_return"), 4).alias("total")
    )
    parts = [
        _extreme_pairs(pairs),
        _extreme(
            summary, "worst_month", F.col("total_monthly_return"), F.col("index_name"),
            F.date_format("month", "yyyy-MM"), False,
        ),
        _extreme(
            yearly, "worst_year", F.col("total"), F.col("index_name"),
            F.col("year").cast("string"), False,
        ),
        _extreme(
            named_ti, "volatility_peak", F.col("volatility_30d"), F.col("index_name"),
            F.date_format("date", "yyyy-MM-dd"), True,
        ),
        _extreme(
            drawdowns, "deepest_drawdown", F.col("drawdown_pct"), F.col("index_name"),
            F.date_format("date", "yyyy-MM-dd"), False,
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect).  ``loaded`` is the indicator facts joined to
# the price facts and named by the dimension.

LOADED_SQL = """
SELECT t.index_name, t.index_id, t.date, o.close, t.daily_return, t.volatility_30d, t.rsi_signal
FROM named_ti t JOIN ohlcv o ON o.index_id = t.index_id AND o.date = t.date
"""

PERIOD_SLICE_SQL = """
WITH a AS (SELECT max(date) AS anchor FROM loaded)
SELECT p.period, l.index_name, l.date, l.close, l.daily_return, l.volatility_30d
FROM loaded l, a,
  (VALUES ('6M', 6), ('YTD', 0), ('1Y', 12), ('5Y', 60)) p(period, months)
WHERE (p.months = 0 AND l.date >= date_trunc('year', a.anchor))
   OR (p.months > 0 AND l.date > a.anchor - to_months(p.months))
"""

AVG_DAILY_RETURN_SQL = """
SELECT index_name, avg(daily_return) AS avg_daily_return FROM named_ti GROUP BY index_name
"""

ANNUALIZED_VOLATILITY_SQL = """
SELECT index_name, stddev_samp(daily_return) AS daily_volatility,
  stddev_samp(daily_return) * sqrt(252) AS annualized_volatility
FROM named_ti GROUP BY index_name
"""

SHARPE_RATIO_SQL = """
SELECT index_name,
  avg(daily_return) / nullif(stddev_samp(daily_return), 0) AS sharpe_daily,
  avg(daily_return) / nullif(stddev_samp(daily_return), 0) * sqrt(252) AS sharpe_annualized
FROM named_ti GROUP BY index_name
"""

CAGR_SQL = """
SELECT index_name, first_date, last_date, first_close, last_close,
  CASE WHEN last_date - first_date > 0 AND first_close > 0
       THEN pow(last_close / first_close, 365.25 / (last_date - first_date)) - 1 END AS cagr
FROM (SELECT index_name,
        min(date) FILTER (WHERE close IS NOT NULL) AS first_date,
        max(date) FILTER (WHERE close IS NOT NULL) AS last_date,
        arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS first_close,
        arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS last_close
      FROM named_ohlcv GROUP BY index_name) s
"""

MAX_DRAWDOWN_SQL = """
SELECT index_name, min(dd) AS max_drawdown_pct,
  arg_min(date, (dd, date)) FILTER (WHERE dd IS NOT NULL) AS trough_date
FROM (SELECT index_name, date,
        (close - max(close) OVER w) / nullif(max(close) OVER w, 0) * 100 AS dd
      FROM named_ohlcv
      WINDOW w AS (PARTITION BY index_id ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) r
GROUP BY index_name
"""

KPI_SUMMARY_SQL = """
WITH a AS (SELECT max(date) AS anchor FROM loaded),
dd AS (
  SELECT l.*, (close - max(close) OVER w) / nullif(max(close) OVER w, 0) * 100 AS drawdown_pct
  FROM loaded l
  WINDOW w AS (PARTITION BY index_id ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
rows AS (
  SELECT p.period, d.* FROM dd d, a,
    (VALUES ('6M', 6), ('YTD', 0), ('1Y', 12), ('5Y', 60), ('ALL', -1)) p(period, months)
  WHERE p.months = -1
     OR (p.months = 0 AND d.date >= date_trunc('year', a.anchor))
     OR (p.months > 0 AND d.date > a.anchor - to_months(p.months))
),
s AS (
  SELECT index_name, period,
    avg(daily_return) AS avg_daily_return,
    stddev_samp(daily_return) AS daily_volatility,
    min(date) FILTER (WHERE close IS NOT NULL) AS first_date,
    max(date) FILTER (WHERE close IS NOT NULL) AS last_date,
    arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS first_close,
    arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS last_close,
    min(drawdown_pct) AS max_drawdown_pct
  FROM rows GROUP BY index_name, period
)
SELECT index_name, period, avg_daily_return, daily_volatility,
  daily_volatility * sqrt(252) AS annualized_volatility,
  CASE WHEN last_date - first_date > 0 AND first_close > 0
       THEN pow(last_close / first_close, 365.25 / (last_date - first_date)) - 1 END AS cagr,
  avg_daily_return / nullif(daily_volatility, 0) AS sharpe_daily,
  avg_daily_return / nullif(daily_volatility, 0) * sqrt(252) AS sharpe_annualized,
  max_drawdown_pct
FROM s
"""

CLOSE_PERFORMANCE_SQL = """
SELECT index_name, date, close FROM named_ohlcv
"""

VOLATILITY_SERIES_SQL = """
SELECT index_name, date, volatility_30d FROM named_ti
"""

MONTHLY_RETURN_HEATMAP_SQL = """
SELECT index_name, CAST(year(date) AS INTEGER) AS year,
""" + ",\n".join(
    f"  round(CAST(sum(daily_return) FILTER (WHERE month(date) = {m}) AS DECIMAL(28,10)), 4)::DOUBLE AS m{m:02d}"
    for m in range(1, 13)
) + """
FROM named_ti GROUP BY 1, 2
"""

RETURN_HISTOGRAM_SQL = """
SELECT CAST(floor(daily_return / 0.005) AS BIGINT) AS bin,
  CAST(floor(daily_return / 0.005) AS BIGINT) * 0.005::DOUBLE AS bin_start,
  (CAST(floor(daily_return / 0.005) AS BIGINT) + 1) * 0.005::DOUBLE AS bin_end,
  count(*) AS n
FROM period_slice WHERE period = '5Y' AND daily_return IS NOT NULL
GROUP BY 1
"""

KEY_FINDINGS_SQL = """
WITH yearly AS (
  SELECT index_name, CAST(year(date) AS VARCHAR) AS y,
    round(CAST(sum(daily_return) AS DECIMAL(28,10)), 4)::DOUBLE AS total
  FROM named_ti GROUP BY 1, 2
),
c AS (
  SELECT 1 AS o, 'most_correlated_pair' AS finding, index_a || ' / ' || index_b AS subject,
    NULL::VARCHAR AS period, correlation AS value, -correlation AS k
  FROM pair_correlation WHERE correlation IS NOT NULL
  UNION ALL
  SELECT 2, 'least_correlated_pair', index_a || ' / ' || index_b, NULL, correlation, correlation
  FROM pair_correlation WHERE correlation IS NOT NULL
  UNION ALL
  SELECT 3, 'worst_month', index_name, strftime(month, '%Y-%m'), total_monthly_return,
    total_monthly_return
  FROM monthly_summary WHERE total_monthly_return IS NOT NULL
  UNION ALL
  SELECT 4, 'worst_year', index_name, y, total, total FROM yearly WHERE total IS NOT NULL
  UNION ALL
  SELECT 5, 'volatility_peak', index_name, strftime(date, '%Y-%m-%d'), volatility_30d,
    -volatility_30d
  FROM named_ti WHERE volatility_30d IS NOT NULL
  UNION ALL
  SELECT 6, 'deepest_drawdown', index_name, strftime(date, '%Y-%m-%d'), drawdown_pct, drawdown_pct
  FROM drawdown_series WHERE drawdown_pct IS NOT NULL
),
best AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY o ORDER BY k, subject, period) = 1
)
SELECT f.finding, b.subject, b.period, b.value
FROM (VALUES (1, 'most_correlated_pair'), (2, 'least_correlated_pair'), (3, 'worst_month'),
             (4, 'worst_year'), (5, 'volatility_peak'), (6, 'deepest_drawdown')) f(o, finding)
LEFT JOIN best b ON b.o = f.o
"""

# The year up to the latest loaded date, for the indexes that the dimension places in the US.
DASHBOARD_SELECTION_SQL = """
WITH chosen AS (SELECT DISTINCT index_name FROM dim WHERE country = 'US'),
mine AS (SELECT p.* FROM period_slice p JOIN chosen c ON c.index_name = p.index_name),
rows AS (SELECT * FROM mine WHERE period = '1Y'),
peaks AS (
  SELECT l.index_name, l.date, (close - max(close) OVER w) / nullif(max(close) OVER w, 0) * 100 AS drawdown_pct
  FROM loaded l WINDOW w AS (PARTITION BY index_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kpis AS (SELECT k.* FROM kpi_summary k JOIN chosen c ON c.index_name = k.index_name WHERE k.period = '1Y')
SELECT 'kpi' AS visual, index_name, 'avg_daily_return' AS point, avg_daily_return AS value FROM kpis
UNION ALL SELECT 'kpi', index_name, 'daily_volatility', daily_volatility FROM kpis
UNION ALL SELECT 'kpi', index_name, 'cagr', cagr FROM kpis
UNION ALL SELECT 'kpi', index_name, 'sharpe_annualized', sharpe_annualized FROM kpis
UNION ALL SELECT 'kpi', index_name, 'max_drawdown_pct', max_drawdown_pct FROM kpis
UNION ALL SELECT 'close', index_name, strftime(date, '%Y-%m-%d'), close FROM rows
UNION ALL SELECT 'volatility', index_name, strftime(date, '%Y-%m-%d'), volatility_30d FROM rows
UNION ALL
SELECT 'drawdown', r.index_name, strftime(r.date, '%Y-%m-%d'), p.drawdown_pct
FROM rows r JOIN peaks p ON p.index_name = r.index_name AND p.date = r.date
UNION ALL
SELECT 'monthly_return', index_name, strftime(date, '%Y-%m'),
  round(CAST(sum(daily_return) AS DECIMAL(28,10)), 4)::DOUBLE
FROM rows GROUP BY 1, 2, 3
UNION ALL
SELECT 'correlation', a.index_name, b.index_name,
  round(CAST(CASE WHEN isnan(corr(a.daily_return, b.daily_return)) THEN NULL
                  ELSE corr(a.daily_return, b.daily_return) END AS DECIMAL(28,10)), 4)::DOUBLE
FROM rows a JOIN rows b ON b.date = a.date GROUP BY 1, 2, 3
UNION ALL
SELECT 'distribution', NULL, CAST(CAST(floor(daily_return / 0.005) AS BIGINT) AS VARCHAR), CAST(count(*) AS DOUBLE)
FROM mine WHERE period = '5Y' AND daily_return IS NOT NULL GROUP BY 1, 2, 3
"""
