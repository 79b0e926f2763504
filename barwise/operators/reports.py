"""Report datasets: monthly summary, heatmap, recent signals, drawdown report.

The colour rules of the report become ordinary columns (intensity,
highlight, severity) so any front end can render them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.config import (
    DRAWDOWN_REPORT_K,
    OVERBOUGHT,
    OVERSOLD,
    RECENT_SIGNALS_K,
    SEVERE_DRAWDOWN_PCT,
)
from barwise.functions.numeric import round_half_away, safe_div
from barwise.operators.analytics import worst_drawdowns


def monthly_summary(named_ti: DataFrame) -> DataFrame:
    """Mean volatility (5), mean daily return (5) and summed return (4) per index and month."""
    return named_ti.groupBy("index_name", F.trunc("date", "month").alias("month")).agg(
        round_half_away(F.avg("volatility_30d"), 5).alias("avg_volatility"),
        round_half_away(F.avg("daily_return"), 5).alias("avg_daily_return"),
        round_half_away(F.sum("daily_return"), 4).alias("total_monthly_return"),
    )


SUMMARY_FIGURES = ("avg_volatility", "avg_daily_return", "total_monthly_return")


def report_restatements(published: DataFrame, current: DataFrame) -> DataFrame:
    """Months of a published ``monthly_summary`` whose figures differ in the current one.

    Every figure is returned as published (``old_``) and as it is now (``new_``).
    NULL against a value is a difference. Months that only one of the two has
    are not restatements.
    """
    old = published.select("index_name", "month", *[F.col(c).alias(f"old_{c}") for c in SUMMARY_FIGURES])
    new = current.select("index_name", "month", *[F.col(c).alias(f"new_{c}") for c in SUMMARY_FIGURES])
    both = [(f"old_{c}", f"new_{c}") for c in SUMMARY_FIGURES]
    same = reduce(and_, (F.col(o).eqNullSafe(F.col(n)) for o, n in both))
    return old.join(new, ["index_name", "month"]).where(~same).select("index_name", "month", *chain(*both))


def heatmap_months(summary: DataFrame) -> list[str]:
    """Sorted ``yyyy-MM`` labels present in ``summary``.

    The list is bounded by the calendar months of the date range, not by the
    data size, so bringing it to the driver is safe.
    """
    labels = summary.select(F.date_format("month", "yyyy-MM").alias("m")).distinct()
    return sorted(r["m"] for r in labels.collect())


def volatility_heatmap(summary: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """One row per index, one ``yyyy-MM`` column per month holding the rounded volatility."""
    months = list(months) if months is not None else heatmap_months(summary)
    labelled = summary.select(
        "index_name", F.date_format("month", "yyyy-MM").alias("m"), "avg_volatility"
    )
    return labelled.groupBy("index_name").pivot("m", months).agg(F.first("avg_volatility"))


def recent_rsi_signals(events: DataFrame, k: int = RECENT_SIGNALS_K) -> DataFrame:
    """The ``k`` latest zone days over all indexes; ties on date by index_name."""
    return events.orderBy(F.col("date").desc(), F.col("index_name").asc()).limit(k)


def drawdown_report(named_ohlcv: DataFrame, k: int = DRAWDOWN_REPORT_K) -> DataFrame:
    """The ``k`` deepest single-day drawdowns over all indexes."""
    return worst_drawdowns(named_ohlcv, k)


def heatmap_intensity(summary: DataFrame) -> DataFrame:
    """Each cell's position between the least and greatest cell of the whole grid.

    Both bounds come from one scalar subquery (a distributed global
    aggregate), held in one column so it is evaluated once.
    """
    bounds = summary.select(
        F.struct(F.min("avg_volatility").alias("lo"), F.max("avg_volatility").alias("hi"))
    ).scalar()
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    return summary.withColumn("_bounds", bounds).select(
        "index_name",
        "month",
        "avg_volatility",
        safe_div(F.col("avg_volatility") - lo, hi - lo).alias("intensity"),
    )


def rsi_highlights(recent: DataFrame) -> DataFrame:
    """Recent signal days plus the highlight colour: red overbought, green oversold."""
    colour = (
        F.when(F.col("rsi_signal") == OVERBOUGHT, F.lit("red"))
        .when(F.col("rsi_signal") == OVERSOLD, F.lit("green"))
    )
    return recent.withColumn("highlight", colour)


def drawdown_flags(report: DataFrame) -> DataFrame:
    """Report rows plus ``is_severe``: rounded drawdown strictly below -10; false for NULL."""
    severe = F.coalesce(F.col("drawdown_pct") < F.lit(SEVERE_DRAWDOWN_PCT), F.lit(False))
    return report.withColumn("is_severe", severe)


# Reference SQL (DuckDB dialect).

MONTHLY_SUMMARY_SQL = """
SELECT index_name, CAST(date_trunc('month', date) AS DATE) AS month,
  round(CAST(avg(volatility_30d) AS DECIMAL(28,10)), 5)::DOUBLE AS avg_volatility,
  round(CAST(avg(daily_return) AS DECIMAL(28,10)), 5)::DOUBLE AS avg_daily_return,
  round(CAST(sum(daily_return) AS DECIMAL(28,10)), 4)::DOUBLE AS total_monthly_return
FROM named_ti GROUP BY 1, 2
"""

RECENT_RSI_SIGNALS_SQL = """
SELECT * FROM rsi_events ORDER BY date DESC, index_name ASC LIMIT 100
"""

DRAWDOWN_REPORT_SQL = """
SELECT * FROM drawdown_series ORDER BY drawdown_pct ASC NULLS LAST, index_name, date LIMIT 50
"""

HEATMAP_INTENSITY_SQL = """
SELECT index_name, month, avg_volatility,
  (avg_volatility - (SELECT min(avg_volatility) FROM monthly_summary))
    / nullif((SELECT max(avg_volatility) FROM monthly_summary)
             - (SELECT min(avg_volatility) FROM monthly_summary), 0) AS intensity
FROM monthly_summary
"""

RSI_HIGHLIGHTS_SQL = """
SELECT *, CASE rsi_signal WHEN 'Overbought' THEN 'red' WHEN 'Oversold' THEN 'green' END AS highlight
FROM recent_rsi_signals
"""

DRAWDOWN_FLAGS_SQL = """
SELECT *, coalesce(drawdown_pct < -10, false) AS is_severe FROM drawdown_report
"""
