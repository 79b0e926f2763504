"""Jobs over the loaded star schema: the load itself, analytics, reports, dashboard.

Each job takes ``(spark, root)`` and builds the star schema from the input
tables of ``root`` (see ``plans.star``).  The load jobs write the dimension
first and then both fact tables under the shared checkpoint folder,
replacing earlier output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import END_DATE, REPORT_PUBLISHED, START_DATE
from barwise.functions.names import file_key
from barwise.operators import analytics, cleaning, correlation, dashboard, indicators, reports, warehouse
from barwise.plans.star import INPUT_TABLES, Star, features_from_fetches, star_key, stored_star
from barwise.sources import vendor
from barwise.sources.storage import StageRun, files_key, job_path, materialize, run_path
from barwise.sources.tables import Inputs


def _star(spark: SparkSession, root: str) -> Star:
    """The star schema of ``root``'s inputs, built once per distinct input content."""
    inputs = Inputs.read(spark, root)
    return stored_star(spark, inputs, job_path(spark, "star", star_key(spark, root)))


def known_series(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return star.identity.select("file_key", "index_name", "country", "category").dropDuplicates(
        ["file_key"]
    )


def skipped_series(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs.read(spark, root)
    star = _star(spark, root)
    return warehouse.skipped_series(star.features, inputs.meta)


def upsert_index_dim(spark: SparkSession, root: str) -> DataFrame:
    """The new dimension, written before any fact table that refers to it."""
    return materialize(_star(spark, root).dim, run_path(spark, "indexes"))


FACTS = ("daily_ohlcv", "technical_indicators")


def load_daily_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    return write_warehouse(spark, _star(spark, root), ["daily_ohlcv"])["daily_ohlcv"]


def load_technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    return write_warehouse(spark, _star(spark, root), ["technical_indicators"])["technical_indicators"]


def write_warehouse(spark: SparkSession, star: Star, facts: Sequence[str] = FACTS) -> dict[str, DataFrame]:
    """Write ``indexes``, then the fact tables that refer to it; return the rows read back by table."""
    base = run_path(spark, "warehouse")
    rows = dict(zip(FACTS, (star.ohlcv, star.ti)))
    tables = {"indexes": star.dim} | {name: rows[name] for name in facts}
    return {name: materialize(df, f"{base}/{name}") for name, df in tables.items()}


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the star schema and summarise each loaded id."""
    tables = write_warehouse(spark, _star(spark, root))
    return warehouse.load_summary(
        tables["indexes"], tables["daily_ohlcv"], tables["technical_indicators"]
    )


def monthly_volatility(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_volatility(_star(spark, root).named_ti())


def pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    return correlation.pair_correlation(_star(spark, root).named_ti())


def rsi_events(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rsi_events(_star(spark, root).named_ti())


def rolling_avg_close(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_avg_close(_star(spark, root).named_ohlcv())


def mom_return_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.mom_return_change(_star(spark, root).named_ti())


def volatility_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.volatility_rank(_star(spark, root).named_ti())


def worst_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.worst_drawdowns(_star(spark, root).named_ohlcv())


def rsi_signal_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rsi_signal_counts(_star(spark, root).named_ti())


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_summary(_star(spark, root).named_ti())


def volatility_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return reports.volatility_heatmap(reports.monthly_summary(_star(spark, root).named_ti()))


def recent_rsi_signals(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_rsi_signals(analytics.rsi_events(_star(spark, root).named_ti()))


def drawdown_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.drawdown_report(_star(spark, root).named_ohlcv())


def heatmap_intensity(spark: SparkSession, root: str) -> DataFrame:
    return reports.heatmap_intensity(reports.monthly_summary(_star(spark, root).named_ti()))


def rsi_highlights(spark: SparkSession, root: str) -> DataFrame:
    events = analytics.rsi_events(_star(spark, root).named_ti())
    return reports.rsi_highlights(reports.recent_rsi_signals(events))


def drawdown_flags(spark: SparkSession, root: str) -> DataFrame:
    return reports.drawdown_flags(reports.drawdown_report(_star(spark, root).named_ohlcv()))


def period_slice(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.period_slice(_star(spark, root).loaded())


def avg_daily_return(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.avg_daily_return(_star(spark, root).named_ti())


def annualized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.annualized_volatility(_star(spark, root).named_ti())


def cagr(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.cagr(_star(spark, root).named_ohlcv())


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.sharpe_ratio(_star(spark, root).named_ti())


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.max_drawdown(_star(spark, root).named_ohlcv())


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpi_summary(_star(spark, root).loaded())


def close_performance(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.close_performance(_star(spark, root).named_ohlcv())


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return correlation.correlation_matrix(_star(spark, root).named_ti())


def volatility_series(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.volatility_series(_star(spark, root).named_ti())


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    return analytics.drawdown_series(_star(spark, root).named_ohlcv())


def drawdown_periods(spark: SparkSession, root: str) -> DataFrame:
    return analytics.drawdown_periods(_star(spark, root).named_ohlcv())


def monthly_return_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.monthly_return_heatmap(_star(spark, root).named_ti())


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.return_histogram(dashboard.period_slice(_star(spark, root).loaded()))


def approx_return_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.approx_return_percentiles(_star(spark, root).named_ti())


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    named_ti = star.named_ti()
    pairs = correlation.pair_correlation(named_ti)
    summary = reports.monthly_summary(named_ti)
    drawdowns = analytics.drawdown_series(star.named_ohlcv())
    return dashboard.key_findings(pairs, summary, named_ti, drawdowns)


def dashboard_selection(
    spark: SparkSession, root: str, names: Sequence[str] | None = None, period: str = "1Y", country: str = "US"
) -> DataFrame:
    """The whole dashboard for the given index names; by default, for all indexes of ``country``."""
    star = _star(spark, root)
    if names is None:
        chosen = star.dim.where(F.col("country") == country)
    else:
        chosen = spark.createDataFrame([(n,) for n in names], "index_name string")
    return dashboard.dashboard_selection(star.loaded(), chosen, period)


def rsi_crossover_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rsi_crossover_outcomes(_star(spark, root).loaded())


def sma_trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sma_trend_backtest(_star(spark, root).named_ti())


def report_restatements(spark: SparkSession, root: str, published: dt.datetime = REPORT_PUBLISHED) -> DataFrame:
    """Monthly figures that fetches since ``published`` have changed.

    The report is rebuilt from the fetches that had arrived by then and compared
    with the one from all fetches; configuration and dimension are today's. Of the
    earlier load only the report is stored, since nothing else reads it.
    """
    inputs = Inputs.read(spark, root)
    known = replace(inputs, fetches=inputs.fetches.where(F.col("fetched_at") < F.lit(published)))
    today = _star(spark, root)

    def summary_then() -> DataFrame:
        ids = warehouse.series_ids(today.identity, today.dim)
        _, ti = warehouse.load_facts(features_from_fetches(known), ids)
        return reports.monthly_summary(warehouse.name_facts(ti, today.dim))

    key = files_key(spark, root, INPUT_TABLES, START_DATE, END_DATE, published)
    stages = StageRun(spark, job_path(spark, "published", key))
    then = stages.run("monthly_summary", summary_then, stages.finished())
    return reports.report_restatements(then, reports.monthly_summary(today.named_ti()))


def report_datasets(star: Star) -> dict[str, DataFrame]:
    """The five report datasets, by their published names."""
    named_ti = star.named_ti()
    named_ohlcv = star.named_ohlcv()
    summary = reports.monthly_summary(named_ti)
    return {
        "monthly_summary": summary,
        "volatility_heatmap": reports.volatility_heatmap(summary),
        "rsi_signals": reports.recent_rsi_signals(analytics.rsi_events(named_ti)),
        "pair_correlation": correlation.pair_correlation(named_ti),
        "drawdown_analysis": reports.drawdown_report(named_ohlcv),
    }


def publish(spark: SparkSession, datasets: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each dataset to ``base/<name>`` (replacing it) and return ``dataset, row_count``."""
    counts = []
    for name, df in datasets.items():
        written = materialize(df, f"{base}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "dataset string, row_count long")


def report_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five report datasets and return their row counts."""
    return publish(spark, report_datasets(_star(spark, root)), run_path(spark, "report"))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per series after each stage: raw, clean, features, loaded."""
    inputs = Inputs.read(spark, root)
    return stage_counts(vendor.ingest_bars(inputs.fetches, inputs.tickers).checkpoint(), inputs.meta)


def stage_counts(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """Four rows per raw series: its row count at each stage, 0 where it has none.

    Rows that the warm-up trim drops are counted before it, so the indicators
    are derived once for all stages.
    """
    judged = indicators.with_indicators(cleaning.clean_bars(raw))
    days = judged.groupBy("index_name").agg(F.count(F.lit(1)).alias("clean"), F.count("sma_50").alias("features"))
    known = meta.select("file_key", F.lit(True).alias("known"))
    wide = (
        raw.groupBy("index_name")
        .agg(F.count(F.lit(1)).alias("raw"))
        .join(days, "index_name", "left")
        .withColumn("file_key", file_key("index_name"))
        .join(known, "file_key", "left")
        .withColumn("loaded", F.when(F.col("known"), F.col("features")))
        .fillna(0, ["clean", "features", "loaded"])
    )
    return wide.unpivot("index_name", ["raw", "clean", "features", "loaded"], "stage", "row_count")


# Reference SQL (DuckDB dialect) over the views of the stages and ``index_meta``.

STAGE_ROW_COUNTS_SQL = """
WITH series AS (
  SELECT r.index_name, r.n AS raw, coalesce(c.n, 0) AS clean, coalesce(f.n, 0) AS features,
    replace(replace(r.index_name, ' ', '_'), '/', '_') IN (SELECT file_key FROM index_meta) AS known
  FROM (SELECT index_name, count(*) AS n FROM ingest_bars GROUP BY 1) r
  LEFT JOIN (SELECT index_name, count(*) AS n FROM clean_bars GROUP BY 1) c ON c.index_name = r.index_name
  LEFT JOIN (SELECT index_name, count(*) AS n FROM features GROUP BY 1) f ON f.index_name = r.index_name
)
SELECT index_name, 'raw' AS stage, raw AS row_count FROM series
UNION ALL SELECT index_name, 'clean', clean FROM series
UNION ALL SELECT index_name, 'features', features FROM series
UNION ALL SELECT index_name, 'loaded', CASE WHEN known THEN features ELSE 0 END FROM series
"""
