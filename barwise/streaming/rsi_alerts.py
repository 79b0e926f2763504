"""Overbought / oversold alerts kept current while vendor fetches stream in.

A late or revised bar can change every indicator of its series from its date
on (the RSI weighting reaches back over the whole series), so each
micro-batch:

1. applies its fetches to the job's bar table (``sources.bar_table``);
2. takes the configured series whose tickers the batch touched;
3. recomputes those series whole from the bar table: clean bars, the
   indicators and the warm-up trim, known series only, named by display name;
4. puts their alerts in the place of the stored ones, so a revision that
   removes an alert retracts it and one that creates an alert adds it.

Doing this again with the same batch changes nothing, so a restart from the
checkpoint neither loses nor repeats one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barwise.config import END_DATE, START_DATE
from barwise.functions.numeric import round_half_away
from barwise.operators import analytics, cleaning, indicators, warehouse
from barwise.sources import vendor
from barwise.sources.bar_table import BarTable
from barwise.sources.storage import PartedTable, materialize
from barwise.streaming.bar_table import fetch_stream

ALERTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("rsi", T.DoubleType()),
        T.StructField("rsi_signal", T.StringType()),
    ]
)


class AlertTable:
    """Alerts under ``root`` and the bar table they are derived from.

    Alerts are stored in ``buckets`` parts by series. That number must stay the
    same for as long as the table exists.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.root, self.buckets = root.rstrip("/"), buckets
        self.bars = BarTable(spark, f"{self.root}/bars")
        self.alerts = PartedTable(spark, f"{self.root}/alerts", ALERTS, "bucket int")

    def apply(
        self,
        fetches: DataFrame,
        tickers: DataFrame,
        meta: DataFrame,
        start: dt.date = START_DATE,
        end: dt.date = END_DATE,
    ) -> None:
        """Apply ``fetches`` and bring the alerts of the series they touch up to date."""
        self.bars.upsert(fetches)
        self.alerts.recover()
        bucket = F.pmod(F.xxhash64("series"), F.lit(self.buckets)).cast("int").alias("bucket")
        universe = tickers.select("index_name", "ticker").join(fetches.select("ticker").distinct(), "ticker", "left_semi")
        touched = universe.select("ticker", F.col("index_name").alias("series")).select("*", bucket)
        touched = materialize(touched, f"{self.root}/touched")
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        current = self.bars.read().join(touched.select("ticker").distinct(), "ticker", "left_semi")
        raw = vendor.series_bars(current, touched.select(F.col("series").alias("index_name"), "ticker"), start, end)
        features = indicators.compute_features(cleaning.clean_bars(raw)).withColumnRenamed("index_name", "series")
        names = warehouse.series_identity(touched, meta, key="series").select("series", "index_name")
        rsi = round_half_away("rsi", 2).alias("rsi")
        alerts = (
            features.where(F.col("rsi_signal").isin(analytics.ZONES))
            .join(names, "series")
            .select("series", "date", "index_name", rsi, "rsi_signal", bucket)
        )
        stored = self.alerts.read().where(F.col("bucket").isin(buckets))
        others = stored.join(touched.select("series"), "series", "left_anti")
        self.alerts.rewrite(alerts.unionByName(others), buckets)

    def read(self) -> DataFrame:
        """The alerts as they stand."""
        return self.alerts.read().select("index_name", "date", "rsi", "rsi_signal")


def start_rsi_alerts(
    spark: SparkSession,
    source: str,
    table: AlertTable,
    tickers: DataFrame,
    meta: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert stream over the fetches landing in ``source``."""
    tickers = tickers.select("index_name", "ticker").cache()
    meta = meta.select("file_key", "country", "category").cache()

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, tickers, meta)

    writer = (
        fetch_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
