"""Technical indicators per series, all as window expressions (no Python UDF).

Each series is one window partition ordered by date, so the whole indicator
set costs one shuffle on the series key plus local sorts.  Windows count rows
of the series, not calendar days.

RSI uses exponentially weighted means with weights ``r**age`` (``r = 1 - 1/period``)
over every earlier value, not a seeded Wilder average.  Spark has no
exponentially weighted window, and a plain running sum of ``x * r**-i``
overflows after a few thousand rows, so the sums are built in blocks of
``block`` rows: inside a block, ``x * r**-k`` (k = position in the block) is
summed with an ordinary running window; the totals of all blocks before are
carried on, scaled by ``r**block`` from each block to the next.  The common
factor ``r**k`` cancels in every ratio, so it is never applied.

While the price is flat the gain and loss sums decay together and RSI keeps
its value; RSI is therefore evaluated on rows that moved and carried forward
over flat rows, which also holds for flat runs longer than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.config import (
    NEUTRAL,
    OVERBOUGHT,
    OVERSOLD,
    RSI_OVERBOUGHT,
    RSI_OVERSOLD,
    RSI_PERIOD,
    SMA_LONG,
    SMA_SHORT,
    VOL_LONG,
    VOL_SHORT,
)
from barwise.functions.windows import running, series_window, trailing

RSI_BLOCK = 1024


def _full_window_mean(c: str, n: int, w) -> Column:
    """Mean of ``c`` over the last ``n`` rows; NULL unless all ``n`` are non-NULL."""
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def _full_window_std(c: str, n: int, w) -> Column:
    """Sample deviation of ``c`` over the last ``n`` rows; NULL unless all are non-NULL."""
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.stddev_samp(c).over(frame))


def signal_label(
    rsi: Column, overbought: float = RSI_OVERBOUGHT, oversold: float = RSI_OVERSOLD
) -> Column:
    """Overbought above one threshold, Oversold below the other, Neutral between; NULL for NULL."""
    return (
        F.when(rsi > overbought, F.lit(OVERBOUGHT))
        .when(rsi < oversold, F.lit(OVERSOLD))
        .when(rsi.isNotNull(), F.lit(NEUTRAL))
    )


def indicator_frame(
    clean: DataFrame,
    key: str = "index_name",
    period: int = RSI_PERIOD,
    block: int = RSI_BLOCK,
    row_offset: str | None = None,
    ratio_seed: str | None = None,
) -> DataFrame:
    """Clean bars plus every indicator and the RSI intermediates.

    ``row_offset`` (a column) shifts the row index, so a tail of a series can
    be processed with the same block alignment as the whole series.
    ``ratio_seed`` (a column) is the gain share carried into the first rows
    before any of them moved.
    """
    w = series_window(key)
    r = 1.0 - 1.0 / period
    r_block = r**block
    prev_close = F.lag("close").over(w)
    idx = F.row_number().over(w) - 1
    if row_offset:
        idx = idx + F.col(row_offset)

    base = clean.select(
        *clean.columns,
        (F.try_divide(F.col("close"), prev_close) - 1).alias("daily_return"),
        (F.col("close") - prev_close).alias("_change"),
        idx.alias("_i"),
        _full_window_mean("close", SMA_SHORT, w).alias("sma_20"),
        _full_window_mean("close", SMA_LONG, w).alias("sma_50"),
    )
    change = F.col("_change")
    gain = F.when(change.isNotNull(), F.greatest(change, F.lit(0.0)))
    loss = F.when(change.isNotNull(), F.greatest(-change, F.lit(0.0)))
    k = F.col("_i") - F.col("_blk") * block
    scale = F.pow(F.lit(1.0 / r), k)

    staged = base.select(
        *base.columns,
        _full_window_std("daily_return", VOL_SHORT, w).alias("volatility_7d"),
        _full_window_std("daily_return", VOL_LONG, w).alias("volatility_30d"),
        F.count("_change").over(running(w)).alias("_cnt"),
        F.floor(F.col("_i") / block).alias("_blk"),
    ).select(
        "*",
        F.coalesce(gain * scale, F.lit(0.0)).alias("_zg"),
        F.coalesce(loss * scale, F.lit(0.0)).alias("_zl"),
        F.when(change.isNotNull(), scale).otherwise(F.lit(0.0)).alias("_zn"),
    )

    in_block = (
        Window.partitionBy(key, "_blk")
        .orderBy("_i")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = staged.select(
        "*",
        F.sum("_zg").over(in_block).alias("_pg"),
        F.sum("_zl").over(in_block).alias("_pl"),
        F.sum("_zn").over(in_block).alias("_pn"),
    )
    # One entry per earlier block: the sums of its last row.
    earlier = Window.partitionBy(key).orderBy("_blk").rangeBetween(Window.unboundedPreceding, -1)
    total = F.when(k == block - 1, F.struct(F.col("_pg").alias("g"), F.col("_pl").alias("l"), F.col("_pn").alias("n")))
    carried_on = F.aggregate(
        F.collect_list(total).over(earlier),
        F.struct(*[F.lit(0.0).alias(c) for c in "gln"]),
        lambda before, one: F.struct(*[(before[c] * r_block + one[c]).alias(c) for c in "gln"]),
    )
    sums = sums.withColumn("_before", carried_on)
    num_g = F.col("_pg") + F.lit(r_block) * F.col("_before.g")
    num_l = F.col("_pl") + F.lit(r_block) * F.col("_before.l")
    den = F.col("_pn") + F.lit(r_block) * F.col("_before.n")
    enough = F.col("_cnt") >= period
    with_avgs = sums.select(
        "*",
        F.when(enough, F.try_divide(num_g, den)).alias("avg_gain"),
        F.when(enough, F.try_divide(num_l, den)).alias("avg_loss"),
        F.when(change != 0, num_g / (num_g + num_l)).alias("_ratio"),
        gain.alias("gain"),
        loss.alias("loss"),
    )
    # The order of the sums is that of the dates, so the widest rows are not sorted again.
    in_order = running(Window.partitionBy(key).orderBy("_blk", "_i"))
    carried = F.last("_ratio", ignorenulls=True).over(in_order)
    if ratio_seed:
        carried = F.coalesce(carried, F.col(ratio_seed))
    rsi = F.when(enough, F.lit(100.0) * carried)
    return with_avgs.withColumn("rsi", rsi).withColumn("rsi_signal", signal_label(F.col("rsi")))


def _series_columns(df: DataFrame, key: str, *cols: str) -> DataFrame:
    return df.select(key, "date", *cols)


def daily_return(clean: DataFrame, key: str = "index_name") -> DataFrame:
    """close / previous close - 1; NULL on the first row, a NULL close or a zero previous close."""
    w = series_window(key)
    ret = F.try_divide(F.col("close"), F.lag("close").over(w)) - 1
    return clean.select(key, "date", ret.alias("daily_return"))


def sma(clean: DataFrame, n: int, key: str = "index_name") -> DataFrame:
    """``n``-row simple moving average of the close; first value on row ``n``."""
    w = series_window(key)
    return clean.select(key, "date", _full_window_mean("close", n, w).alias(f"sma_{n}"))


def volatility(clean: DataFrame, n: int, key: str = "index_name") -> DataFrame:
    """``n``-row sample deviation of daily returns, not annualised; first value on row n+1."""
    w = series_window(key)
    rets = daily_return(clean, key)
    return rets.select(
        key, "date", _full_window_std("daily_return", n, w).alias(f"volatility_{n}d")
    )


def gain_loss(clean: DataFrame, key: str = "index_name") -> DataFrame:
    """Close-to-close change split into non-negative gain and loss; NULL stays NULL."""
    w = series_window(key)
    change = F.col("close") - F.lag("close").over(w)
    return clean.select(
        key,
        "date",
        change.alias("change"),
    ).select(
        key,
        "date",
        "change",
        F.when(F.col("change").isNotNull(), F.greatest("change", F.lit(0.0))).alias("gain"),
        F.when(F.col("change").isNotNull(), F.greatest(-F.col("change"), F.lit(0.0))).alias(
            "loss"
        ),
    )


def ewm_mean(clean: DataFrame, key: str = "index_name", period: int = RSI_PERIOD) -> DataFrame:
    """Exponentially weighted means of gains and losses (weights ``r**age``, min ``period`` values)."""
    return _series_columns(indicator_frame(clean, key, period), key, "avg_gain", "avg_loss")


def rsi(clean: DataFrame, key: str = "index_name", period: int = RSI_PERIOD) -> DataFrame:
    """Relative strength index, ``100 * avg_gain / (avg_gain + avg_loss)``."""
    return _series_columns(indicator_frame(clean, key, period), key, "rsi")


def rsi_signal(
    clean: DataFrame,
    key: str = "index_name",
    period: int = RSI_PERIOD,
    overbought: float = RSI_OVERBOUGHT,
    oversold: float = RSI_OVERSOLD,
) -> DataFrame:
    """RSI zone label of every row."""
    return rsi(clean, key, period).select(
        key, "date", signal_label(F.col("rsi"), overbought, oversold).alias("rsi_signal")
    )


def with_indicators(clean: DataFrame, key: str = "index_name") -> DataFrame:
    """Clean bars plus the seven indicator columns, before the warm-up trim."""
    frame = indicator_frame(clean, key)
    return frame.select(*clean.columns, *_INDICATORS)


_INDICATORS = (
    "daily_return",
    "sma_20",
    "sma_50",
    "volatility_7d",
    "volatility_30d",
    "rsi",
    "rsi_signal",
)


def trim_warmup(features: DataFrame) -> DataFrame:
    """Keep rows with a full 50-row lookback of closes (``sma_50`` not NULL)."""
    return features.where(F.col("sma_50").isNotNull())


def compute_features(clean: DataFrame, key: str = "index_name") -> DataFrame:
    """All seven indicators over every clean row, then the warm-up trim."""
    return with_indicators(clean, key).transform(trim_warmup)


# Reference SQL (DuckDB dialect) over the view ``clean_bars``.  RSI uses the
# unblocked running sums, exact for series of a few thousand rows.

INDICATORS_SQL = """
SELECT index_name, date, open, high, low, close, volume,
  daily_return, sma_20, sma_50,
  CASE WHEN count(daily_return) OVER w7 = 7 THEN stddev_samp(daily_return) OVER w7 END AS volatility_7d,
  CASE WHEN count(daily_return) OVER w30 = 30 THEN stddev_samp(daily_return) OVER w30 END AS volatility_30d,
  change, gain, loss, avg_gain, avg_loss, rsi,
  CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold'
       WHEN rsi IS NOT NULL THEN 'Neutral' END AS rsi_signal
FROM (
  SELECT *,
    CASE WHEN cnt >= 14 THEN sg / sn END AS avg_gain,
    CASE WHEN cnt >= 14 THEN sl / sn END AS avg_loss,
    CASE WHEN cnt >= 14 THEN 100 * sg / nullif(sg + sl, 0) END AS rsi
  FROM (
    SELECT *,
      sum(gain * pow(14.0 / 13.0, i)) OVER run AS sg,
      sum(loss * pow(14.0 / 13.0, i)) OVER run AS sl,
      sum(CASE WHEN gain IS NOT NULL THEN pow(14.0 / 13.0, i) END) OVER run AS sn,
      count(gain) OVER run AS cnt
    FROM (
      SELECT *,
        CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0.0 END AS gain,
        CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0.0 END AS loss
      FROM (
        SELECT *,
          row_number() OVER w - 1 AS i,
          close - lag(close) OVER w AS change,
          CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return,
          CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
          CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
        FROM clean_bars
        WINDOW w AS (PARTITION BY index_name ORDER BY date),
          w20 AS (PARTITION BY index_name ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
          w50 AS (PARTITION BY index_name ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
      ) a
    ) b
    WINDOW run AS (PARTITION BY index_name ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) c
) d
WINDOW w7 AS (PARTITION BY index_name ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  w30 AS (PARTITION BY index_name ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

FEATURES_SQL = """
SELECT index_name, date, open, high, low, close, volume, daily_return, sma_20, sma_50,
  volatility_7d, volatility_30d, rsi, rsi_signal
FROM indicators WHERE sma_50 IS NOT NULL
"""
