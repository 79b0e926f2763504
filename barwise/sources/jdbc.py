"""The star schema in a relational database over JDBC.

The caller supplies the JDBC URL and connection properties.  Facts are read
back split on ``index_id`` into ``num_partitions`` ranges taken from the
dimension, so the read is parallel instead of one query on one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def write_star(
    url: str,
    dim: DataFrame,
    ohlcv: DataFrame,
    ti: DataFrame,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``indexes`` first, then both fact tables; each write replaces the table.

    ``truncate`` keeps the table definitions across reloads, so a rerun
    replaces rows instead of appending a second copy.
    """
    props = dict(properties or {})
    for name, df in (("indexes", dim), ("daily_ohlcv", ohlcv), ("technical_indicators", ti)):
        (
            df.write.mode("overwrite")
            .option("truncate", True)
            .option("batchsize", batch_size)
            .jdbc(url, name, properties=props)
        )


def read_named_indicators(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """``technical_indicators`` joined to ``indexes``, read in parallel ranges of ``index_id``."""
    props = dict(properties or {})
    dim = spark.read.jdbc(url, "indexes", properties=props)
    bounds = dim.agg(F.min("index_id").alias("lo"), F.max("index_id").alias("hi")).first()
    lo = int(bounds["lo"] or 0)
    hi = int(bounds["hi"] or 0)
    facts = spark.read.jdbc(
        url,
        "technical_indicators",
        column="index_id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    names = dim.select("index_id", "index_name")
    return facts.join(names, "index_id").select(
        "index_id",
        "index_name",
        "date",
        "daily_return",
        "sma_20",
        "sma_50",
        "volatility_7d",
        "volatility_30d",
        "rsi",
        "rsi_signal",
    )
