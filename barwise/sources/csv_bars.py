"""Raw bars as CSV: one folder per series, with a header.

Doubles are written with their shortest round-trip text, NULL as an empty
field, dates as ``yyyy-MM-dd``; the series name is the partition folder, which
Spark escapes, so names with commas, quotes, slashes or trailing spaces come
back intact.  Reading uses a fixed schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.schemas import RAW_BARS


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Write raw bars under ``path/index_name=<name>/``, replacing earlier output.

    Each series is gathered into one task first, so its folder holds one file.
    """
    (
        bars.select(*RAW_BARS.fieldNames())
        .repartition("index_name")
        .sortWithinPartitions("index_name", "date")
        .write.mode("overwrite")
        .partitionBy("index_name")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-series CSV folders back with the raw bar schema."""
    return (
        spark.read.schema(RAW_BARS)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
        .select(*RAW_BARS.fieldNames())
    )
