"""Read the input tables of a folder with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, projected and cast to its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Inputs:
    """The project's input tables, read lazily from one folder."""

    fetches: DataFrame
    tickers: DataFrame
    meta: DataFrame
    dim: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(
            fetches=read_table(spark, root, "bar_fetches"),
            tickers=read_table(spark, root, "index_tickers"),
            meta=read_table(spark, root, "index_meta"),
            dim=read_table(spark, root, "index_dim"),
        )
