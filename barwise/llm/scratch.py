"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barwise.sources.storage import shared_root

#: Files for each core that a table of ids is written to.
FILES_PER_CORE = 4


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other call gets."""
    return f"{shared_root(spark)}/barwise/scratch/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, ids_only: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the rows read back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before. Every call has a folder of its own, so no later call can
    change what an earlier result reads. Tables that hold just a few numbers a row
    (``ids_only``) are small beside the texts, so they go to few files: making a
    file takes longer than filling it.
    """
    if ids_only:
        df = df.coalesce(FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
