"""Global ranks and dense sequence numbers without a single-task window.

A window with no PARTITION BY moves every row to one task.  Here the rows are
range-partitioned on the sort key instead; each partition ranks its own rows,
and a tiny table of per-partition row counts (one row per partition, so its
size is bounded by the partition count, not the data) turns local ranks into
global ones.  Range partitioning sends equal keys to the same partition, so
ties never straddle a partition boundary and RANK semantics hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    kind: str = "rank",
    offset: Column | int = 0,
) -> DataFrame:
    """Add ``out`` = ``offset`` + global RANK (or ROW_NUMBER) of each row by ``order``.

    ``kind`` is ``"rank"`` (ties share a rank, gaps follow) or ``"row_number"``
    (order must then be unique for a deterministic result).  The ranged frame
    is checkpointed so both of its uses see the same partition assignment,
    even if tasks are retried.
    """
    ranked_fn = {"rank": F.rank, "row_number": F.row_number}[kind]
    cols = df.columns
    ranged = (
        df.repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", ranked_fn().over(Window.partitionBy("_part").orderBy(*order)))
        .checkpoint()
    )
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_part.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    base = F.lit(offset) if isinstance(offset, int) else offset
    return ranged.join(F.broadcast(offsets), "_part").select(
        *cols, (base + F.col("_before") + F.col("_local")).alias(out)
    )
