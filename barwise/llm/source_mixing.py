"""Interleave documents of several sources so that each keeps its target share.

Each source is a stream of blocks of equal text size, and each slot of the
mixture takes one block. The target of a source grows with its exact weight
among the sources that still have blocks, and reaches the number of its blocks
when the source ends. Block k (from 0) may start in the slot in which the
target passes k, and is due when the target reaches k + 1. Among the blocks
that may start, the one with the earliest deadline takes the next slot. The
targets of all sources together fill the slots, so every block meets its
deadline, and no source is ever a whole block ahead of or behind its target,
however many blocks there are.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.llm.scratch import written

BLOCK_BYTES = 1 << 18
#: Documents of a source that are put in order together.
ROWS_TOGETHER = 4_000
#: Slots that the driver holds at a time.
SLOTS_TOGETHER = 1 << 20


def earliest_deadline_order(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """For each slot, the number of the source that takes it and that of its block.

    Works in whole numbers, so nothing is rounded, and takes about the same time for each slot.
    """
    if min(weights, default=1) <= 0:
        raise ValueError("weights must be positive")
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    share = [int(w * scale) for w in exact]
    # Sources end in the order of blocks over weight. Between two ends, targets grow evenly.
    ends = sorted((Fraction(n, w), n, w) for n, w in zip(blocks, share))
    until = [end for end, _, _ in ends]
    ended = list(accumulate((n for _, n, _ in ends), initial=0))
    active = list(accumulate((-w for _, _, w in ends), initial=sum(share)))
    stretch = [0] * len(blocks)

    def reached(source: int, k: int) -> tuple[int, int]:
        """The time at which the target of a source is k blocks, rounded down and up."""
        w, at = share[source], stretch[source]
        if k * until[at].denominator > until[at].numerator * w:
            at = stretch[source] = bisect_left(until, Fraction(k, w), at)
        whole, rest = divmod(active[at] * k, w)
        return ended[at] + whole, ended[at] + whole + (rest > 0)

    done = [0] * len(blocks)
    due = [reached(s, 1) if n else (0, 0) for s, n in enumerate(blocks)]
    ready = [(due[s][1], s) for s, n in enumerate(blocks) if n]
    heapify(ready)
    waiting: list[tuple[int, int]] = []
    for slot in range(sum(blocks)):
        while waiting and waiting[0][0] <= slot:
            s = heappop(waiting)[1]
            heappush(ready, (due[s][1], s))
        s = heappop(ready)[1]
        yield s, done[s]
        done[s] += 1
        if done[s] < blocks[s]:
            start, due[s] = due[s][0], reached(s, done[s] + 1)
            heappush(waiting, (start, s))


def _turns(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float]) -> DataFrame:
    """The slot of each block of each source."""
    names = pa.array(list(blocks), pa.string())
    order = earliest_deadline_order(list(blocks.values()), [weights[s] for s in blocks])
    parts = []
    for start in range(0, max(sum(blocks.values()), 1), SLOTS_TOGETHER):
        found = np.fromiter(islice(order, SLOTS_TOGETHER), np.dtype((np.int64, 2)))
        columns = {"source": names.take(pa.array(found[:, 0])), "block": found[:, 1], "slot": np.arange(start, start + len(found))}
        parts.append(written(spark.createDataFrame(pa.table(columns)), "turns", ids_only=True))
    return reduce(DataFrame.unionByName, parts)


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    size: str = "octet_length(text)",
) -> DataFrame:
    """Put documents in an order that holds the target weights of their sources.

    Returns row (all columns of ``docs``), source, slot and offset: sorted by
    slot and offset, the documents are the mixture, and each slot holds one
    block of one source. Every document appears once. Within a source the order
    is by a hash of doc_id. By default a source weighs the square root of its
    text size, which favours small sources; a source missing in ``weights``
    weighs as much as the least of them. Weights are positive. A null source is
    a source of its own. A document that exceeds a block takes up the turns of the
    blocks it covers. ``size`` is the SQL that gives a document's size; to order
    ids alone, measure first and leave the texts out.

    Only one row per source comes to the driver, which works out the slots and
    stores them, a bounded number at a time.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.xxhash64(F.col("doc_id").cast("long")).alias("order"),
        (F.coalesce(F.expr(size), F.lit(0)) + 1).cast("long").alias("bytes"),
    )
    totals = rows.groupBy("source").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    if weights is None:
        weights = {r["source"]: r["bytes"] ** 0.5 for r in totals}
    least = min(weights.values(), default=1.0)
    turns = _turns(
        docs.sparkSession,
        {r["source"]: -(-r["bytes"] // block_bytes) for r in sorted(totals)},
        {r["source"]: weights.get(r["source"], least) for r in totals},
    )

    parts = max((r["n"] for r in totals), default=0) // ROWS_TOGETHER + 1
    rows = rows.withColumn("part", F.expr(f"pmod(order, {parts})"))
    sizes = rows.groupBy("source", "part").agg(F.sum("bytes").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("source", "part", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    covered = F.explode(F.expr(f"sequence(before div {block_bytes}, (before + size - 1) div {block_bytes})"))
    slots = sizes.withColumn("block", covered).join(turns, ["source", "block"]).groupBy("source", "part")
    slots = slots.agg(F.min("before").alias("before"), F.sort_array(F.collect_list(F.struct("block", "slot"))).alias("turns"))
    inside = Window.partitionBy("source", "part").orderBy("order", "bytes").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("within", F.coalesce(F.sum("bytes").over(inside), F.lit(0)))
        .join(slots, ["source", "part"])
        .withColumn("at", F.col("before") + F.col("within"))
    )
    slot = f"turns[cast(at div {block_bytes} - before div {block_bytes} as int)].slot"
    return placed.select("row", "source", F.expr(slot).alias("slot"), F.expr(f"at % {block_bytes}").alias("offset"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` in the order of the mixture.

    Files written from them keep it in their numbers and rows, but are not read
    in that order; ``with_position`` tells it.
    """
    return mix(docs, weights).orderBy("slot", "offset").select("row.*")


def with_position(docs: DataFrame) -> DataFrame:
    """Add each row's position, from 0, in the order in which ``docs`` was written.

    ``docs`` is what Spark reads from a folder that it wrote. Large files are
    read first, so the order of rows read is not the order written. A column
    ``position`` that ``docs`` has itself is replaced.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "position"]).alias("row")
    rows = docs.select(kept, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    number = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    earlier = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = rows.join(F.broadcast(files), "file")
    return placed.select("row.*", (F.col("before") + F.col("row_index")).alias("position"))


def mixing_order(spark: SparkSession, root: str) -> DataFrame:
    """Where each document under ``root`` comes in the mixture of sources."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = docs.select("doc_id", "source", F.octet_length("text").alias("size"))
    order = mix(sizes, size="size").select("row.doc_id", "source", "slot", "offset")
    return order.orderBy("slot", "offset")
