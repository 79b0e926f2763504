"""Exact duplicates by most-significant-first radix partitioning of whole texts.

Documents are split into groups by their first bytes, each group by the bytes
that follow, and so on, until a document is alone in its group or its text has
ended. What ends together is equal byte for byte, so no digest decides anything.
Pieces grow fourfold from step to step, so even very long texts take few steps.

Texts are compared after lower-casing the letters A to Z only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.scratch import written
from barwise.llm.textbatch import text_slices

FIRST_PIECE = 64
GROWTH = 4
FOUND = ["doc_id", "keep_id", "group_size", "text_sha256"]


def _pieces(docs: DataFrame, with_rest: bool) -> DataFrame:
    """doc_id, the first piece of each text, whether more follows and the digest; the rest if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                data = [t.encode().lower() for t in texts]  # changes ASCII letters only
                out = {
                    "doc_id": part.column("doc_id"),
                    "piece": pa.array([d[:FIRST_PIECE] for d in data], pa.binary()),
                    "more": [len(d) > FIRST_PIECE for d in data],
                    "text_sha256": [hashlib.sha256(d).hexdigest() for d in data],
                }
                rest = {"rest": pa.array([d[FIRST_PIECE:] for d in data], pa.binary())}
                yield pa.RecordBatch.from_pydict(out | (rest if with_rest else {}))

    schema = "doc_id long, piece binary, more boolean, text_sha256 string"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, schema + ", rest binary" * with_rest)


def _groups(rows: DataFrame, *key: str) -> DataFrame:
    """The largest doc_id and the number of rows of each key.

    They are formed before the shuffle and joined to the rows, so the rows of a
    key that a large part of all documents share never meet in one task.
    """
    return rows.groupBy(*key).agg(F.max("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find the group of equal texts that each document belongs to.

    Returns one row per row of ``docs``: doc_id, keep_id (the largest doc_id of
    its group, which stays), group_size, kept and text_sha256 (of the
    normalised text, for reference). A null text counts as empty, and all empty
    texts are equal. A repeated row counts as a row of its group like any other
    and has the same result. Columns other than doc_id and text are not read.
    """
    starts = written(_pieces(docs, with_rest=False), "text-starts")
    groups = written(_groups(starts, "piece", "more"), "start-groups")
    done = [
        starts.join(groups.where("group_size = 1 or not more"), ["piece", "more"])
        .withColumnRenamed("group_id", "keep_id")
        .select(FOUND)
    ]
    shared = groups.where("group_size > 1 and more").select("piece", "more", "group_id")
    if not shared.isEmpty():
        rows = _pieces(docs.where(F.octet_length("text") > FIRST_PIECE), with_rest=True)
        rows = written(
            rows.join(shared, ["piece", "more"]).select("doc_id", "group_id", "text_sha256", "rest"),
            "shared-starts",
        )
        done += _split_further(rows)
    found = reduce(DataFrame.unionByName, done)
    return found.withColumn("kept", F.expr("doc_id <=> keep_id")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _split_further(rows: DataFrame) -> list[DataFrame]:
    """Split groups by ever longer pieces of ``rest`` until each row is alone or has ended."""
    done, size = [], FIRST_PIECE * GROWTH
    while not rows.isEmpty():
        cut = rows.select(
            "doc_id",
            "text_sha256",
            F.col("group_id").alias("parent"),
            F.expr(f"substring(rest, 1, {size})").alias("piece"),
            (F.octet_length("rest") > size).alias("more"),
            F.expr(f"substring(rest, {size + 1})").alias("rest"),
        )
        key = ["parent", "piece", "more"]
        step = written(cut.join(_groups(cut, *key), key).drop("parent", "piece"), "split")
        over = F.expr("group_size = 1 or not more")
        done.append(step.where(over).withColumnRenamed("group_id", "keep_id").select(FOUND))
        rows = step.where(~over).select("doc_id", "group_id", "text_sha256", "rest")
        size *= GROWTH
    return done


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay. Rows that repeat a doc_id stay or go together."""
    return docs.join(duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document under ``root``."""
    return duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
