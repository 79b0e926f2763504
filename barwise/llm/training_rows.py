"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.textbatch import held_out


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """doc_id, text and label of up to ``limit`` documents that aren't held out.

    They are those with the least hash of doc_id, so any run picks the same.
    Only their ids are sent to all tasks, which ``limit`` bounds.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
        .select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
