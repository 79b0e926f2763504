"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept. All but the last
return the columns of documents; the last returns the encoded texts and their
position in the mixture. Null texts count as empty, rows that repeat a document
stay or go with it, and documents may have any further columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import byte_bpe, exact_dedup, near_dedup, quality_classifier, source_mixing
from barwise.llm.scratch import written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects; it learns from the labels in ``sf_dir``."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.good_documents(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates, which share most runs of five words."""
    return near_dedup.without_near_duplicates(docs, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in the order that gives each source its share all along."""
    return source_mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids, sorted by their position in the mixture."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    # Sorting looks at its input twice, so texts are sorted before they are encoded.
    ordered = source_mixing.with_position(docs).orderBy("position")
    return byte_bpe.encode_documents(ordered, rank_file, position="position")


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
