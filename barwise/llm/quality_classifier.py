"""A text quality classifier from averaged subword embeddings.

Words and their character n-grams are hashed to rows of an embedding table. A
document is the mean of its vectors, and a softmax layer on top tells good text
from poor. Both are learned by stochastic gradient descent on a bounded sample.

In a trained model the mean of scores is the score of the mean, so each distinct
word is scored once and a document is a sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.textbatch import WordSums, held_out, text_slices
from barwise.llm.training_rows import labelled_texts

BUCKETS, WIDTH = 1 << 16, 8
NGRAMS = (3, 4, 5)
#: Steps are the same for any sample, so small ones are gone through more often.
TRAINING_ROWS, STEPS, RATE = 5000, 10_000, 2.0
GOOD = 0.3
#: Stands for a word that repeats the one before it.
AGAIN = "\x00"


def words_of(text: str) -> list[str]:
    """The words of a text, each repetition replaced by one marker."""
    words = text.split()
    return [AGAIN if w == before else w for w, before in zip(words, chain([None], words))]


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word and bucket of each word and each n-gram of bytes within a word."""
    data = [b"<" + w.encode() + b">" for w in words]
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    owner = np.repeat(np.arange(len(data)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(joined))  # bytes up to the word's end
    owners = [np.arange(len(data))]
    codes = [np.fromiter(map(xxhash.xxh3_64_intdigest, data), np.uint64, len(data))]
    for n in NGRAMS:
        inside = np.flatnonzero(left >= n)
        code = np.full(len(inside), n, np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + joined[inside + i]
        owners.append(owner[inside])
        codes.append(code)
    hashed = np.concatenate(codes) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
    return np.concatenate(owners), (hashed % np.uint64(BUCKETS)).astype(np.int64)


def train(texts: list[str], labels: list[int]) -> tuple[np.ndarray, float]:
    """Learn the model; returns what each bucket adds to the log odds of good text, and the bias."""
    rng = np.random.default_rng(9)
    table = rng.uniform(-1, 1, (BUCKETS, WIDTH)) / WIDTH
    out, bias = np.zeros((2, WIDTH)), np.zeros(2)
    rows = []
    for text in texts:
        buckets, counts = np.unique(features(words_of(text))[1], return_counts=True)
        rows.append((buckets, counts / max(counts.sum(), 1)))
    for step, i in enumerate(rng.integers(0, len(rows), STEPS)):
        rate, (buckets, share) = RATE * (1 - step / STEPS), rows[i]
        mean = share @ table[buckets]
        odds = np.exp((z := out @ mean + bias) - z.max())
        error = odds / odds.sum()
        error[labels[i]] -= 1
        table[buckets] -= rate * share[:, None] * (error @ out)
        out -= rate * np.outer(error, mean)
        bias -= rate * error
    return table @ (out[1] - out[0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on up to ``limit`` labelled documents, in one task; only the model comes back.

    Held-out documents are not used. Without any labelled document, every text
    scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            row
            for batch in batches
            for part, texts in text_slices(batch)
            for row in zip(part.column("doc_id").to_pylist(), texts, part.column("label").to_pylist())
        ]
        if rows:
            rows.sort()
            weights, bias = train([r[1] for r in rows], [r[2] for r in rows])
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    sample = labelled_texts(docs, labels, "quality", limit).repartition(1)
    found = sample.mapInArrow(run, "weights binary, bias double").first()
    return (np.frombuffer(found["weights"]), found["bias"]) if found else (np.zeros(BUCKETS), 0.0)


def _scored(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the score of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value

        def sums(words: list[str]) -> np.ndarray:
            owner, bucket = features(words)
            added = np.bincount(owner, weights[bucket], len(words))
            return np.stack([added, np.bincount(owner, minlength=len(words))], 1)

        table = WordSums(sums, 2)
        for batch in batches:
            for part, texts in text_slices(batch):
                total, n = table.of([words_of(t) for t in texts]).T
                odds = np.clip(total / np.maximum(n, 1) + bias, -30, 30)
                columns = [part.column("row"), pa.array(1 / (1 + np.exp(-odds)))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from a score of 0.3 on).

    One row per row of ``docs``. A null or empty text has no features and
    scores by the bias alone. Columns other than doc_id and text are not read.
    """
    return _scored(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """The rows of ``docs`` that score as good text, in one pass without a shuffle."""
    return _scored(docs, model).where(F.col("score") >= GOOD).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents under ``root``, learned from its labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
