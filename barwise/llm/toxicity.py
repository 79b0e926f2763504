"""Toxicity by a weighted lexicon that is matched in one pass over folded text.

Folding lower-cases a text, maps look-alike letters and digits to the letters
they stand for, and leaves single spaces between words. The lexicon holds words
and beginnings of words, weighted by how much more often toxic documents have
them. An automaton finds all entries at once. Exceptions cancel the matches inside
them: harmless words with the same beginning, and phrases in which a word is harmless.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.scratch import written
from barwise.llm.textbatch import held_out, text_slices
from barwise.llm.training_rows import labelled_texts

TRAINING_ROWS = 10_000
STEM_LENGTHS = range(4, 11)
#: Least number of toxic documents with an entry, and least weight.
LEAST_TOXIC, LEAST_WEIGHT = 6, 3.0
#: Least number of clean documents with an exception.
LEAST_CLEAN = 3
#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOKALIKES = dict(zip("авеікмнорстухѕјԁɡαβεικνορτυχ013457@", "abeikmhopctyxsjdgabeikvoptuxoieasta", strict=True))
FOLD = {i: " " for i in range(128) if not chr(i).isalpha()} | {ord(a): b for a, b in LOOKALIKES.items()}


def fold(text: str) -> str:
    """Words in plain letters, with a space before and after each."""
    return f" {' '.join(text.lower().translate(FOLD).split())} "


def entries(word: str) -> list[str]:
    """What a lexicon can hold of a word: the whole word and its beginnings."""
    return [f" {word} ", *[f" {word[:n]}" for n in STEM_LENGTHS if n <= len(word)]]


@dataclass
class Lexicon:
    """Weights of entries, exceptions with spaces around them, and the scale of scores."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    bias: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in [*self.weights.items(), *((e, 0.0) for e in self.exceptions)]:
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, folded: str) -> dict[int, float]:
    """Weight of the heaviest match at each start, without those inside an exception."""
    best: dict[int, float] = {}
    excepted = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight:
                best[start] = max(weight, best.get(start, 0.0))
            else:
                excepted.append(range(start, end))  # its last space belongs to the next word
    for inside in excepted:
        for start in inside:
            best.pop(start, None)
    return best


def phrases_at(folded: str, start: int) -> list[str]:
    """The word at a match, alone, with the word before it and with the one after it."""
    end = folded.index(" ", start + 1)
    before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
    found = [folded[start : end + 1]]
    if before >= 0:
        found.append(folded[before : end + 1])
    if after >= 0:
        found.append(folded[start : after + 1])
    return found


def density(automaton: ahocorasick.Automaton, folded: str) -> float:
    """Weight of all matches over the root of the number of words."""
    return sum(matches(automaton, folded).values()) / math.sqrt(max(folded.count(" ") - 1, 1))


def _counted(sample: DataFrame, wanted: set[str] | None) -> Counter:
    """In how many documents each entry stands; ``wanted`` limits what is counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for _, texts in text_slices(batch):
                for text in texts:
                    found = {e for w in set(fold(text).split()) for e in entries(w)}
                    counts.update(found if wanted is None else found & wanted)
        yield pa.RecordBatch.from_pydict({"entry": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    counted = sample.mapInArrow(run, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))
    return Counter({r["entry"]: r["n"] for r in counted.where(F.col("n") >= (1 if wanted else LEAST_TOXIC)).collect()})


def learn(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Lexicon:
    """Learn a lexicon from up to ``limit`` labelled documents that aren't held out.

    What comes to the driver are entries and one number for each document of
    the sample, so ``limit`` bounds it.
    """
    sample = written(labelled_texts(docs, labels, "toxic", limit), "toxicity-sample")
    toxic, clean = sample.where("label = 1"), sample.where("label = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return Lexicon({})
    often = _counted(toxic, None)
    rest = _counted(clean, set(often))
    weights = {
        e: w
        for e, n in often.items()
        if (w := math.log((n + 0.5) / (n_toxic + 1) * (n_clean + 1) / (rest[e] + 0.5))) >= LEAST_WEIGHT
    }
    # An entry adds nothing to a beginning that weighs about as much.
    kept = {e: w for e, w in weights.items() if not any(weights.get(e[:n], 0) > w - 0.5 for n in range(5, len(e)))}
    return _scaled(sample, kept, n_toxic / n_clean)


def _scaled(sample: DataFrame, weights: dict[str, float], toxic_per_clean: float) -> Lexicon:
    """Add exceptions, and fit how densities become probabilities.

    An exception is more common among clean documents than among toxic ones.
    """

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Lexicon(weights).automaton()
        for batch in batches:
            for part, texts in text_slices(batch):
                folded = [fold(t) for t in texts]
                phrases = [sorted({p for s in matches(automaton, f) for p in phrases_at(f, s)}) for f in folded]
                yield pa.RecordBatch.from_pydict(
                    {"label": part.column("label"), "density": [density(automaton, f) for f in folded], "phrases": pa.array(phrases, pa.list_(pa.string()))}
                )

    found = written(sample.mapInArrow(hits, "label int, density double, phrases array<string>"), "toxicity-hits")
    counts = found.select("label", F.explode("phrases").alias("phrase")).groupBy("phrase").agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")
    )
    harmless = counts.where((F.col("clean") >= LEAST_CLEAN) & (F.col("clean") * toxic_per_clean > F.col("toxic")))
    exceptions = {r["phrase"] for r in harmless.select("phrase").collect()}
    rows = found.select("label", "density").collect()
    x, y = np.array([r["density"] for r in rows]), np.array([r["label"] for r in rows])
    slope, bias = 1.0, -2.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-(slope * x + bias))) - y
        slope, bias = slope - 0.5 * float((error * x).mean()), bias - 0.5 * float(error.mean())
    return Lexicon(weights, exceptions, max(slope, 0.0), bias)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic), one row per row of ``docs``.

    A null or empty text has no match and gets the lowest score. Columns other
    than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for part, texts in text_slices(batch):
                x = np.array([density(automaton, fold(t)) for t in texts])
                found = 1 / (1 + np.exp(-(lexicon.slope * x + lexicon.bias)))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(found)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents under ``root``, learned from its labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    lexicon = learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
