"""Passages that repeat across or within documents, found with suffix automata.

Every window of 20 words is represented by its seed, the 8 words in it with the
least hash, so equal windows have equal seeds. Seeds that occur once rule out most
text. The passages around the others go to the first document that has the same
seeds: its passages are the reference, of which a suffix automaton is built, and
those of the other documents stream through it for the longest match at each
word. Windows that a later document shares with another later one, but not with
that first one, are compared at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.scratch import written
from barwise.llm.textbatch import text_slices

PASSAGE_WORDS, SEED_WORDS = 20, 8
#: Passages with the same reference are dealt to several tasks beyond this size.
REFERENCE_SHARE = 16_000_000
#: Odd numbers that mix the hashes of neighbouring words.
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def words_of(text: str | None) -> list[bytes]:
    """The runs of characters between blanks, tabs and line ends."""
    return (text or "").encode().split()


def window_seeds(words: list[list[bytes]], length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one seed: number of the text, first window, windows and hash."""
    sizes = np.array(list(map(len, words)), np.int64)
    total = int(sizes.sum())
    if total < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)
    mixed = np.zeros(total - seed + 1, np.uint64)
    for i in range(seed):
        mixed = mixed * MIX + hashes[i : i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * SPREAD
    least = sliding_window_view(mixed, length - seed + 1).argmin(1) + np.arange(total - length + 1)
    text = np.repeat(np.arange(len(words)), sizes)
    inside = np.flatnonzero(text[: len(least)] == text[length - 1 :])
    change = np.r_[True, (np.diff(least[inside]) != 0) | (np.diff(text[inside]) != 0)][: len(inside)]
    first = inside[change]
    count = np.diff(np.r_[np.flatnonzero(change), len(inside)])
    starts = np.cumsum(sizes) - sizes
    return text[first], first - starts[text[first]], count, mixed[least[first]].view(np.int64)


class SuffixAutomaton:
    """All word sequences of the added passages, with the place where each first ends."""

    def __init__(self):
        self.next, self.link, self.size, self.first_end = [{}], [0], [0], [-1]
        self.words = 0

    def _state(self, following: dict[bytes, int], size: int, first_end: int, link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.first_end.append(first_end)
        self.link.append(link)
        return len(self.next) - 1

    def add(self, words: list[bytes]) -> int:
        """Add a passage; returns the number of words before it. No sequence crosses passages."""
        before, state = self.words, 0
        for at, word in enumerate(words, before):
            state = self._extend(state, word, at)
        self.words += len(words)
        return before

    def _extend(self, last: int, word: bytes, at: int) -> int:
        """The state of a passage in state ``last`` after one more word."""
        following, state, new = self.next, last, None
        if word not in following[last]:
            new = self._state({}, self.size[last] + 1, at, 0)
            while word not in following[state]:
                following[state][word] = new
                if not state:
                    return new
                state = self.link[state]
        target = following[state][word]
        if self.size[target] > self.size[state] + 1:
            target = self._split(state, word, target)
        if new is None:
            return target
        self.link[new] = target
        return new

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the shorter sequences of ``target``, which end in ``state`` and ``word``, a state of their own."""
        copy = self._state(self.next[target].copy(), self.size[state] + 1, self.first_end[target], self.link[target])
        self.link[target] = copy
        while self.next[state].get(word) == target:
            self.next[state][word] = copy
            if not state:
                break
            state = self.link[state]
        return copy

    def first_ends(self, words: list[bytes], length: int) -> np.ndarray:
        """Where each window of ``length`` words first ends among the added passages, or -1."""
        following, link, size, first_end = self.next, self.link, self.size, self.first_end
        state, matched, found = 0, 0, []
        for word in words:
            step = following[state].get(word)
            while step is None and state:
                state = link[state]
                matched = size[state]
                step = following[state].get(word)
            if step is None:
                found.append(-1)
                continue
            state, matched = step, matched + 1
            while size[link[state]] >= length:  # keep to the state of the last ``length`` words
                state = link[state]
                matched = size[state]
            found.append(first_end[state] if matched >= length else -1)
        return np.array(found[length - 1 :], np.int64)


def runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False])).tolist()
    for start, stop in zip(edges[::2], edges[1::2]):
        yield start, stop - start


def _seeds(docs: DataFrame, length: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                text, first, count, hashes = window_seeds(list(map(words_of, texts)), length, seed)
                columns = [part.column("doc_id").take(pa.array(text)), first.astype(np.int32), count.astype(np.int32), hashes]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "first", "n", "seed"])

    return docs.mapInArrow(run, "doc_id long, first int, n int, seed long")


def _passages(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """Text around seeds that occur more than once, with the first document that has the same seeds."""
    seeds = written(_seeds(docs, length, seed), "window-seeds")
    homes = seeds.groupBy("seed").agg(F.min("doc_id").alias("home"), F.count(F.lit(1)).alias("seen"))
    homes = written(homes.where("seen > 1").drop("seen"), "shared-seeds", ids_only=True)
    # A set, so that rows which repeat a document add nothing.
    places = seeds.join(homes, "seed").groupBy("doc_id").agg(F.collect_set(F.struct("first", "n", "home")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                rows = []
                for doc_id, places, text in zip(part.column("doc_id").to_pylist(), part.column("places").to_pylist(), texts):
                    words, last = words_of(text), None
                    spans = []
                    for place in sorted(places, key=lambda p: p["first"]):
                        if last and last[0] == place["home"] and last[2] == place["first"]:
                            last[2] += place["n"]
                        else:
                            last = [place["home"], place["first"], place["first"] + place["n"]]
                            spans.append(last)
                    rows += [(h, doc_id, a, b" ".join(words[a : b + length - 1])) for h, a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["home", "doc_id", "first", "passage"]
                )

    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    found = docs.join(places, "doc_id").mapInArrow(run, "home long, doc_id long, first int, passage binary")
    return written(found, "passages")


def _dealt(passages: DataFrame, share: int) -> DataFrame:
    """Passages next to their reference, which comes first; large groups in several parts with a copy of it each."""
    sizes = passages.groupBy("home").agg(F.ceil(F.sum(F.octet_length("passage")) / share).alias("parts"))
    rows = passages.join(written(sizes.where("parts > 1"), "large-groups", ids_only=True), "home", "left")
    parts = F.coalesce("parts", F.lit(1))
    own = F.col("doc_id") == F.col("home")
    part = F.when(own, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), parts)))
    rows = rows.select("home", F.explode(part).alias("part"), (~own).alias("other"), "doc_id", "first", "passage")
    return rows.repartition("home", "part").sortWithinPartitions("home", "part", "other", "doc_id", "first")


def _matched(dealt: DataFrame, length: int) -> DataFrame:
    """Runs of windows that start earlier in the reference; the others of later documents with a digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, reference, seen, own = None, SuffixAutomaton(), None, []
        for batch in batches:
            for part, _ in text_slices(batch, "passage"):
                rows = []
                keys = zip(*(part.column(c).to_pylist() for c in ("home", "part", "other", "doc_id", "first", "passage")))
                for home, number, other, doc_id, first, passage in keys:
                    if group != (home, number):
                        group, reference, seen = (home, number), SuffixAutomaton(), None
                    words = passage.split()
                    if len(words) < length or (not other and seen == first):  # a repeated row
                        continue
                    seen = first
                    before = 0 if other else reference.add(words)
                    ends = reference.first_ends(words, length)
                    if other:
                        found = ends >= 0
                        for at in np.flatnonzero(~found).tolist():
                            digest = xxhash.xxh3_128_digest(b" ".join(words[at : at + length]))
                            rows.append((doc_id, first + at, 1, digest))
                    else:
                        found = ends < np.arange(len(ends)) + before + length - 1
                    rows += [(doc_id, first + a, n, None) for a, n in runs(found)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names, kinds = ["doc_id", "first", "n", "window"], [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return written(dealt.mapInArrow(run, "doc_id long, first int, n int, window binary"), "matched")


def repeated_windows(docs: DataFrame, length: int = PASSAGE_WORDS, seed: int = SEED_WORDS, share: int = REFERENCE_SHARE) -> DataFrame:
    """Windows of ``length`` words that also start earlier: doc_id and runs (first word, number of windows).

    Earlier means in a document with a smaller doc_id or further ahead in the
    same one. Documents without such windows have no row. Rows that repeat a
    document count as one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    matched = _matched(_dealt(_passages(docs, length, min(seed, length)), share), length)
    rest = matched.where("window is not null").select("window", "doc_id", "first").distinct()
    earliest = rest.groupBy("window").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count(F.lit(1)).alias("seen"))
    earliest = written(earliest.where("seen > 1").drop("seen"), "other-windows", ids_only=True)
    later = rest.join(earliest, "window").where(F.struct("doc_id", "first") != F.col("earliest"))
    found = matched.where("window is null").select("doc_id", "first", "n")
    found = found.unionByName(later.select("doc_id", "first", F.lit(1).alias("n")))
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("first", "n")).alias("runs"))


def without_repeats(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove the words of every passage of at least ``length`` words that also starts earlier.

    Words are what stands between blanks, tabs and line ends. Returns one row per
    row of ``docs``: doc_id, n_words, n_removed and text, the kept words joined
    by one space. A null or empty text has no words. Rows that repeat a doc_id
    count as one document, so nothing is removed from one for the sake of the
    other; rows without a doc_id are kept whole. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                rows = []
                for text, found in zip(texts, part.column("runs").to_pylist()):
                    words = words_of(text)
                    keep = np.ones(len(words), bool)
                    for span in found or ():
                        keep[span["first"] : span["first"] + span["n"] + length - 1] = False
                    kept = [w for a, n in runs(keep) for w in words[a : a + n]] if found else words
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "text"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(repeated_windows(docs, length), "doc_id", "left")
    return texts.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what is left of every document under ``root`` without repeated passages."""
    left = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
