"""Near duplicates: sketches find candidates, full shingle sets confirm them.

A document is the set of its distinct shingles: runs of a fixed number of words.
The more words, the less a few scattered changes leave in common. Its sketch holds, for
each register, the truncated minimum of exponentially distributed hash values
on a logarithmic scale. Registers can be merged by maximum, and two sets agree
in a register about as often as they are similar.

1. Documents with equal sets are linked and go on as one.
2. Registers are banded; documents that agree in a whole band share a bucket.
   The similarity of two sketches is estimated by maximum likelihood, and each
   bucket keeps just enough links of likely pairs to hold them together.
3. The clusters that these links form are searched for true links on full sets.
   A search walks from document to document and leaves out what it has reached,
   so copies of one text are not expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.llm.components import components
from barwise.llm.scratch import written
from barwise.llm.textbatch import WordMemo, text_slices

BANDS, BAND_SIZE = 25, 5
REGISTERS = BANDS * BAND_SIZE
#: Base and rate of the register scale.
BASE, RATE = 1.001, 20.0
SIMILAR_PERCENT = 80
#: Words in a shingle.
WIDTH = 5
#: Pairs whose estimate is lower are not looked at: six standard errors below the threshold.
LIKELY = 0.58
#: Documents that one task compares with each other at a time.
BLOCK = 500
SHINGLES_AT_ONCE = 4096
#: Components of a cluster that first look for each other in all of its blocks.
FIRST_ASKING = 8
#: Size of the map of ids that is sent to all tasks.
MAP_WORDS = 1 << 20

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, REGISTERS, dtype=np.uint64)
BAND_FACTORS = _random.integers(0, 2**63, (BANDS, BAND_SIZE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_OFFSETS = _random.integers(0, 2**63, BANDS, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of 64-bit hashes of shingles of ``width`` words."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.words = WordMemo(lambda words: [xxhash.xxh3_64_intdigest(w) for w in words])

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """Shingle sets; a text with fewer words than a shingle is one shingle."""
        words = [t.encode().lower().split() for t in texts]  # both know ASCII only
        value = self.words.of(words).__getitem__
        found = []
        for w in words:
            h = np.fromiter(map(value, w), np.uint64, len(w))
            n = max(len(h) - self.width + 1, min(len(h), 1))
            runs = h[:n]
            for i in range(1, min(self.width, len(h))):
                runs = _mixed(runs) * np.uint64(3) + h[i : i + n]
            found.append(np.unique(_mixed(runs)))
        return found


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[i : i + SHINGLES_AT_ONCE]
        least = np.minimum(least, (part[:, None] * FACTORS + OFFSETS).min(0))
    x = -np.log1p(-(least.astype(float) + 1) / 2.0**64.001) / RATE
    return np.clip(np.floor(1 - np.log(x) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum likelihood estimates of the similarity of one set with others.

    The numbers of larger, smaller and equal registers are multinomial; with
    u and v as the shares of both sizes, their probabilities are u - vJ, v - uJ
    and J, and the likelihood is greatest at a root of a quadratic equation.
    """
    more, less = (one > others).sum(1), (one < others).sum(1)
    same = REGISTERS - more - less
    u = size / (size + sizes)
    v = 1 - u
    b = same * (u * u + v * v) + more * v * v + less * u * u
    root = np.sqrt(np.maximum(b * b - 4 * REGISTERS * same * (u * v) ** 2, 0))
    return (b - root) / (2 * REGISTERS * u * v)


def reach(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) that join each j of 0..n-1 with the least i it is connected to.

    ``linked(i, rest)`` tells which of ``rest`` are linked with i. What has been
    reached is not compared again, so n copies take n comparisons.
    """
    rest = np.arange(n)
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        reached = [first]
        while reached and len(rest):
            hit = linked(reached.pop(), rest)
            for j in rest[hit].tolist():
                reached.append(j)
                yield first, j
            rest = rest[~hit]


class SetTable:
    """Shingle sets laid out one after another, to compare one with many."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        _, self.terms = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(self.terms) + 1, bool)

    def _of(self, i: int) -> np.ndarray:
        return self.terms[self.ends[i] - self.sizes[i] : self.ends[i]]

    def linked(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Which of ``rest`` are similar enough, by exact counts."""
        own = self._of(i)
        low, high = np.minimum(self.sizes[rest], len(own)), np.maximum(self.sizes[rest], len(own))
        hit = 100 * low >= SIMILAR_PERCENT * high
        near = rest[hit]
        if len(near):
            self.marks[own] = True
            terms = np.concatenate([self._of(j) for j in near])
            starts = np.cumsum([0, *self.sizes[near][:-1]])
            both = np.add.reduceat(self.marks[terms].astype(np.int64), starts)
            self.marks[own] = False
            hit[hit] = 100 * both >= SIMILAR_PERCENT * (len(own) + self.sizes[near] - both)
        return hit


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(edges, edges[1:]):
            if held and stop > start and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if stop > start:
                held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(width)
    for batch in batches:
        for part, texts in text_slices(batch):
            sets = shingler.sets(texts)
            sketches = [registers(s) if len(s) else None for s in sets]
            bands = [
                None
                if s is None
                else _mixed((s.reshape(BANDS, BAND_SIZE) * BAND_FACTORS).sum(1) + BAND_OFFSETS).view(np.int64)
                for s in sketches
            ]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    "sketch": pa.array([None if s is None else s.tobytes() for s in sketches], pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[tuple[int, int]] = []
    for bucket in _grouped(batches, "band"):
        ids = bucket.column("doc_id").to_numpy()
        sizes = bucket.column("n_shingles").to_numpy()
        sketches = np.frombuffer(b"".join(bucket.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            return likely_similarity(sketches[i], sizes[i], sketches[rest], sizes[rest]) >= LIKELY

        found += [(ids[i], ids[j]) for i, j in reach(len(ids), linked)]
        if len(found) > 10_000:
            yield _edges(found)
            found = []
    yield _edges(found)


def _true_links(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Links within each block; asking documents are compared with the block's own, not with each other.

    The block's own are connected already, by label. An asking document is linked with the labels
    it finds, so that its links don't grow in number with the documents it is similar to.
    """
    shingler = Shingler(width)
    found: list[tuple[int, int]] = []
    for block in _grouped(batches, "block"):
        ids, asks = block.column("doc_id").to_numpy(), np.array(block.column("asks").to_pylist())
        table = SetTable(shingler.sets(block.column("text").to_pylist()))
        if asks.any():
            own, labels = np.flatnonzero(~asks), block.column("label").to_numpy()
            for i in np.flatnonzero(asks).tolist():
                near = np.unique(labels[own[table.linked(i, own)]])
                found += [(ids[i], label) for label in near[near != labels[i]].tolist()]
        else:
            found += [(ids[i], ids[j]) for i, j in reach(len(ids), table.linked)]
        if len(found) > 10_000:
            yield _edges(found)
            found = []
    yield _edges(found)


def _rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``, with the other columns of ``ids``.

    A map of hashed ids leaves out most other rows before the join, so their
    texts are not shuffled. It has at most ``MAP_WORDS`` rows of 64 bits, which
    can be broadcast at every size.
    """
    spot = F.xxhash64("doc_id")
    word, bit = F.pmod(spot, F.lit(MAP_WORDS)).alias("map_word"), F.shiftrightunsigned(spot, 58).cast("int").alias("map_bit")
    marks = ids.select(word, bit).groupBy("map_word").agg(F.expr("bit_or(shiftleft(1L, map_bit))").alias("map_bits"))
    likely = rows.select("*", word, bit).join(F.broadcast(marks), "map_word")
    likely = likely.where("map_bits & shiftleft(1L, map_bit) <> 0").select(rows.columns)
    return likely.join(ids, "doc_id")


def _search(rows: DataFrame, width: int) -> DataFrame:
    """True links within blocks. Rows that repeat a doc_id are dropped where they arrive, without another shuffle."""
    single = rows.repartition("block").dropDuplicates(["block", "doc_id", "asks"])
    return single.sortWithinPartitions("block", "doc_id").mapInArrow(partial(_true_links, width=width), "a long, b long")


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Links that hold together whatever shares a bucket and looks alike."""
    buckets = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("doc_id").alias("first"),
        F.bit_xor(F.xxhash64("doc_id")).alias("x"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"),
    )
    # Near copies meet in most of their bands. Buckets with the same members give the same links.
    different = shared.where("n > 1").groupBy("n", "first", "x", "y").agg(F.min("band").alias("band"))
    members = written(buckets.join(different.select("band", "n", "first"), "band"), "buckets", ids_only=True)
    # A bucket too large for one task stays together unseen: the search on full sets parts it again.
    large = members.where(F.col("n") > BLOCK).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    small = members.where(F.col("n") <= BLOCK).join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
    small = small.select("band", "doc_id", "n_shingles", "sketch").repartition("band").sortWithinPartitions("band", "doc_id")
    links = small.mapInArrow(_likely_links, "a long, b long").unionByName(large)
    # A document has one link in each band at most. It keeps the least, and the others' ends are linked with that.
    ends = links.groupBy("b").agg(F.collect_set("a").alias("ends"))
    return ends.select(F.array_min("ends").alias("a"), F.explode(F.array_append("ends", F.col("b"))).alias("b"))


def _links_between_blocks(texts: DataFrame, placed: DataFrame, links: DataFrame, width: int) -> DataFrame:
    """The remaining links of clusters that were searched in several blocks.

    First a few documents of the largest components found so far ask all blocks
    of their cluster, which joins what is similar to them. Then every document
    outside the largest component of its cluster asks all blocks. A link
    between two components has an end outside the largest, so none is missed.
    """
    if placed.isEmpty():
        return links
    split = written(_rows_of(texts, placed).dropDuplicates(["doc_id"]), "split-clusters")
    for everything in (False, True):
        # Each document was in one block, so the first links already lead to one document of each component.
        labels = components(links) if everything else links.select(F.col("b").alias("node"), F.col("a").alias("label"))
        named = split.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        named = named.withColumn("label", F.coalesce("label", "doc_id"))
        sizes = named.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("d1"), F.max("doc_id").alias("d2"))
        if everything:
            largest = sizes.groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
            asking = named.join(largest, "cluster").where("label <> largest")
        else:
            order = Window.partitionBy("cluster").orderBy(F.desc("n"), "label")
            first = sizes.where("n > 1").withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST_ASKING)
            asking = named.join(first, ["cluster", "label"]).where("doc_id in (d1, d2)")
        asked = asking.select(
            "doc_id",
            "label",
            "text",
            F.explode(F.expr("transform(sequence(0L, blocks - 1), i -> xxhash64(cluster, i))")).alias("block"),
            F.lit(True).alias("asks"),
        )
        members = named.select("doc_id", "label", "text", "block", F.lit(False).alias("asks"))
        more = _search(members.unionByName(asked), width)
        links = written(links.unionByName(more.where("a <> b")), "links")
    return links


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Find the groups of documents that are connected by near duplicates.

    Words are separated by ASCII white space and compared with A to Z in lower
    case. Two documents are linked when their sets of shingles of ``width``
    words share at least 80 % of their union. Returns one row per row of ``docs``: doc_id, n_shingles,
    component_id (the least doc_id that links lead to) and kept (whether the
    document is that one). Documents without words have no links. A repeated
    row has the same result as the first. Columns other than doc_id and text
    are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = written(
        texts.mapInArrow(
            partial(_sketch, width=width), "doc_id long, n_shingles long, set_key binary, sketch binary, bands array<long>"
        ),
        "sketches",
    )
    same = [F.first(c).alias(c) for c in ("n_shingles", "sketch", "bands")]
    sets = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), *same)
    sets = written(sets, "sets")
    equal = sets.select("set_key", F.col("doc_id").alias("set_id"))
    clusters = components(_candidate_links(sets))
    blocks = clusters.groupBy(F.col("label").alias("cluster")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("blocks")
    )
    placed = clusters.select(F.col("node").alias("doc_id"), F.col("label").alias("cluster")).join(blocks, "cluster")
    placed = placed.withColumn("block", F.expr("xxhash64(cluster, pmod(xxhash64(doc_id), blocks))"))
    placed = written(placed, "blocks", ids_only=True)
    own = _rows_of(texts, placed.select("doc_id", "block")).withColumn("asks", F.lit(False))
    links = written(_search(own, width), "links")
    labels = components(_links_between_blocks(texts, placed.where("blocks > 1"), links, width))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(equal, "set_key", "left")
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("label", "set_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def without_near_duplicates(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """The rows of ``docs`` that stay. Rows that repeat a doc_id stay or go together."""
    dropped = near_duplicate_groups(docs, width).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document under ``root``, by pairs of words."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), width=2)
