"""Alignment of two tokenizers on the same texts.

Both tokenizers cut the same bytes, so each token start lies inside one token of
the other side. Looking up that token from both sides gives every pair of tokens
that share a byte; where tokens of both sides end together, a group ends.

Side A is a byte-level tokenizer and reads the text after a space, side B is a
sentencepiece model, which puts that space in front by itself.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm.scratch import written
from barwise.llm.textbatch import DOUBLE_SPACE, WordMemo, text_slices

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A single space between visible characters, where both tokenizers begin a new token.
WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: What A's id counts for in the number of an id pair.
UPPER = 1 << 32
#: As many counts of id pairs are sent to all tasks; the rest are joined.
PAIRS_SENT = 1_000_000


def byte_of_char() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in ascending order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts word by word, each distinct word once."""

    def __init__(self, byte_level: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        to_byte = byte_of_char()
        self.bytes_a = {
            i: bytes(map(to_byte.__getitem__, t)) if to_byte.keys() >= set(t) else t.encode()
            for t, i in self.a.get_vocab().items()
        }
        self.bytes_b = {
            i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))
        }
        self.sizes_a, self.sizes_b = (
            np.array([len(side[i]) for i in range(len(side))]) for side in (self.bytes_a, self.bytes_b)
        )
        self.words = WordMemo(self.align)

    @staticmethod
    def _tokens(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
        """One row per token: its text, id, and start and end in the joined bytes of all texts."""
        text = np.repeat(np.arange(len(ids)), list(map(len, ids)))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, len(text))
        end = np.cumsum(sizes[flat])
        return pd.DataFrame({"text": text, "id": flat, "start": end - sizes[flat], "end": end})

    def align(self, texts: list[str]) -> list[tuple | None]:
        """Token counts of both sides, number of groups, linked id pairs and groups of each text.

        Pairs are 64-bit numbers, A's id in the upper half. A text that a
        tokenizer does not give back byte for byte has None.
        """
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        ids_b = self.b.encode(texts, num_threads=1)
        wanted = [b" " + t.encode() for t in texts]
        whole = [
            t == b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y))
            for t, x, y in zip(wanted, ids_a, ids_b)
        ]
        ids_a = [x if ok else [] for x, ok in zip(ids_a, whole)]
        ids_b = [x if ok else [] for x, ok in zip(ids_b, whole)]
        a, b = self._tokens(ids_a, self.sizes_a), self._tokens(ids_b, self.sizes_b)
        cover = {"on": "start", "by": "text", "suffixes": ("", "_other")}
        starts = ["text", "id", "start"]
        over_a = pd.merge_asof(a[starts], b[starts].assign(begins=b["start"]), **cover)
        over_b = pd.merge_asof(b[starts], a[starts].assign(begins=a["start"]), **cover)
        over_b = over_b[over_b["begins"] < over_b["start"]]  # equal starts are found from the other side
        pair = np.concatenate([over_a["id"] * UPPER + over_a["id_other"], over_b["id_other"] * UPPER + over_b["id"]])
        text = np.concatenate([over_a["text"], over_b["text"]])
        pairs = pair[np.argsort(text, kind="stable")].astype("<i8").tobytes()
        pair_ends = (np.cumsum(np.bincount(text, minlength=len(texts))) * 8).tolist()

        ends = a["end"].to_numpy()
        ends = ends[np.diff(np.searchsorted(b["end"], [ends - 1, ends], "right"), axis=0)[0] > 0]  # of each group
        group_a, group_b = (np.searchsorted(ends, side["start"], "right") for side in (a, b))
        parts = [self._joined(side["id"], group, len(ends)) for side, group in ((a, group_a), (b, group_b))]
        groups = [f"{x}|{y}" for x, y in zip(*parts)]
        first = np.searchsorted(ends, np.r_[0, np.cumsum([len(t) if ok else 0 for t, ok in zip(wanted, whole)])], "right").tolist()
        return [
            (len(ids_a[i]), len(ids_b[i]), first[i + 1] - first[i], pairs[p:q], ";".join(groups[first[i] : first[i + 1]]))
            if whole[i]
            else None
            for i, p, q in zip(range(len(texts)), [0, *pair_ends], pair_ends)
        ]

    @staticmethod
    def _joined(ids: pd.Series, group: np.ndarray, n: int) -> list[str]:
        """The ids of each group, joined by commas."""
        names, ends = list(map(str, ids.tolist())), np.searchsorted(group, np.arange(n), "right").tolist()
        return [names[p] if q == p + 1 else ",".join(names[p:q]) for p, q in zip([0, *ends], ends)]

    @staticmethod
    def _words(text: str) -> list[str]:
        plain = text[0] != " " != text[-1] and not DOUBLE_SPACE.search(text)
        return text.split(" ") if plain else WORD_SPACE.split(text)

    def documents(self, texts: list[str]) -> Iterator[tuple | None]:
        """``align`` for whole documents, put together from their words."""
        words = [self._words(t) if t else [] for t in texts]
        found = self.words.of(words).__getitem__
        for text_words in words:
            parts = list(map(found, text_words))
            if not parts or None in parts:
                yield None
            else:
                n_a, n_b, n_groups, pairs, groups = zip(*parts)
                yield sum(n_a), sum(n_b), sum(n_groups), b"".join(pairs), ";".join(groups)


def aligned(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align every text and store the result, one row per row of ``docs``.

    Returns row (a number of its own), doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256, pairs (the distinct linked id pairs, A's id in the upper half)
    and times (how often each is linked). Null and empty texts, and those that a
    tokenizer does not give back byte for byte, have zeros, an empty string and no
    pairs. Repeated rows give repeated results; other columns are not read.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        definitions = a.read(), b.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*definitions)
        for batch in batches:
            for part, texts in text_slices(batch):
                rows, pairs, times = [], [], []
                for found in aligner.documents(texts):
                    n_a, n_b, n_groups, linked, groups = found or (0, 0, 0, b"", "")
                    kinds, counts = np.unique(np.frombuffer(linked, "<i8"), return_counts=True)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if found else ""
                    rows.append((n_a, n_b, n_groups, len(linked) // 8, digest))
                    pairs.append(kinds)
                    times.append(counts)
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row"),
                        part.column("doc_id"),
                        *columns,
                        pa.array([r[4] for r in rows]),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs), pa.int64())),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times), pa.int32())),
                    ],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    return written(rows.mapInArrow(run, schema + ", pairs array<long>, times array<int>"), "aligned")


def pair_counts(links: DataFrame) -> DataFrame:
    """How many documents hold each id pair linked: pair and n."""
    pairs = links.select(F.explode("pairs").alias("pair"))
    return written(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts", ids_only=True)


def _frequent_from(counts: DataFrame, limit: int) -> int:
    """The least power of two that at most ``limit`` pairs reach."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).count().collect()
    least, total = 1 << 62, 0
    for digits, n in sorted(map(tuple, sizes), reverse=True):
        total += n
        if total > limit:
            break
        least = 1 << (digits - 1)
    return least


def link_support(links: DataFrame, pairs_sent: int = PAIRS_SENT) -> DataFrame:
    """Judge each document's links by how many documents hold the same pair.

    Adds n_best (links whose pair is the most widespread one of its A id, ties
    included) and count_sum (the sum of all links' counts) to ``aligned`` rows.
    Every task gets the counts of up to ``pairs_sent`` most widespread pairs and
    the highest count of each A id, of which there are no more than A has
    tokens. Rarer pairs are joined to their counts.
    """
    counts = pair_counts(links)
    least = _frequent_from(counts, pairs_sent)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("best"))
    tops = highest.toPandas()
    best = np.zeros(int(tops["a"].max()) + 1 if len(tops) else 1, np.int64)
    best[tops["a"]] = tops["best"]
    # The last entry equals no pair, so every search ends at one that exists.
    known = np.r_[frequent["pair"].to_numpy(np.int64), np.iinfo(np.int64).max]
    known_n = np.r_[frequent["n"].to_numpy(np.int64), 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            at = np.searchsorted(known, pairs)
            found = known[at] == pairs
            n = np.where(found, known_n[at], 0)
            sums = [
                np.bincount(doc, weights=w, minlength=len(lists)).astype(np.int64)
                for w in (times * (found & (n == best[pairs >> 32])), times * n)
            ]
            rare = np.r_[0, np.cumsum(np.bincount(doc[~found], minlength=len(lists)))]
            rest = [pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(x[~found])) for x in (pairs, times)]
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), *rest], [*names, "n_best", "count_sum", "pairs", "times"])

    names = [c for c in links.columns if c not in ("pairs", "times")]
    schema = ", ".join(f"{c} {links.schema[c].dataType.simpleString()}" for c in names)
    judged = links.mapInArrow(run, schema + ", n_best long, count_sum long, pairs array<long>, times array<int>")
    rare = counts.where(F.col("n") < least)
    if rare.isEmpty():
        return judged.drop("pairs", "times")
    judged = written(judged, "judged")
    linked = judged.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    scored = linked.join(rare, F.col("pairs") == F.col("pair")).join(highest, F.shiftright("pair", 32) == F.col("a"))
    more = scored.groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("times") * F.col("n")).alias("more_count"),
    )
    return judged.join(more, "row", "left").select(
        *names,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
    )


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents under ``root``, with the corpus-wide support of their links.

    ``tokenizers`` is the folder of both tokenizers' files; the environment
    variable TOKENIZER_DIR names it by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    links = aligned(docs, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    return link_support(links).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
