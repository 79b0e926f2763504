"""Token ids of documents in grammar-compressed shards.

In a shard, frequent pairs of neighbouring ids are replaced by new symbols
again and again. The shard stores the pairs, the number of ids that each symbol
expands to, and where each document ends, so that any document can be decoded
without those before it.

Shards are rows of a Parquet table and hold consecutive documents by doc_id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from barwise.llm.scratch import written
from barwise.llm.textbatch import DOUBLE_SPACE, WordMemo, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How a byte-level vocabulary writes a space.
SPACE = "Ġ"
END_ID = 0
SHARD_IDS = 1_000_000
#: A pair is frequent from this many occurrences on; so many kinds of pairs are replaced at a time.
LEAST_COUNT, PAIRS_AT_ONCE = 32, 8192
#: Words that are joined to one text before they are encoded.
WORDS_JOINED = 256
#: Bins in which pairs are counted by a hash before the frequent ones are told apart.
BINS, MIX = 20, (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
SHARD = (
    "part int, shard int, first_doc long, n_ids long, doc_ids binary, ends binary, first_symbol int,"
    " width int, pairs binary, lengths binary, body binary"
)


class TextEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    A space between two visible characters always begins a new word for a
    byte-level tokenizer, so a text can be cut there. Texts in which white space
    meets white space are encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        self.words = WordMemo(self._encode_words)

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [joined[a:b] for a, b in pairwise((np.cumsum([0, *map(len, ids)]) * 4).tolist())]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words after a space. Many are encoded as one text, which is cut where a token begins with a space."""
        texts = [" " + " ".join(words[i : i + WORDS_JOINED]) for i in range(0, len(words), WORDS_JOINED)]
        joined = b"".join(self._encode(texts))
        starts = np.flatnonzero(self.begins_word[np.frombuffer(joined, "<u4")])
        if len(starts) != len(words):  # a word that holds or ends with other white space
            return self._encode([" " + w for w in words])
        return [joined[a:b] for a, b in pairwise([*(starts * 4).tolist(), len(joined)])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [[t] if DOUBLE_SPACE.search(t) else t.split(" ") for t in texts]
        first = self._encode([w[0] for w in words])
        rest = [w[1:] for w in words]
        ids = self.words.of(rest).__getitem__
        return [f + b"".join(map(ids, r)) for f, r in zip(first, rest)]


def compress(ids: np.ndarray, ends: np.ndarray, first_symbol: int) -> dict[str, np.ndarray]:
    """Replace pairs until none is frequent; ``ends`` are the ends of documents, which no pair crosses."""
    body = ids.astype(np.uint32)
    joins = np.ones(len(body), bool)  # whether the next symbol belongs to the same document
    joins[ends - 1] = False
    pairs, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    while True:
        bins = _bins(body[:-1], body[1:])
        often = np.bincount(bins[joins[:-1]], minlength=1 << BINS) >= LEAST_COUNT
        at = np.flatnonzero(often[bins] & joins[:-1])
        codes = body[at].astype(np.uint64) << np.uint64(32) | body[at + 1]
        kinds, counts = np.unique(codes, return_counts=True)
        kinds, counts = kinds[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
        if not len(kinds):
            break
        kinds = np.sort(kinds[np.argsort(-counts, kind="stable")[:PAIRS_AT_ONCE]])
        new = np.minimum(np.searchsorted(kinds, codes), len(kinds) - 1)
        found = kinds[new] == codes
        at, new = at[found], new[found]
        kept = _apart(at)
        at, new = at[kept], new[kept]
        size, symbol = len(body), first_symbol + len(pairs)
        body[at], joins[at] = new + symbol, joins[at + 1]
        stays = np.ones(size, bool)
        stays[at + 1] = False
        body, joins = body[stays], joins[stays]
        both = np.stack([kinds >> np.uint64(32), kinds & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        lengths = np.concatenate([lengths, _lengths(both, lengths, first_symbol).sum(1).astype(np.uint32)])
        pairs = np.concatenate([pairs, both])
    return {"pairs": pairs, "lengths": lengths, "body": body, "ends": np.flatnonzero(~joins) + 1}


def _bins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A bin for each pair, equal for equal pairs."""
    return ((left * MIX[0] + right * MIX[1]) >> np.uint32(32 - BINS)).astype(np.int64)


def _apart(at: np.ndarray) -> np.ndarray:
    """Which of the ascending places to take, from left to right, so that no two are neighbours."""
    order = np.arange(len(at))
    begins = np.r_[True, np.diff(at) > 1][: len(at)]
    return (order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0


def packed(symbols: np.ndarray, width: int) -> bytes:
    """``width`` bytes a symbol: the lowest byte of every symbol first, then the next one of each."""
    return np.ascontiguousarray(symbols.astype("<u4").view(np.uint8).reshape(-1, 4).T[:width]).tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The symbols that ``packed`` stored."""
    symbols = np.zeros((len(data) // width, 4), np.uint8)
    symbols[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return symbols.view("<u4").ravel()


def _lengths(symbols: np.ndarray, lengths: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.concatenate([np.ones(first_symbol, np.int64), lengths])[symbols]


def expand(symbols: np.ndarray, pairs: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    symbols = symbols.astype(np.uint32)
    while (new := symbols >= first_symbol).any():
        at = np.arange(len(symbols)) + np.cumsum(new) - new
        left, right = pairs[symbols[new] - first_symbol].T
        longer = np.empty(len(symbols) + len(left), np.uint32)
        longer[at] = symbols
        longer[at[new]], longer[at[new] + 1] = left, right
        symbols = longer
    return symbols


class Shard:
    """A stored row, to read any of its documents."""

    def __init__(self, row: dict):
        self.first_symbol = row["first_symbol"]
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.ends = np.frombuffer(row["ends"], "<u4").astype(np.int64)
        self.lengths = np.frombuffer(row["lengths"], "<u4")
        self.pairs = unpacked(row["pairs"], row["width"]).reshape(-1, 2)
        self.body = unpacked(row["body"], row["width"])

    def id_ends(self) -> np.ndarray:
        """Where each document ends, counted in ids, without decoding any."""
        return np.cumsum(_lengths(self.body, self.lengths, self.first_symbol))[self.ends - 1]

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of the documents from number ``first`` up to, not including, ``last``."""
        ends = [0, *self.ends.tolist()]
        last = len(self.doc_ids) if last is None else last
        return expand(self.body[ends[first] : ends[last]], self.pairs, self.first_symbol)


def write_shards(docs: DataFrame, tokenizer_file: str, name: str = "token-shards") -> DataFrame:
    """Encode all texts, append the end id to each and store them; returns the stored shards.

    A null text counts as empty and has the end id only. Documents are ordered
    by doc_id; of repeated ids each row is stored. Columns other than doc_id
    and text are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        symbols = len(encoder.begins_word)
        part, end = TaskContext.get().partitionId(), np.array([END_ID], "<u4").tobytes()
        doc_ids, held, size, shards = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            found = compress(ids, np.cumsum([len(h) // 4 for h in held]), symbols)
            row = {"part": part, "shard": shards, "first_doc": doc_ids[0], "n_ids": len(ids), "first_symbol": symbols}
            row |= {"doc_ids": np.array(doc_ids, "<i8").tobytes(), "ends": found["ends"].astype("<u4").tobytes()}
            width = -(-(symbols + len(found["pairs"])).bit_length() // 8)
            row |= {"width": width, "lengths": found["lengths"].astype("<u4").tobytes()}
            row |= {k: packed(found[k].ravel(), width) for k in ("pairs", "body")}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for rows, texts in text_slices(batch):
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SHARD_IDS:
                        yield shard()
                        doc_ids, held, size, shards = [], [], 0, shards + 1
        if held:
            yield shard()

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in map(str.split, SHARD.split(", "))])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(run, SHARD), name)


def stored_documents(shards: DataFrame) -> DataFrame:
    """Read shards back: doc_id, start (ids of all documents before), n_tokens and ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                ends, ids = shard.id_ends(), shard.ids().astype("<u4")
                starts = np.r_[0, ends[:-1]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(shard.doc_ids),
                        "start": pa.array(starts + row["before"]),
                        "n_tokens": pa.array(ends - starts),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                    }
                )

    # Sums by part first: what meets in one task is one row for each part.
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("first_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shards.select("part", "shard", "first_doc", "n_ids")
        .withColumn("within", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
        .join(parts, "part")
        .select("part", "shard", (F.col("part_start") + F.col("within")).alias("before"))
    )
    rows = shards.join(starts, ["part", "shard"])
    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Store the token ids of all documents under ``root`` and list what the shards hold.

    ``tokenizers`` is the folder of the tokenizer's file; the environment
    variable TOKENIZER_DIR names it by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return stored_documents(write_shards(docs, os.path.join(folder, TOKENIZER_FILE)))
