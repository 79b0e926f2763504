"""Byte-level BPE encoding and decoding with a sentencepiece model built from ranks.

A rank file lists byte strings in merge order. Each byte is mapped to one
character, each byte string thus to a piece, and the pieces are serialised as a
sentencepiece BPE model in which a piece's score is its negative rank and text
is not normalised. Merging the best-scored neighbours is then merging by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.textbatch import DOUBLE_SPACE, WordMemo, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: The character that stands for a byte: visible ASCII for itself, others from U+0100 on.
BYTE_CHARS = {b: b if 0x20 < b < 0x7F else 0x100 + b for b in range(256)}
#: Visible ASCII characters that end most words and never begin a contraction.
MARKS = "!#$%&*,.:;?|"
#: Field values of sentencepiece's model format.
NORMAL, UNKNOWN, BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ids are the ranks; the unknown piece comes last."""
    pieces = [(as_chars(t), -float(i), NORMAL) for i, t in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, UNKNOWN))
    body = b"".join(
        _block(1, _block(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))
        for text, score, kind in pieces
    )
    trainer = _number(3, BPE) + _number(4, len(pieces)) + _number(40, len(tokens))
    no_beginning_end_padding = b"".join(_varint(f << 3) + _varint(2**64 - 1) for f in (41, 42, 43))
    keep_text = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return body + _block(2, trainer + no_beginning_end_padding) + _block(3, keep_text)


def as_chars(text: str | bytes) -> str:
    """One character for each byte of the text."""
    data = text.encode() if isinstance(text, str) else text
    return data.decode("latin-1").translate(BYTE_CHARS)


class ByteBpe:
    """Encoder and decoder of one rank table.

    Texts are cut at single spaces and every distinct word is encoded once. A
    space between two visible characters always begins a new match of the split
    pattern, so words can be encoded one by one; texts in which white space
    meets white space are cut into the matches themselves.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialize_model(tokens))
        self.split = regex.compile(SPLIT_PATTERN)
        self.lead = {"": "", " ": as_chars(" ")}
        self.after_space = WordMemo(lambda words: self._encode_words(words, " "))
        self.other = WordMemo(lambda words: self._encode_words(words, ""))

    def _pieces(self, word: str, before: str) -> list[str]:
        """The matches of the split pattern in ``before + word``, with a character for each byte."""
        letters = word.rstrip(MARKS)
        if letters.isalpha():  # by far the most frequent: a run of letters, then one of marks
            marks = word[len(letters) :]
            first = self.lead[before] + (letters if letters.isascii() else as_chars(letters))
            return [first, marks] if marks else [first]
        return [as_chars(match) for match in self.split.findall(before + word)]

    def _encode_words(self, words: list[str], before: str) -> list[bytes]:
        pieces = [self._pieces(w, before) for w in words]
        ids = self.model.encode(list(chain.from_iterable(pieces)), num_threads=1)
        ends = np.cumsum([0, *map(len, ids)])[np.cumsum([0, *map(len, pieces)])] * 4
        joined = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [joined[a:b] for a, b in pairwise(ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        plain = [not DOUBLE_SPACE.search(t) for t in texts]
        words = [t.split(" ") if p else self.split.findall(t) for t, p in zip(texts, plain)]
        other = self.other.of([w[:1] if p else w for w, p in zip(words, plain)]).__getitem__
        after = self.after_space.of([w[1:] if p else [] for w, p in zip(words, plain)]).__getitem__
        return [
            other(w[0]) + b"".join(map(after, w[1:])) if p else b"".join(map(other, w))
            for w, p in zip(words, plain)
        ]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, rank_file: str, keep_ids: bool = True, position: str | None = None) -> DataFrame:
    """Encode every text and decode it again, one row per row of ``docs``.

    Returns doc_id, n_tokens, ids_sha256, decoded_sha256 and, with ``keep_ids``,
    ids (binary, little-endian unsigned 32-bit). ``position`` names a column of
    whole numbers that is returned too. A null text counts as empty and gives
    no ids. Rows don't influence each other; repeated rows give repeated
    results, and other columns are not read.
    """
    tokens = read_ranks(rank_file)
    kept = [position] if position else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokens)
        for batch in batches:
            for part, texts in text_slices(batch):
                ids = bpe.encode(texts)
                out = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids],
                }
                out |= {"ids": ids} if keep_ids else {}
                yield pa.RecordBatch.from_pydict(out | {c: part.column(c) for c in kept})

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = docs.select(F.col("doc_id").cast("long"), "text", *(F.col(c).cast("long") for c in kept))
    return rows.mapInArrow(run, schema + ", ids binary" * keep_ids + "".join(f", `{c}` long" for c in kept))


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under ``root``, encoded and decoded.

    ``tokenizers`` is the folder of the rank file; the environment variable
    TOKENIZER_DIR names it by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encode_documents(docs, os.path.join(folder, RANK_FILE), keep_ids=False)
