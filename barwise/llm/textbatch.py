"""Working through texts in Arrow batches with bounded memory."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_CHARS = 2_000_000
MEMO_WORDS = 600_000
WORDS_AT_ONCE = 10_000
HOLDOUT_FOLDS = 5
#: Where texts can't be cut into words at single spaces.
DOUBLE_SPACE = re.compile(r"\s\s")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % HOLDOUT_FOLDS == 0


def is_held_out(doc_id: int) -> bool:
    """``held_out`` for one plain value."""
    return zlib.crc32(str(doc_id).encode()) % HOLDOUT_FOLDS == 0


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows with about ``SLICE_CHARS`` bytes of text each.

    What Python holds at a time is then bounded by that or by the longest
    single text. A null text becomes an empty one.
    """
    texts = batch.column(column)
    sizes = np.nan_to_num(np.asarray(pa.compute.binary_length(texts).to_pandas(), dtype=float))
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_CHARS)) + 1
    edges = [0, *ends.tolist(), batch.num_rows]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            part = batch.slice(start, stop - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]


class WordMemo:
    """Values of words, each computed once for as long as it stays in memory.

    ``compute`` takes a list of words and returns their values in order. The
    memo starts afresh when it exceeds ``limit`` words, so memory is bounded
    and results don't depend on it.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = MEMO_WORDS):
        self.compute, self.limit, self.values = compute, limit, {}

    def of(self, words_by_text: list[list[str]]) -> dict:
        """A dictionary that has the value of every word in the given texts."""
        if len(self.values) > self.limit:
            self.values = {}
        new = set()
        for words in words_by_text:
            new.update(words)
        new.difference_update(self.values)
        ordered = list(new)
        for i in range(0, len(ordered), WORDS_AT_ONCE):
            words = ordered[i : i + WORDS_AT_ONCE]
            self.values.update(zip(words, self.compute(words)))
        return self.values


class WordSums:
    """Sums of numeric vectors over the words of each text.

    ``compute`` takes a list of words and returns one row of ``width`` numbers
    for each. Rows are kept in one table and texts are summed by row number.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int = MEMO_WORDS):
        self.compute, self.width, self.limit = compute, width, limit
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, self.width))

    def of(self, words_by_text: list[list[str]]) -> np.ndarray:
        """One row of sums for each text; zeros for a text without words."""
        if len(self.rows) > self.limit:
            self._clear()
        new = set()
        for words in words_by_text:
            new.update(words)
        new.difference_update(self.rows)
        if new:
            ordered, start = list(new), len(self.rows)
            while start + len(ordered) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[start : start + len(ordered)] = self.compute(ordered)
            self.rows.update(zip(ordered, range(start, start + len(ordered))))
        row = self.rows.__getitem__
        return np.array(
            [
                self.table[np.fromiter(map(row, words), np.int64, len(words))].sum(0)
                if words
                else np.zeros(self.width)
                for words in words_by_text
            ]
        ).reshape(len(words_by_text), self.width)
