"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Each row keeps its angles to a few reference directions. The angle between two
rows then lies between the difference and the sum of their angles to the same
direction; its cosine times both norms bounds their score. Rows are kept in the
order of their direction and judged in runs, so a run whose bounds miss all the
scores an anchor still looks for is passed over. The others get exact scores,
inner products of whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.llm.scratch import FILES_PER_CORE, new_folder, written

#: Reference directions are picked from a sample of rows.
DIRECTIONS, SAMPLE_ROWS = 16, 2_000
#: Sampled rows within this angle of a direction are close to it.
CLOSE = math.radians(30)
#: Anchors that go to all tasks at a time, and rows that are judged together.
ANCHORS_AT_ONCE, RUN_ROWS = 8192, 256
#: Angles and bounds are widened by this much, far more than rounding can change.
SLACK = 1e-6
#: Whole numbers are exact in double precision below this.
EXACT = 2.0**53


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each direction of length 1; a right angle for a row of zeros."""
    norms = np.maximum(np.linalg.norm(rows, axis=1), np.finfo(float).tiny)
    return np.arccos(np.clip(rows @ directions.T / norms[:, None], -1, 1))


def pick_directions(sample: np.ndarray, n: int = DIRECTIONS) -> np.ndarray:
    """Rows that are close to most others, one after the other without those close to earlier ones."""
    norms = np.linalg.norm(sample, axis=1)
    unit = sample[norms > 0] / norms[norms > 0, None]
    near = unit @ unit.T >= math.cos(CLOSE)
    picked, left = [], np.ones(len(unit), bool)
    while left.any() and len(picked) < n:
        best = int(np.argmax(np.where(left, near @ left.astype(np.int64), -1)))
        picked.append(unit[best])
        left &= ~near[best]
    return np.array(picked or [np.eye(1, sample.shape[1])[0]])


class Best:
    """The ``k`` highest scores of many searches, smaller ids first among equal scores."""

    def __init__(self, searches: int, k: int):
        self.scores = np.full((searches, k), -np.inf)
        self.ids = np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, search: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        last, last_id = self.scores[search, -1], self.ids[search, -1]
        better = (score > last) | ((score == last) & (row_id < last_id))
        search, score, row_id = search[better], score[better], row_id[better]
        if not len(search):
            return
        changed, k = np.unique(search), self.scores.shape[1]
        search = np.concatenate([search, np.repeat(changed, k)])
        score = np.concatenate([score, self.scores[changed].ravel()])
        row_id = np.concatenate([row_id, self.ids[changed].ravel()])
        order = np.lexsort((row_id, -score, search))
        first = np.searchsorted(search[order], changed)
        kept = order[first[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = score[kept], row_id[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search, id and score of all that was found."""
        search, place = np.nonzero(self.scores > -np.inf)
        return search, self.ids[search, place], self.scores[search, place].astype(np.int64)


class Rows:
    """Rows of the prepared table as arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, width: int, directions: int):
        lists = {c: batch.column(c) for c in ("vector", "angles")}
        lists = {c: x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for c, x in lists.items()}
        self.ids, self.labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors, self.angles = matrix(lists["vector"], width), matrix(lists["angles"], directions)
        self.norms = np.linalg.norm(self.vectors, axis=1)

    def part(self, rows: slice) -> Rows:
        some = object.__new__(Rows)
        some.__dict__ = {name: values[rows] for name, values in vars(self).items()}
        return some

    def bounds(self, run: Rows) -> tuple[np.ndarray, np.ndarray]:
        """For each of these rows, what its scores with all rows of ``run`` lie between."""
        low, high = run.angles.min(0) - SLACK, run.angles.max(0) + SLACK
        least = np.maximum(low - self.angles, self.angles - high).max(1)
        most = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(1)
        least_cosine, most_cosine = np.cos(np.clip([most, least], 0, np.pi))
        shortest, longest = run.norms.min(), run.norms.max()
        lower = self.norms * np.where(least_cosine > 0, shortest, longest) * least_cosine
        upper = self.norms * np.where(most_cosine > 0, longest, shortest) * most_cosine
        margin = SLACK * (1 + self.norms * longest)
        return lower - margin, upper + margin


def prepared(vectors: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """Rows that take part, as whole numbers with their angles, in the order of their direction.

    Returns them with the width of the vectors and the number of directions.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long"), whole.alias("vector")).alias("row")
    )
    rows = written(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, largest = rows.agg(F.max(F.size("vector")), F.max(squares)).first()
    if (largest or 0) >= EXACT:
        raise ValueError("vectors are too long for exact scores; use a smaller scale")
    width = max(width or 0, 1)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    directions = pick_directions(matrix(sample.column("vector").combine_chunks(), width))
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(matrix(batch.column("vector"), width), directions)
            ends = pa.array(np.arange(len(angles) + 1) * len(directions), pa.int32())
            new = {"angles": pa.ListArray.from_arrays(ends, pa.array(angles.ravel()))}
            new |= {"nearest": pa.array(angles.argmin(1)), "angle": pa.array(angles.min(1))}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in names} | new)

    schema = "vec_id long, label long, vector array<double>, angles array<double>, nearest long, angle double"
    order = ["nearest", "angle", "vec_id"]
    placed = rows.mapInArrow(run, schema).repartitionByRange(*order).sortWithinPartitions(*order)
    return written(placed.drop("nearest", "angle"), "placed-vectors"), width, len(directions)


def _search(rows: DataFrame, shape: tuple[int, int], schema: str, search: Callable[[Iterator[Rows]], list]) -> DataFrame:
    """What ``search`` finds in each task's rows, given in runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[Rows]:
            for batch in batches:
                part = Rows(batch, *shape)
                for start in range(0, batch.num_rows, RUN_ROWS):
                    yield part.part(slice(start, start + RUN_ROWS))

        names = [c.split()[0] for c in schema.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in search(runs())], names)

    # Every task reports on every anchor, so their number follows the cores, not the rows.
    tasks = FILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(tasks).mapInArrow(run, schema)


def _first(found: DataFrame, key: list[str], score: str, row_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def find_positives(rows: DataFrame, shape: tuple[int, int], anchors: Rows, k: int) -> DataFrame:
    """The ``k`` best rows with each anchor's label, without itself."""

    def search(runs: Iterator[Rows]) -> list:
        best = Best(len(anchors.ids), k)
        for run in runs:
            at = np.flatnonzero(anchors.bounds(run)[1] >= best.scores[:, -1])
            scores = anchors.vectors[at] @ run.vectors.T
            fits = (anchors.labels[at, None] == run.labels) & (anchors.ids[at, None] != run.ids)
            anchor, row = np.nonzero(fits & (scores >= best.scores[at, -1:]))
            best.add(at[anchor], scores[anchor, row], run.ids[row])
        anchor, row_id, score = best.found()
        return [anchors.ids[anchor], row_id, score]

    found = _search(rows, shape, "anchor_id long, positive_id long, positive_score long", search)
    return _first(found, ["anchor_id"], "positive_score", "positive_id", k)


def find_negatives(
    rows: DataFrame, shape: tuple[int, int], anchors: Rows, positives: pa.Table, k: int, lowest: int, highest: int
) -> DataFrame:
    """The ``k`` best rows of other labels for each positive, within its part of the scores."""
    anchor_id, positive_id, positive = (positives.column(c).to_numpy() for c in ("anchor_id", "positive_id", "positive_score"))
    order = np.argsort(anchors.ids)
    anchor_of = order[np.searchsorted(anchors.ids, anchor_id, sorter=order)]
    least, most = -(-positive * lowest // 100), positive * highest // 100

    def search(runs: Iterator[Rows]) -> list:
        best = Best(len(positive), k)
        for run in runs:
            low, high = (b[anchor_of] for b in anchors.bounds(run))
            open_ = np.flatnonzero((high >= np.maximum(least, best.scores[:, -1])) & (low <= most))
            at, place = np.unique(anchor_of[open_], return_inverse=True)
            scores = anchors.vectors[at] @ run.vectors.T
            scores[anchors.labels[at, None] == run.labels] = -np.inf
            for start in range(0, len(open_), ANCHORS_AT_ONCE):
                some = open_[start : start + ANCHORS_AT_ONCE]
                theirs = scores[place[start : start + ANCHORS_AT_ONCE]]
                fits = (theirs >= np.maximum(least[some], best.scores[some, -1])[:, None]) & (theirs <= most[some, None])
                pair, row = np.nonzero(fits)
                best.add(some[pair], theirs[pair, row], run.ids[row])
        pair, row_id, score = best.found()
        return [anchor_id[pair], positive_id[pair], row_id, positive[pair], score]

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _search(rows, shape, schema, search)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Mine hard negatives for the anchors, the rows for which the SQL condition ``is_anchor`` on vec_id holds.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two rows. The first ``positives`` other rows of an anchor's label
    are its positives. For each of them the first ``negatives`` rows of other
    labels with ``lowest`` to ``highest`` percent of its score are returned:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Higher scores come first, then smaller ids.

    Rows with a null id, label or vector or with a component that is null or not
    finite take no part. Of rows that repeat a vec_id, the one with the least
    label and vector counts. Shorter vectors count as ended by zeros. Anchors
    without positives or fitting negatives give no rows. Other columns are not read.
    """
    rows, *shape = prepared(vectors, scale)
    chosen = rows.where(is_anchor)
    blocks = max(1, math.ceil(chosen.count() / ANCHORS_AT_ONCE))
    folder = new_folder(rows.sparkSession, "hard-negatives")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        anchors = Rows(part.toArrow(), *shape)
        best = find_positives(rows, shape, anchors, positives).toArrow()
        found = find_negatives(rows, shape, anchors, best, negatives, lowest, highest)
        found = found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        found.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(found.schema).parquet(folder)
