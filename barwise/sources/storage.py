"""Where jobs keep their outputs, and tables that are changed in parts.

Job outputs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  The library never invents
a machine-local folder: a session without a checkpoint folder is an error.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, the same for every session that names it.

    A context checkpoints into a new folder of its own below the one that was
    set, so outputs that must outlive it are kept beside that folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and (own := spark.sparkContext.getCheckpointDir()):
        root = own.rstrip("/").rpartition("/")[0]
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def files_key(spark: SparkSession, root: str, tables: Sequence[str], *parameters: object) -> str:
    """A key that changes with any input file of the tables and with any parameter.

    Path, size and modification time of every file are summed up; no file is read.
    """
    paths = [f"{root.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
    ).first()
    return hashlib.sha1("|".join(map(str, [root.rstrip("/"), *found, *parameters])).encode()).hexdigest()[:16]


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable output path for a job under the shared folder."""
    return "/".join([shared_root(spark), "barwise", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new output path for one run of a job, so no later run changes what its result reads."""
    return job_path(spark, *parts, f"run={time.time_ns()}")


def input_scope(root: str) -> str:
    """A short stable folder name for the tables of one input folder.

    Stateful tables (upserted across runs) live under it, so two input
    folders never merge into each other's state.
    """
    return "in-" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable parquet dataset."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class PartedTable:
    """A stored table in parts, of which a change rewrites only those it touches.

    ``part`` declares the column that tells the parts apart, such as ``month date``.
    The new content of all touched parts is written beside the table before
    it takes the place of the old one. If a run ends in between, ``recover``
    finishes the change, so nothing stored is lost. ``in_order`` says that rows
    given to ``rewrite`` come in ranges of their part and need not be shuffled into them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: str, in_order: bool = False):
        self.spark, self.root, self.part, self.in_order = spark, root.rstrip("/"), part.split()[0], in_order
        self.schema = T.StructType([*schema.fields, *T.StructType.fromDDL(part).fields])

    def read(self) -> DataFrame:
        """All rows, with the column of their part."""
        if not path_exists(self.spark, f"{self.root}/rows"):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/rows")
        return rows.where(F.col(self.schema[0].name).isNotNull())

    def add(self, rows: DataFrame) -> None:
        """Store ``rows`` beside those of their parts. If a run ends in between, some of them may be stored."""
        rows.select(self.schema.names).write.mode("append").partitionBy(self.part).parquet(f"{self.root}/rows")

    def rewrite(self, rows: DataFrame, parts: list) -> None:
        """Make ``rows`` the whole content of ``parts``, the values of the parts that change.

        The first column of a row must not be null.
        """
        # An overwrite leaves parts alone that get no row, so each gets one that reads leave out.
        holders = self.spark.createDataFrame([(p,) for p in parts], T.StructType([self.schema[self.part]]))
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema[:-1]]
        content = rows.select(self.schema.names).unionByName(holders.select(*empty, self.part))
        content.write.mode("overwrite").parquet(f"{self.root}/change")
        self._mark(True)
        self._put_in_place()

    def recover(self) -> None:
        """Finish a change that an earlier run left half in place. Call this before reading what to change."""
        marks = f"{self.root}/unfinished"
        if path_exists(self.spark, marks) and not self.spark.read.parquet(marks).where("unfinished").isEmpty():
            self._put_in_place()

    def _mark(self, unfinished: bool) -> None:
        mark = self.spark.range(1).select(F.lit(unfinished).alias("unfinished"))
        mark.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/unfinished")

    def _put_in_place(self) -> None:
        # Ranges keep small parts in one file each and share a large one among tasks.
        order = [self.part, *self.schema.names[:2]]
        change = self.spark.read.schema(self.schema).parquet(f"{self.root}/change")
        (
            (change if self.in_order else change.repartitionByRange(*order))
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.part)
            .parquet(f"{self.root}/rows")
        )
        self._mark(False)


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing what it holds, and return the rows read back lazily.

    The read-back uses the frame's own schema, so partition values are never
    type-inferred.
    """
    # Rows of one partition value go to one task, so each value is one file
    # rather than one file per task that happened to hold it.
    rows = df.repartition(partition_by) if partition_by else df
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class StageRun:
    """Output paths and the stage log of one refresh run under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, stage: str) -> str:
        return f"{self.base}/{stage}"

    def finished(self) -> set[str]:
        log = f"{self.base}/_stages"
        if not path_exists(self.spark, log):
            return set()
        return {r["stage"] for r in self.spark.read.parquet(log).select("stage").distinct().collect()}

    def read(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage))

    def run(self, stage: str, build: Callable[[], DataFrame], done: set[str]) -> DataFrame:
        """Write the stage unless it is recorded as finished; return its output."""
        if stage not in done:
            build().write.mode("overwrite").parquet(self.path(stage))
            self.spark.createDataFrame([(stage,)], "stage string").write.mode("append").parquet(
                f"{self.base}/_stages"
            )
        return self.read(stage)
