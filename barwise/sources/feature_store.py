"""The stored indicator rows of all series, extended and corrected in place.

The store is one Parquet table partitioned by year and by a hash of the series
name. A change rewrites the partitions that hold its rows and no others, with
Spark's dynamic partition overwrite, so its cost follows the change and not the
length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.schemas import FEATURE_COLUMNS, FEATURES
from barwise.sources.storage import materialize, path_exists, run_path

PARTITION = ["year", "bucket"]


class FeatureStore:
    """Indicator rows keyed by series and date under ``path``.

    ``buckets`` is the number of parts that each year's series are dealt to. It
    must stay the same for as long as the store exists.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _placed(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("index_name"), F.lit(self.buckets)).cast("int")
        columns = [F.col(c).cast(FEATURES[c].dataType).alias(c) for c in FEATURE_COLUMNS]
        return rows.select(*columns, F.year("date").alias("year"), bucket.alias("bucket"))

    def _stored(self) -> DataFrame:
        schema = f"{FEATURES.toDDL()}, year int, bucket int"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).where("index_name is not null")

    def read(self) -> DataFrame:
        """All stored rows as they stand."""
        return self._stored().select(*FEATURE_COLUMNS)

    def replace(self, rows: DataFrame, since: DataFrame) -> None:
        """Put ``rows`` in the place of what is stored for their series from a date on.

        ``since`` has one row per series that changes: index_name and first_date.
        Its stored rows from that date on go, also where ``rows`` has nothing in
        their place; ``rows`` must hold no others. A store that exists reads them
        more than once, so give it rows that are stored elsewhere. Doing this
        again with the same arguments changes nothing, so a run that was stopped
        half-way can be repeated.
        """
        new = self._placed(rows)
        if not path_exists(self.spark, self.path):
            self._overwrite(new)
            return
        # With a known size, a short list of series is broadcast and the store is not shuffled to meet it.
        since = materialize(since.select("index_name", "first_date"), run_path(self.spark, "feature_changes", "series"))
        marked = self._stored().join(since, "index_name", "left")
        old = F.coalesce(F.col("date") >= F.col("first_date"), F.lit(False))
        # At most one row for each partition of the store.
        touched = new.select(*PARTITION).unionByName(marked.where(old).select(*PARTITION)).distinct()
        touched = materialize(touched, run_path(self.spark, "feature_changes", "parts"))
        kept = marked.where(~old).drop("first_date").join(touched, PARTITION, "left_semi")
        # An overwrite leaves partitions alone that get no row, so each gets one without a series.
        holders = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FEATURES], *PARTITION)
        self._overwrite(kept.select(new.columns).unionByName(new).unionByName(holders))

    def _overwrite(self, content: DataFrame) -> None:
        """Make ``content`` all that its partitions hold. It may read the store: files change places after all is written."""
        (
            content.repartition(*PARTITION)
            .sortWithinPartitions(*PARTITION, "index_name", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION)
            .parquet(self.path)
        )
