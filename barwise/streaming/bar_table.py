"""The bar table kept current from a stream of vendor fetches.

Each micro-batch is applied to the stored table, which writes in proportion to the
news. A batch that is replayed after a failure brings no news, so nothing is
applied twice. The stream's own checkpoint records its progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barwise.schemas import BAR_FETCHES
from barwise.sources.bar_table import BarTable


def fetch_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Vendor fetches landing in ``source`` as a stream, with the fixed fetch schema."""
    reader = spark.readStream.schema(BAR_FETCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_bar_upsert(
    spark: SparkSession,
    source: str,
    table: BarTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that upserts the fetches landing in ``source`` into ``table``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running.  Restarting with the same ``checkpoint`` resumes
    after the last finished batch.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    writer = (
        fetch_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
