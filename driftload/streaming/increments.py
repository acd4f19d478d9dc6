"""Idempotent processing of a stream in micro-batches (increments)."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftload.frames import from_records
from driftload.sources.folder import Folder, escape_glob
from driftload.sources.landing import UNLIMITED_FILE_AGE
from driftload.sources.snapshot import FEED_SCHEMA


def read_feed_stream(
    spark: SparkSession, input_path: str, max_bytes: int = 64 << 30
) -> DataFrame:
    """Read the queue feed as a stream of Parquet files arriving under ``input_path``."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxBytesPerTrigger=max_bytes,
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return reader.parquet(escape_glob(input_path))


def for_each_increment(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, increment_id)`` for each micro-batch.

    A replayed micro-batch keeps the same ID. With a trigger ``interval`` such as "1 minute", the
    query runs until stopped. Without one, it processes the available data and terminates, and the
    next start resumes from ``checkpoint_path``.
    """
    checkpoint_dir = Folder(stream_df.sparkSession, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.root)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


class IncrementTable:
    """An append-only Parquet table with one atomically committed directory per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, increment_id: str) -> None:
        """Append a micro-batch, unless a previous attempt already committed it."""
        if not self.folder.exists(increment_id):
            with self.folder.drafting(increment_id) as staging_path:
                df.write.parquet(staging_path)

    def parts(self) -> list[str]:
        """List the directories of all committed micro-batches."""
        return [self.folder.path(increment_id) for increment_id in self.folder.names()]

    def read(self, increment_id: str = "") -> DataFrame:
        """Read the whole table, or a single micro-batch if ``increment_id`` is given."""
        if not self.folder.exists(increment_id):
            return from_records(self.spark, [], self.schema)
        path = escape_glob(self.folder.path(increment_id))
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )
