"""Base class for streaming jobs that consume the queue feed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftload.streaming.increments import for_each_increment


class FeedJob(ABC):
    """A job that stores its tables and checkpoint under ``path`` and keeps no in-memory state.

    A new instance with the same path resumes where the previous one stopped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a streaming DataFrame with the feed schema."""
        checkpoint_path = f"{self.path}/progress"
        stream_df = self.prepare(feed_df)
        return for_each_increment(
            stream_df, self.apply, checkpoint_path, interval, self.output_mode
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return feed_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, increment_id: str) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""
