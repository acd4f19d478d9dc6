"""Streaming hourly health metrics for the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.feed_health import hourly_health
from driftload.sources.keyed_table import KeyedTable
from driftload.streaming.feed_job import FeedJob

_HOUR_KEYS = ("hour_start", "entity")


class HourlyHealth(FeedJob):
    """Maintains a table of message, malformed payload and late arrival counts per hour and entity.

    The state store holds the running counts, one small row per hour and entity, and each
    micro-batch emits those it updated. There is no watermark, so late messages always count toward
    their hour. Spark keeps one state store per shuffle partition, so start the job in a session
    with few shuffle partitions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = KeyedTable(spark, f"{path}/counts", _get_latest_counts)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return hourly_health(feed_df)

    def apply(self, batch_df: DataFrame, increment_id: str) -> None:
        self.counts.merge(batch_df)

    def read(self) -> DataFrame:
        return self.counts.read()


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest counts per hour and entity: the maximum, since counts never decrease."""
    metric_cols = (column for column in counts.columns if column not in _HOUR_KEYS)
    return counts.groupBy(*_HOUR_KEYS).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
