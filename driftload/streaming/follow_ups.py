"""Streaming interval join between create events and the linked create events that follow them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions import message, payload, times
from driftload.operators.messages import routed, with_parsed
from driftload.operators.skew import two_sided_salted_join
from driftload.streaming.feed_job import FeedJob
from driftload.streaming.increments import IncrementTable

_CREATES_SCHEMA = (
    "increment string, is_first boolean, seq bigint, id string, time decimal(20,6)"
)
_MATCHES_SCHEMA = "first_seq bigint, second_seq bigint, id string, wait_seconds bigint"


class FollowUpJoin(FeedJob):
    """Joins create events of entity ``first`` to those of ``second`` on its ``foreign_key``.

    Either side may arrive first, with unbounded delay. Each side's new rows in a micro-batch are
    joined with all rows of the other side that are close in event time. The join key is the ID
    plus a time bucket ``max_seconds`` wide, so rows far apart are never compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first: str,
        second: str,
        foreign_key: str,
        max_seconds: int,
    ):
        super().__init__(spark, path)
        self.first = first
        self.second = second
        self.link = foreign_key
        self.max_seconds = max_seconds
        self.creates = IncrementTable(spark, f"{path}/creates", _CREATES_SCHEMA)
        self.matches = IncrementTable(spark, f"{path}/matches", _MATCHES_SCHEMA)

    def apply(self, batch_df: DataFrame, increment_id: str) -> None:
        self.creates.append(self._route(batch_df, increment_id), increment_id)
        new_df = self.creates.read(increment_id)
        min_time, max_time = new_df.select(F.min("time"), F.max("time")).first()
        if min_time is None:
            return
        in_window = F.col("time").between(
            min_time - self.max_seconds, max_time + self.max_seconds
        )
        window_df = self.creates.read().where(in_window)
        prior_df = window_df.where(F.col("increment") != increment_id)
        self.matches.append(
            self._pairs(new_df, window_df).union(self._pairs(prior_df, new_df)),
            increment_id,
        )

    def read(self) -> DataFrame:
        """Return all matches so far, plus a null-padded row for each unmatched ``first`` event."""
        matches_df = self.matches.read()
        first_df = (
            self.creates.read()
            .where("is_first")
            .select(F.col("seq").alias("first_seq"), "id")
        )
        unmatched_df = first_df.join(
            matches_df.select("first_seq").distinct(), "first_seq", "left_anti"
        )
        return matches_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _route(self, batch_df: DataFrame, increment_id: str) -> DataFrame:
        is_first = F.col("entity") == self.first
        join_key = F.when(is_first, F.col("primaryentityid")).otherwise(
            F.col("links")[self.link]
        )
        creates_df = routed(
            batch_df.where(message.is_event("create")), self.first, self.second
        )
        return (
            with_parsed(creates_df, "links", payload.strings(self.link))
            .select(
                F.lit(increment_id).alias("increment"),
                is_first.alias("is_first"),
                F.col("msg_seq").alias("seq"),
                join_key.alias("id"),
                times.seconds_between(times.epoch(), message.changed_at()).alias(
                    "time"
                ),
            )
            .where(F.isnotnull("id"))
        )

    def _pairs(self, first_df: DataFrame, second_df: DataFrame) -> DataFrame:
        time_bucket = F.floor(F.col("time") / self.max_seconds).cast("bigint")
        first_df = (
            first_df.where("is_first")
            .select(
                "id", F.explode(F.array(time_bucket, time_bucket + 1)), "seq", "time"
            )
            .toDF("id", "slot", "first_seq", "since")
        )
        second_df = second_df.where(~F.col("is_first")).select(
            "id", time_bucket.alias("slot"), F.col("seq").alias("second_seq"), "time"
        )
        wait_seconds = F.col("time") - F.col("since")
        return (
            two_sided_salted_join(
                first_df, second_df, ["id", "slot"], "first_seq", "second_seq"
            )
            .where(wait_seconds.between(0, self.max_seconds))
            .select(
                "first_seq",
                "second_seq",
                "id",
                wait_seconds.cast("bigint").alias("wait_seconds"),
            )
        )
