"""Maintain the latest message for each CRM instance from the streaming feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.messages import (
    CHANGE_ORDER,
    INSTANCE_KEYS,
    get_change_events,
    filter_valid_messages,
)
from driftload.sources.keyed_table import KeyedTable
from driftload.streaming.feed_job import FeedJob


class LatestMessages(FeedJob):
    """Applies upserts and deletes in change order rather than arrival order.

    A delete drops the payload and leaves a tombstone that keeps its position in that order.
    Tombstones are hidden from readers and prevent an older, late-arriving message from restoring
    the deleted instance.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/instances", _get_latest_messages)

    def apply(self, batch_df: DataFrame, increment_id: str) -> None:
        entitydata = F.when(~F.col("is_delete"), F.col("entitydata")).alias(
            "entitydata"
        )
        self.table.merge(
            filter_valid_messages(get_change_events(batch_df)).select(
                *INSTANCE_KEYS, *CHANGE_ORDER, entitydata
            )
        )

    def read(self) -> DataFrame:
        active_df = self.table.read().where(F.isnotnull("entitydata"))
        return active_df.select(
            "entity", "primaryentityid", "msg_seq", "changed_at", "entitydata"
        )


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*CHANGE_ORDER, "entitydata")).alias("last")
    return messages.groupBy(*INSTANCE_KEYS).agg(latest).select(*INSTANCE_KEYS, "last.*")
