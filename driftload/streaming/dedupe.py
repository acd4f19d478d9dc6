"""Exactly-once deduplication of the streaming feed by content key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.frames import collect_metadata, map_in_parallel, union_all
from driftload.functions import message
from driftload.names import entity_table_name, shorten_name
from driftload.operators.dedupe import CONTENT_KEY_COLUMNS, prune_stored_keys
from driftload.operators.messages import filter_valid_messages, routed
from driftload.sources.key_index import KeyIndex
from driftload.sources.snapshot import FEED_SCHEMA
from driftload.sources.tables import ParquetTables
from driftload.streaming.feed_job import FeedJob
from driftload.streaming.increments import IncrementTable


class StreamingDeduplicator(FeedJob):
    """Appends valid messages whose content has not already been stored or emitted.

    The output table doubles as the deduplication state, so duplicates are dropped however late
    they arrive. Lookups in large tables use a key index maintained alongside the output.
    """

    def __init__(self, stored_tables: ParquetTables, path: str):
        super().__init__(stored_tables.spark, path)
        self.stored = stored_tables
        schema = f"{FEED_SCHEMA}, entity string, sha_key string"
        self.passed = IncrementTable(self.spark, f"{path}/passed", schema)

    def apply(self, batch_df: DataFrame, increment_id: str) -> None:
        keyed_df = routed(batch_df).withColumn("sha_key", message.content_key())
        deduped_df = (
            filter_valid_messages(keyed_df)
            .groupBy(*CONTENT_KEY_COLUMNS)
            .agg(F.min_by(F.struct(*batch_df.columns), "msg_seq").alias("first"))
        )
        row_counts = dict(
            collect_metadata(keyed_df.groupBy("entity").count(), "entities")
        )

        def get_stored_keys(entity: str) -> DataFrame:
            table = entity_table_name(entity)
            entity_df = keyed_df.where(F.col("entity") == entity)
            keys_df = self._known(
                table, self.stored.parts(table), entity_df, row_counts[entity]
            )
            return keys_df.withColumn("entity", F.lit(entity))

        stored_key_dfs = map_in_parallel(self.spark, get_stored_keys, row_counts)
        total_rows = sum(row_counts.values())
        emitted_df = self._known("passed", self.passed.parts(), keyed_df, total_rows)
        new_df = deduped_df.join(
            prune_stored_keys(emitted_df, keyed_df, total_rows), "sha_key", "left_anti"
        )
        if stored_key_dfs:
            existing_df = prune_stored_keys(
                union_all(stored_key_dfs), keyed_df, total_rows
            ).distinct()
            new_df = new_df.join(existing_df, CONTENT_KEY_COLUMNS, "left_anti")
        self.passed.append(new_df.select("first.*", "entity", "sha_key"), increment_id)

    def read(self) -> DataFrame:
        return self.passed.read()

    def _known(
        self, table: str, parts: list[str], lookup_df: DataFrame, row_count: int
    ) -> DataFrame:
        index = KeyIndex(self.spark, f"{self.path}/keys/{shorten_name(table)}", parts)
        index.catch_up()
        return index.candidates(lookup_df, row_count)
