"""Current-state table holding the highest known version of every CRM instance.

The table is bootstrapped from the warehouse and updated incrementally from the feed. Conflict
resolution depends only on the candidate rows, so merges are idempotent and unaffected by arrival
order or redelivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import union_all
from driftload.functions import message, payload
from driftload.functions.columns import column_map
from driftload.operators.dedupe import with_content_key
from driftload.operators.history import VERSION_KEY
from driftload.operators.messages import INSTANCE_KEYS, routed, with_parsed
from driftload.sources.keyed_table import KeyedTable
from driftload.sources.tables import Tables


class CurrentState:
    """One row per instance: ``version``, ``sha_key``, ``is_deleted`` and its ``attributes``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _winners)

    def start_from(self, tables: Tables) -> None:
        """Bootstrap the state by upserting the rows of all entity tables."""
        entity_dfs = [
            tables.read(table).select(
                F.lit(names.entity_from_table_name(table)).alias("entity"),
                "primaryentityid",
                "eventtype",
                "sha_key",
                column_map(schema.payload_columns).alias("attributes"),
            )
            for table, schema in tables.entity_schemas().items()
        ]
        if entity_dfs:
            self.table.merge(
                _to_state_candidates(union_all(entity_dfs), is_stored=True)
            )

    def merge_feed(self, feed: DataFrame) -> None:
        """Upsert the valid messages from an incremental feed batch."""
        messages = with_parsed(routed(feed), "attributes", payload.column_values())
        self.table.merge(
            _to_state_candidates(with_content_key(messages), is_stored=False)
        )

    def read(self) -> DataFrame:
        """Return the table with a ``merge_action`` column showing the feed's effect on each row."""
        action = (
            F.when(F.col("is_stored"), "kept")
            .when(F.col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return (
            self.table.read()
            .withColumn("merge_action", action)
            .drop("is_stored", "was_stored")
        )


def _to_state_candidates(df: DataFrame, is_stored: bool) -> DataFrame:
    return df.select(
        *INSTANCE_KEYS,
        message.version(F.col("attributes")[VERSION_KEY]).alias("version"),
        "sha_key",
        message.is_event("delete").alias("is_deleted"),
        "attributes",
        F.lit(is_stored).alias("is_stored"),
        F.lit(is_stored).alias("was_stored"),
    ).dropna(subset=["primaryentityid", "version"])


def _winners(candidates: DataFrame) -> DataFrame:
    """Select each instance's highest version; ties prefer stored rows, deletes, then lowest key."""
    sort_key = F.struct(
        -F.col("version"), ~F.col("is_stored"), ~F.col("is_deleted"), "sha_key"
    )
    row = F.struct("version", "sha_key", "is_deleted", "attributes", "is_stored")
    return (
        candidates.groupBy(*INSTANCE_KEYS)
        .agg(
            F.min_by(row, sort_key).alias("winner"),
            F.bool_or("was_stored").alias("was_stored"),
        )
        .select("entity", "primaryentityid", "winner.*", "was_stored")
    )
