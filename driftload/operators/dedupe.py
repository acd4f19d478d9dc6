"""Content keys and deduplication, both within a run and against stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload import names, settings
from driftload.frames import with_column_evaluated_once, is_small
from driftload.functions import message, payload
from driftload.operators.messages import filter_valid_messages, routed, with_parsed
from driftload.operators.skew import (
    SkewSafeWindow,
    salted_lookup_join,
    min_before,
    materialize_if_costly,
    rows_before,
)

CONTENT_KEY_COLUMNS = ["sha_key", "entity"]


def with_content_key(
    messages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``sha_key2`` (the entity, raw payload and any extra columns) and its hash ``sha_key``."""
    key_text = message.key_text("entity", "entitydata", *extra_columns)
    return messages.withColumns(
        {"sha_key2": key_text, "sha_key": message.digest(key_text)}
    )


def with_batch_wide_key(
    messages: DataFrame, batch_columns: Sequence[str], row_id_column: str
) -> DataFrame:
    """Return valid messages with the legacy key, a hash of all batch columns and the raw payload.

    A field present only in another message of the batch changes the key, so duplicates across
    batches are missed after schema drift. Kept for compatibility with tables that use this key.
    """
    keys_per_batch = (
        messages.select(*batch_columns, F.explode(payload.member_keys()).alias("key"))
        .distinct()
        .groupBy(*batch_columns)
        .agg(F.sort_array(F.collect_list("key")).alias("batch_keys"))
    )
    with_keys = salted_lookup_join(
        messages, materialize_if_costly(keys_per_batch), batch_columns, row_id_column
    )
    batch_keys = F.coalesce("batch_keys", F.array())
    column_values = F.transform(
        batch_keys, lambda key: F.coalesce(F.col("texts")[key], F.lit(""))
    )
    return (
        with_column_evaluated_once(with_keys, "texts", payload.values())
        .where(F.isnotnull("texts"))
        .withColumn("key_count", F.size(batch_keys))
        .withColumn("sha_key2", message.key_text(column_values, "entitydata"))
        .withColumn("sha_key", message.digest("sha_key2"))
        .drop("texts", "batch_keys")
    )


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``row_id``. It is stable only once the rows are materialized."""
    return rows.withColumn("row_id", F.monotonically_increasing_id())


def prune_stored_keys(
    stored: DataFrame, incoming: DataFrame, rows: int | None = None
) -> DataFrame:
    """Drop stored keys that cannot match ``incoming``, whose row count is ``rows``.

    A run is usually tiny compared to the tables. If its row count is within the broadcast limit,
    its key hashes are broadcast to filter the table scans. A larger run falls back to a shuffle
    join against all stored keys.
    """
    if is_small(stored) or not _can_broadcast(
        incoming, incoming.count() if rows is None else rows
    ):
        return stored
    key_hashes = F.broadcast(
        incoming.select(F.xxhash64("sha_key").alias("run_hash")).distinct()
    )
    return stored.join(
        key_hashes, F.xxhash64("sha_key") == F.col("run_hash"), "left_semi"
    )


def with_outcome(staged: DataFrame, stored: DataFrame, rows: int) -> DataFrame:
    """Add each staged row's ``outcome``, given the ``entity`` and ``sha_key`` pairs already stored.

    ``staged`` must be materialized and have ``sha_key`` and ``row_id`` columns; ``rows`` is its row
    count. The first occurrence of each content key is found by partial aggregation and joined back
    on its row id. This avoids skew, as a key's duplicates are never shuffled to a single task.
    """
    existing_keys = (
        prune_stored_keys(stored, staged, rows).groupBy(*CONTENT_KEY_COLUMNS).count()
    )
    first_occurrences = (
        staged.where(F.isnull("defect"))
        .groupBy(*CONTENT_KEY_COLUMNS)
        .agg(F.min_by("row_id", "position").alias("row_id"))
        .join(existing_keys, CONTENT_KEY_COLUMNS, "left")
        .select("row_id", F.isnotnull("count").alias("is_stored"))
    )
    if _can_broadcast(staged, rows):
        first_occurrences = F.broadcast(first_occurrences)
    outcome = (
        F.when(F.isnotnull("defect"), F.col("defect"))
        .when(F.isnull("is_stored"), names.DUP_BATCH)
        .when(F.col("is_stored"), names.DUP_TABLE)
        .otherwise(names.LOADED)
    )
    classified = staged.join(first_occurrences, "row_id", "left").withColumn(
        "outcome", outcome
    )
    return classified.drop("is_stored")


def _can_broadcast(messages: DataFrame, rows: int) -> bool:
    return rows <= settings.BROADCAST_KEYS.of(messages.sparkSession)


def rank_duplicates(feed: DataFrame) -> DataFrame:
    """Rank messages that share a content key within a delivery batch, and identify the one kept."""
    window = SkewSafeWindow(["content", "batch_id"], ["msg_seq"])
    content_hash = F.unhex(message.content_key()).alias("content")
    hashed_messages = materialize_if_costly(
        filter_valid_messages(routed(feed)).select(
            "msg_seq", "batch_id", "entity", content_hash
        )
    )
    ranked = window.scan(
        window.slice(hashed_messages),
        earlier=rows_before(),
        first_seq=min_before(F.col("msg_seq")),
    )
    return ranked.select(
        "msg_seq",
        "batch_id",
        "entity",
        (F.col("earlier") + 1).alias("copy_no"),
        F.coalesce("first_seq", "msg_seq").alias("kept_seq"),
    )


def check_against_stored(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether each valid message's key is in its entity table, and its first load date."""
    incoming = materialize_if_costly(
        with_content_key(filter_valid_messages(routed(feed))).select(
            "msg_seq", *CONTENT_KEY_COLUMNS
        )
    )
    first_loads = (
        prune_stored_keys(stored, incoming)
        .groupBy(*CONTENT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("load_date").alias("first_load_date"),
        )
    )
    is_stored = F.isnotnull("stored_rows").alias("is_stored")
    return salted_lookup_join(
        incoming, first_loads, CONTENT_KEY_COLUMNS, "msg_seq"
    ).select("msg_seq", "entity", "sha_key", is_stored, "first_load_date")


def find_events_lost_to_dedupe(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return, per content key, the incoming event types that would have no row after a load.

    The content key ignores the event type, so a delete with the same payload as the last update is
    quarantined as a duplicate, and the deleted instance still appears active.
    """
    event_type = F.lower("eventtype").alias("eventtype")
    incoming_events = materialize_if_costly(
        with_content_key(filter_valid_messages(routed(feed))).select(
            *CONTENT_KEY_COLUMNS, event_type, "msg_seq"
        )
    )
    stored_events = prune_stored_keys(stored, incoming_events).select(
        *CONTENT_KEY_COLUMNS, event_type
    )
    event_stats = (
        incoming_events.unionByName(stored_events, allowMissingColumns=True)
        .groupBy(*CONTENT_KEY_COLUMNS, "eventtype")
        .agg(
            F.count("msg_seq").alias("messages"),
            F.min("msg_seq").alias("first_seq"),
            F.bool_or(F.isnull("msg_seq")).alias("is_stored"),
        )
    )
    key_window = Window.partitionBy(*CONTENT_KEY_COLUMNS)
    is_later_event = F.col("first_seq") > F.min("first_seq").over(key_window)
    return (
        event_stats.withColumn(
            "is_copy", F.max("is_stored").over(key_window) | is_later_event
        )
        .where(F.col("is_copy") & ~F.col("is_stored") & F.isnotnull("eventtype"))
        .select("entity", "sha_key", "eventtype", "messages", "first_seq")
    )


def find_reformatted_duplicates(feed: DataFrame) -> DataFrame:
    """Return messages whose payloads have the same keys and values but different serializations."""
    canonical_json = F.to_json(F.map_from_entries(F.sort_array(F.map_entries("texts"))))
    digests = materialize_if_costly(
        with_parsed(routed(feed), "texts", payload.values()).select(
            "msg_seq",
            "entity",
            message.fingerprint(canonical_json).alias("meaning"),
            message.fingerprint("entitydata").alias("spelling"),
        )
    )
    duplicate_groups = (
        digests.groupBy("meaning", "entity")
        .agg(
            F.min("msg_seq").alias("first_seq"),
            F.count("*").alias("group_size"),
            F.count_distinct("spelling").alias("spellings"),
        )
        .where(F.col("spellings") > 1)
    )
    return salted_lookup_join(
        digests, duplicate_groups, ["meaning", "entity"], "msg_seq", "inner"
    ).select("msg_seq", "entity", "first_seq", "group_size", "spellings")


def find_duplicate_message_ids(feed: DataFrame) -> DataFrame:
    """Return message ids delivered more than once; ``contents`` above 1 means an id was reused."""
    content_key = F.struct(
        F.lower("entitylogicalname"), message.fingerprint("entitydata")
    )
    return (
        feed.where(F.isnotnull("messageid"))
        .groupBy("messageid")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct(content_key).alias("contents"),
            F.min("msg_seq").alias("first_seq"),
            F.max("msg_seq").alias("last_seq"),
        )
        .where(F.col("deliveries") > 1)
    )
