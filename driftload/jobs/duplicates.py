"""Jobs that compute content keys and detect duplicate messages."""

from pyspark.sql import DataFrame, SparkSession

from driftload.functions import message
from driftload.operators import dedupe
from driftload.operators.key_filter import KeyFilter
from driftload.operators.messages import filter_valid_messages, routed
from driftload.sources.scratch import new_scratch_path
from driftload.sources.snapshot import Snapshot


def content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid message's stable content key and a variant including the event type."""
    keyed_df = dedupe.with_content_key(
        filter_valid_messages(routed(Snapshot(spark, data_dir).feed()))
    )
    event_key = message.digest(message.key_text("sha_key2", "eventtype"))
    return keyed_df.select(
        "msg_seq", "sha_key2", "sha_key", event_key.alias("event_key")
    )


def content_keys_batch_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid message's legacy key over all of its entity's columns in the batch."""
    messages_df = routed(Snapshot(spark, data_dir).feed())
    keyed_df = dedupe.with_batch_wide_key(
        messages_df, ["batch_id", "entity"], "msg_seq"
    )
    return keyed_df.select("msg_seq", "key_count", "sha_key2", "sha_key")


def dedupe_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank duplicate payloads within each delivery batch and identify the record to keep."""
    return dedupe.rank_duplicates(Snapshot(spark, data_dir).feed())


def dedupe_against_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed messages already exist in their entity table and their first load date."""
    snapshot = Snapshot(spark, data_dir)
    stored_df = snapshot.entity_rows(["sha_key", "load_date"])
    return dedupe.check_against_stored(snapshot.feed(), stored_df)


def stored_key_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of each table's keys and use it alone to find possible duplicates."""
    snapshot = Snapshot(spark, data_dir)
    path = out_dir or new_scratch_path(spark, "key-filter")
    key_filter = KeyFilter.build(snapshot.entity_rows(["sha_key"]), path)
    keyed_df = dedupe.with_content_key(filter_valid_messages(routed(snapshot.feed())))
    return key_filter.screen(keyed_df.select("msg_seq", "entity", "sha_key"), "msg_seq")


def masked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events, such as deletes, that a load would drop as duplicates of another event type."""
    snapshot = Snapshot(spark, data_dir)
    stored_df = snapshot.entity_rows(["sha_key", "eventtype"])
    return dedupe.find_events_lost_to_dedupe(snapshot.feed(), stored_df)


def reformatted_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates the content key misses due to whitespace, key order, case or escaping."""
    return dedupe.find_reformatted_duplicates(Snapshot(spark, data_dir).feed())


def repeated_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate message IDs, whether redelivered or reused for different content."""
    return dedupe.find_duplicate_message_ids(
        Snapshot(spark, data_dir).feed(for_parsing=False)
    )
