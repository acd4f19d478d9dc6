"""Base views of the queue feed, shared by the other operators.

A message is *routed* if it has an entity, and *valid* if its payload is also a single JSON object.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.frames import with_column_evaluated_once
from driftload.functions import json_text, message, payload
from driftload.functions.columns import matches

# An instance is a single CRM record. Its ID comes first because that order sorts fastest.
INSTANCE_KEYS = ["primaryentityid", "entity"]
CHANGE_ORDER = ["changed_at", "msg_seq"]


def routed(feed: DataFrame, *entities: str) -> DataFrame:
    """Add ``entity`` and filter to the given entities, or to all routed messages by default."""
    entity_filter = (
        F.col("entity").isin(*entities) if entities else F.isnotnull("entity")
    )
    return feed.withColumn("entity", message.entity()).where(entity_filter)


def get_change_events(feed: DataFrame, *entities: str) -> DataFrame:
    """Return routed messages that have an instance ID, adding ``changed_at`` and ``is_delete``."""
    return routed(feed.where(F.isnotnull("primaryentityid")), *entities).withColumns(
        {"changed_at": message.changed_at(), "is_delete": message.is_event("delete")}
    )


def with_parsed(messages: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column parsed from the payload and drop the messages where it is null."""
    return with_column_evaluated_once(messages, name, parse_expr).where(
        F.isnotnull(name)
    )


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Filter routed messages to the valid ones, for callers that need no payload fields."""
    flagged_df = with_column_evaluated_once(messages, "is_good", payload.is_object())
    return flagged_df.where("is_good").drop("is_good")


def explode_payload_values(messages: DataFrame) -> DataFrame:
    """Return one row per valid message and ``payload_key``, with its ``value_text``."""
    values = F.explode(payload.values()).alias("payload_key", "value_text")
    return messages.select("*", values)


def split_into_increments(feed: DataFrame, num_increments: int) -> list[DataFrame]:
    """Split the feed into consecutive ``batch_id`` ranges for an incremental backfill."""
    min_id, max_id = feed.select(F.min("batch_id"), F.max("batch_id")).first()
    if min_id is None:
        return [feed]
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_increments
        for i in range(num_increments + 1)
    ]
    return [
        feed.where(F.col("batch_id").between(low, high - 1))
        for low, high in pairwise(bounds)
    ]


def classify_payloads(feed: DataFrame) -> DataFrame:
    """Return each payload's ``verdict``: object, not_object, malformed, or missing if blank."""
    text = F.col("entitydata")
    classification = (
        F.when(payload.is_object(), "object")
        .when(text.isNull() | matches(text, r"[ \t\r\n]*"), "missing")
        .when(json_text.is_value(text), "not_object")
        .otherwise("malformed")
    )
    return feed.select("msg_seq", classification.alias("verdict"))
