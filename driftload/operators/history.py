"""Reconstruct the history of each CRM instance from its change messages.

The feed can be heavily skewed towards a single instance, so all order-dependent logic uses a
:class:`~driftload.operators.skew.SkewSafeWindow`, and everything else uses partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions import message, payload
from driftload.functions.columns import cache_expression, let, struct_of
from driftload.names import FALSE_TEXT, NULL_TEXT, TRUE_TEXT
from driftload.operators.messages import (
    CHANGE_ORDER,
    INSTANCE_KEYS,
    get_change_events,
    filter_valid_messages,
    routed,
    with_parsed,
    explode_payload_values,
)
from driftload.operators.skew import (
    SkewSafeWindow,
    next_value,
    last_non_null_before,
    materialize_if_costly,
    scan_in_order,
    sum_before,
)

VERSION_KEY = "versionnumber"

# Keys that change in every message, and values too common to indicate a key rename.
BOOKKEEPING_KEYS = ("modifiedon", VERSION_KEY)
_COMMON_TEXTS = ("", NULL_TEXT, TRUE_TEXT, FALSE_TEXT)

_INSTANCE_TIMELINE = SkewSafeWindow(INSTANCE_KEYS, CHANGE_ORDER)


def build_validity_intervals(feed: DataFrame) -> DataFrame:
    """Return one row per instance version with its payload and validity interval (SCD Type 2).

    Consecutive duplicate messages do not start a new version, and a delete closes the current one.
    The windows compare payload digests, and the full payloads are joined back at the end.
    """
    digest = message.fingerprint("entitydata").alias("digest")
    valid_events = filter_valid_messages(get_change_events(feed))
    hashed = materialize_if_costly(
        valid_events.select(*INSTANCE_KEYS, *CHANGE_ORDER, "is_delete", digest)
    )
    state = F.struct("is_delete", "digest")
    is_upsert = ~F.col("is_delete")
    with_previous = _INSTANCE_TIMELINE.scan(
        _INSTANCE_TIMELINE.slice(hashed), before=last_non_null_before(state)
    )
    changes = _INSTANCE_TIMELINE.scan(
        with_previous.where(~F.col("before").eqNullSafe(state)),
        versions=sum_before(is_upsert.cast("int")),
        after=next_value(F.struct("changed_at", "is_delete")),
    )
    ended_by = (
        F.when(F.isnull("after"), "open")
        .when(F.col("after.is_delete"), "delete")
        .otherwise("change")
    )
    versions = changes.where(is_upsert).join(
        feed.select("msg_seq", "entitydata"), "msg_seq"
    )
    return versions.select(
        "msg_seq",
        "entity",
        "primaryentityid",
        (F.col("versions") + 1).alias("version_no"),
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
        ended_by.alias("ended_by"),
        "entitydata",
    )


def merge_latest_attributes(feed: DataFrame) -> DataFrame:
    """Return the latest value per instance and key, using only changes after the last delete."""
    sort_key = F.struct(*CHANGE_ORDER).alias("place")
    latest = (
        explode_payload_values(get_change_events(feed))
        .groupBy(*INSTANCE_KEYS, "payload_key")
        .agg(F.max(F.struct(sort_key, "value_text")).alias("latest"))
    )
    deletes = (
        filter_valid_messages(get_change_events(feed).where("is_delete"))
        .groupBy(*INSTANCE_KEYS)
        .agg(F.max(sort_key).alias("last_delete"))
    )
    return (
        latest.join(deletes, INSTANCE_KEYS, "left")
        .where(F.isnull("last_delete") | (F.col("latest.place") > F.col("last_delete")))
        .select(
            "entity",
            "primaryentityid",
            "payload_key",
            "latest.value_text",
            "latest.place.msg_seq",
        )
    )


def find_changed_attributes(
    feed: DataFrame, ignored_keys: Sequence[str] = BOOKKEEPING_KEYS
) -> DataFrame:
    """Return each value that differs from the previous value for the same instance and key."""
    values = explode_payload_values(
        _INSTANCE_TIMELINE.slice(get_change_events(feed))
    ).where(~F.col("payload_key").isin(*ignored_keys))
    with_previous = _INSTANCE_TIMELINE.scan(
        values,
        ["payload_key"],
        before=last_non_null_before(F.struct("msg_seq", "value_text")),
    )
    return with_previous.where(
        F.col("before.value_text") != F.col("value_text")
    ).select(
        "msg_seq",
        "payload_key",
        "entity",
        "primaryentityid",
        F.col("before.msg_seq").alias("previous_seq"),
        F.col("before.value_text").alias("old_value"),
        F.col("value_text").alias("new_value"),
    )


def detect_key_renames(feed: DataFrame) -> DataFrame:
    """Detect likely renames: key pairs where values move more often in one direction.

    A value *moves* when, between consecutive messages of an instance, its key is removed and the
    same value appears under a newly added key.
    """
    messages = with_parsed(
        _INSTANCE_TIMELINE.slice(get_change_events(feed)), "texts", payload.values()
    )
    source = F.col("source")
    target = F.col("target")
    is_forward = F.col("ahead")
    both_directions = F.array(
        struct_of(old_key=source, new_key=target, ahead=True),
        struct_of(old_key=target, new_key=source, ahead=False),
    )
    return (
        _INSTANCE_TIMELINE.scan(messages, before=last_non_null_before(F.col("texts")))
        .where(F.map_keys("before") != F.map_keys("texts"))
        .select(*INSTANCE_KEYS, F.inline(_value_moves()))
        .select(*INSTANCE_KEYS, F.inline(both_directions))
        .groupBy("entity", "old_key", "new_key")
        .agg(
            F.count_if(is_forward).alias("moves"),
            F.count_if(~is_forward).alias("back_moves"),
            F.count_distinct(F.when(is_forward, F.col("primaryentityid"))).alias(
                "instances"
            ),
        )
        .where(F.col("moves") > F.col("back_moves"))
    )


@cache_expression
def _value_moves() -> Column:
    """Return ``(source, target)`` key pairs for values moved between ``before`` and ``texts``."""
    previous = F.col("before")
    current = F.col("texts")

    def subtract_by_key(value_map: Column, other_map: Column) -> Column:
        keys = F.array_except(F.map_keys(value_map), F.map_keys(other_map))
        entries = F.transform(keys, lambda key: struct_of(key=key, text=value_map[key]))
        return F.filter(entries, lambda entry: ~entry["text"].isin(*_COMMON_TEXTS))

    def match_by_value(old: Column, added_entries: Column) -> Column:
        matches = F.filter(added_entries, lambda new: new["text"] == old["text"])
        return F.transform(
            matches, lambda new: struct_of(source=old["key"], target=new["key"])
        )

    def find_moves(added_entries: Column) -> Column:
        moves_per_key = F.transform(
            subtract_by_key(previous, current),
            lambda old: match_by_value(old, added_entries),
        )
        return F.when(F.size(added_entries) > 0, F.flatten(moves_per_key))

    return let(subtract_by_key(current, previous), find_moves)


def find_version_gaps(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the version number ranges missing from both the feed and the stored rows."""
    incoming = with_parsed(
        get_change_events(feed), VERSION_KEY, payload.value(VERSION_KEY)
    )
    versions = materialize_if_costly(
        incoming.select(*INSTANCE_KEYS, VERSION_KEY)
        .union(stored.select(*INSTANCE_KEYS, VERSION_KEY))
        .select(*INSTANCE_KEYS, message.version(F.col(VERSION_KEY)).alias("version"))
        .dropna()
        .distinct()
    )
    version = F.col("version")
    previous_version = F.col("before")
    return (
        scan_in_order(
            versions, INSTANCE_KEYS, ["version"], before=last_non_null_before(version)
        )
        .where(version - previous_version > 1)
        .select(
            "entity",
            "primaryentityid",
            (previous_version + 1).alias("missing_from"),
            (version - 1).alias("missing_to"),
        )
    )


def find_version_conflicts(feed: DataFrame) -> DataFrame:
    """Return instance versions that have more than one distinct payload text."""
    incoming = with_parsed(
        get_change_events(feed),
        "version",
        let(payload.value(VERSION_KEY), message.version),
    )
    return (
        incoming.groupBy("entity", "primaryentityid", "version")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(message.fingerprint("entitydata")).alias("payloads"),
            F.min("msg_seq").alias("first_seq"),
        )
        .where(F.col("payloads") > 1)
    )


def join_as_of(
    feed: DataFrame, entity: str, foreign_key: str, target_entity: str, attribute: str
) -> DataFrame:
    """As-of join ``entity`` messages to an ``attribute`` of ``target_entity`` on ``foreign_key``.

    Each message gets the value in effect at its change time. Both sides are unioned into one
    ordered sequence per target, so the cost is linear no matter how often a target changes. Returns
    ``msg_seq``, ``target_id``, ``target_seq`` and ``value_text``.
    """
    target_states = with_parsed(
        get_change_events(feed, target_entity), "value_text", payload.value(attribute)
    ).select(
        F.col("primaryentityid").alias("target_id"),
        *CHANGE_ORDER,
        F.struct(F.col("msg_seq").alias("target_seq"), "value_text").alias("state"),
    )
    source_events = (
        with_parsed(
            routed(feed, entity), "target_id", payload.strings(foreign_key)[foreign_key]
        )
        .where(F.col("target_id") != "")
        .select("target_id", message.changed_at().alias("changed_at"), "msg_seq")
    )
    combined = target_states.unionByName(source_events, allowMissingColumns=True)
    forward_filled = scan_in_order(
        materialize_if_costly(combined).withColumn("asks", F.isnull("state")),
        ["target_id"],
        ["changed_at", "asks", "msg_seq"],
        in_force=last_non_null_before(F.col("state")),
    )
    return forward_filled.where("asks").select("msg_seq", "target_id", "in_force.*")
