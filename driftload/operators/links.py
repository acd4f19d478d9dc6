"""References between CRM instances: dangling foreign keys, hierarchies and merged IDs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions import payload
from driftload.functions.columns import string_map
from driftload.operators.conversion import has_value
from driftload.operators.graph import connected_components, resolve_roots
from driftload.operators.messages import (
    CHANGE_ORDER,
    INSTANCE_KEYS,
    get_change_events,
    routed,
    with_parsed,
)
from driftload.operators.skew import salted_lookup_join, materialize_if_costly
from driftload.sources.scratch import Scratch


def find_dangling_references(
    feed: DataFrame, stored_df: DataFrame, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Find IDs that messages reference but that exist in neither the feed nor the stored rows.

    ``foreign_keys`` maps each payload key that holds an ID to the entity it references.
    """
    parsed_df = with_parsed(routed(feed), "links", payload.strings(*foreign_keys))
    messages = materialize_if_costly(
        parsed_df.select(*INSTANCE_KEYS, "msg_seq", "links")
    )
    references = (
        messages.select(
            "entity", "msg_seq", F.explode("links").alias("payload_key", "missing_id")
        )
        .where(F.col("missing_id") != "")
        .groupBy("entity", "payload_key", "missing_id")
        .agg(F.count("*").alias("messages"), F.min("msg_seq").alias("first_seq"))
    )
    known_ids = (
        messages.select(*INSTANCE_KEYS)
        .union(stored_df.select(*INSTANCE_KEYS))
        .distinct()
    )
    return (
        references.withColumn("target", string_map(foreign_keys)[F.col("payload_key")])
        .join(
            known_ids.toDF("missing_id", "target"),
            ["missing_id", "target"],
            "left_anti",
        )
        .select(*references.columns)
    )


def resolve_hierarchy(feed: DataFrame, entity: str, parent_key: str) -> DataFrame:
    """Return ``node``, ``parent``, ``root`` and ``depth`` for each instance of an entity.

    The parent comes from the latest message containing ``parent_key``, if it is a known instance.
    """
    order_if_present = F.when(
        F.map_contains_key("links", parent_key), F.struct(*CHANGE_ORDER)
    )
    latest_parents = (
        with_parsed(
            get_change_events(feed, entity), "links", payload.strings(parent_key)
        )
        .groupBy(F.col("primaryentityid").alias("node"))
        .agg(F.max_by(F.col("links")[parent_key], order_if_present).alias("claimed"))
    )
    with Scratch(feed.sparkSession, "parents") as scratch:
        parent_refs = scratch.table(latest_parents)
        known_ids = parent_refs.select("node", "node").toDF("claimed", "parent")
        return resolve_roots(
            salted_lookup_join(parent_refs, known_ids, ["claimed"], "node")
        )


def cluster_linked_ids(
    feed: DataFrame, stored_df: DataFrame, entity: str, link_key: str
) -> DataFrame:
    """Cluster IDs by all links ever seen; give each ``node`` its cluster's minimum ID and size."""
    events = with_parsed(
        get_change_events(feed, entity), "texts", payload.values(link_key)
    )
    instance_id = F.col("primaryentityid")
    linked_id = F.col("link")
    # An unlinked ID gets a self-loop, so it forms a single-node component.
    edges = (
        events.select(instance_id, F.col("texts")[link_key].alias("link"))
        .union(stored_df.where(instance_id.isNotNull()).select(instance_id, link_key))
        .select(
            instance_id.alias("a"),
            F.when(has_value(linked_id), linked_id).otherwise(instance_id).alias("b"),
        )
        .distinct()
    )
    with Scratch(feed.sparkSession, "links") as scratch:
        members = connected_components(scratch.table(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_lookup_join(members, clusters, ["component"], "node").drop(
        "component"
    )
