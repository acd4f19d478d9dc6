"""Payload profiling per entity: keys, key sets, nested paths and problematic key names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions import json_text, payload
from driftload.functions.columns import let, matches
from driftload.names import SYSTEM_COLUMNS
from driftload.operators.messages import routed, with_parsed
from driftload.operators.skew import materialize_if_costly, rows_before, scan_in_order


def profile_key_presence(feed: DataFrame) -> DataFrame:
    """Return the message count, null count and presence ratio for each entity and key."""
    members = json_text.parse_untyped_map(F.col("entitydata"), F.lower)
    # Count each message on its first key (a null key if it has none) to get totals in one pass.
    counts = (
        with_parsed(routed(feed), "members", members)
        .select(
            "entity",
            F.posexplode_outer("members").alias("place", "payload_key", "value"),
        )
        .groupBy("entity", "payload_key")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("value")).alias("null_values"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("opened"),
        )
    )
    presence = F.col("messages") / F.sum("opened").over(Window.partitionBy("entity"))
    return (
        counts.withColumn("presence", presence)
        .where(F.isnotnull("payload_key"))
        .drop("opened")
    )


def estimate_key_counts(
    feed: DataFrame, sample_one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the message count per key by sampling one in ``sample_one_in`` payloads.

    Rows are sampled by a hash of ``msg_seq``, so the sample is independent of the storage layout.
    """
    return (
        routed(feed.where(F.xxhash64(F.lit(seed), "msg_seq") % sample_one_in == 0))
        .select("entity", F.explode(payload.keys()).alias("payload_key"))
        .groupBy("entity", "payload_key")
        .agg((F.count("*") * sample_one_in).alias("messages_estimate"))
    )


def rank_key_sets(feed: DataFrame) -> DataFrame:
    """Rank each entity's distinct key sets by descending frequency."""
    counts = (
        with_parsed(
            routed(feed), "shape", F.array_join(F.sort_array(payload.keys()), ",")
        )
        .groupBy("entity", "shape")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_seq").alias("first_seq"),
            F.max("msg_seq").alias("last_seq"),
        )
        .withColumn("rarity", -F.col("messages"))
    )
    # Use a skew-safe scan: with sparse keys, an entity has nearly as many key sets as messages.
    order_by = ["rarity", "first_seq"]
    ranked = scan_in_order(
        materialize_if_costly(counts), ["entity"], order_by, ahead=rows_before()
    )
    return ranked.withColumn("shape_rank", F.col("ahead") + 1).drop("rarity", "ahead")


def extract_leaf_paths(feed: DataFrame) -> DataFrame:
    """Return each entity's JSON leaf paths at any depth, such as ``$.products[].code``."""

    def build_path_entries(leaves: Column) -> Column:
        """Build one entry per leaf, plus a null-depth entry per distinct path to count messages."""
        paths = F.concat(leaves["path"], F.array_distinct(leaves["path"]))
        return F.arrays_zip(paths, leaves["depth"])

    return (
        routed(feed)
        .select(
            "entity",
            F.inline(let(payload.leaves(), build_path_entries)).alias(
                "json_path", "depth"
            ),
        )
        .groupBy("entity", "json_path")
        .agg(
            F.min("depth").alias("depth"),
            F.count("depth").alias("leaves"),
            F.count_if(F.isnull("depth")).alias("messages"),
        )
    )


def find_key_problems(feed: DataFrame) -> DataFrame:
    """Check keys for system column collisions, invalid names, case variants and duplicates."""
    key = F.col("payload_key")
    message_count = F.sum("count")
    is_duplicate = F.size("spellings") > 1
    has_case_variants = F.min(F.array_min("spellings")) != F.max(
        F.array_max("spellings")
    )
    spellings = let(json_text.names(F.col("entitydata")), _group_names_by_key)
    return (
        routed(feed)
        .select("entity", F.explode(spellings).alias("spellings"))
        .groupBy("entity", "spellings")
        .count()
        .withColumn("payload_key", F.lower(F.col("spellings")[0]))
        .groupBy("entity", "payload_key")
        .agg(
            F.when(key.isin(*SYSTEM_COLUMNS), message_count).alias("system_column"),
            F.when(~matches(key, "[a-z_][a-z0-9_]*"), message_count).alias(
                "unfit_name"
            ),
            F.when(has_case_variants, message_count).alias("case_variants"),
            F.sum(F.when(is_duplicate, F.col("count"))).alias("repeated"),
        )
        .unpivot(["entity", "payload_key"], None, "problem", "messages")
        .where(F.isnotnull("messages"))
    )


def _group_names_by_key(names: Column) -> Column:
    """Group a payload's member names by their lowercase key."""

    def group_names(keys: Column) -> Column:
        singletons = F.transform(names, lambda name: F.array(name))
        grouped = F.transform(
            keys, lambda key: F.filter(names, lambda n: F.lower(n) == key)
        )
        return F.when(F.size(keys) == F.size(names), singletons).otherwise(grouped)

    return let(F.array_distinct(F.transform(names, F.lower)), group_names)
