"""Approximate statistics from bounded-size sketches that merge across tasks and batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.columns import sort_hash
from driftload.operators.messages import routed, explode_payload_values

_GROUP_KEYS = ["entity", "payload_key"]

# 2^12 registers: about 4 KB per sketch and a standard error of 1.6 percent.
_HLL_LOG_REGISTERS = 12

# Tracking this many values bounds the count error at 3.5 / 1,024 of a key's messages.
_TRACKED_VALUES = 750
_SHARE_ERROR = 0.005

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (50, 90, 99)


def build_cardinality_sketches(feed: DataFrame) -> DataFrame:
    """Return a message count and a HyperLogLog sketch of the values per batch, entity and key."""
    # Values are hashed first because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("value_text"), _HLL_LOG_REGISTERS)
    return (
        explode_payload_values(routed(feed))
        .groupBy(sort_hash(["batch_id", *_GROUP_KEYS]), "batch_id", *_GROUP_KEYS)
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
        .select("batch_id", *_GROUP_KEYS, "messages", "sketch")
    )


def estimate_cardinalities(sketches: DataFrame) -> DataFrame:
    """Merge the given sketches and estimate the distinct count per entity and key."""
    return sketches.groupBy(*_GROUP_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def find_frequent_values(feed: DataFrame, share: float = 0.05) -> DataFrame:
    """Find values that occur in at least ``share`` of a key's messages, in a single pass.

    There are no false negatives, but values within one percentage point below may be included.
    """
    threshold = share - _SHARE_ERROR
    if threshold < _SHARE_ERROR:
        raise ValueError("shares below one percent are within the error of the sketch")
    k = F.lit(int(1 / threshold) + 3)
    top_k = F.call_function(
        "approx_top_k", F.col("value_text"), k, F.lit(_TRACKED_VALUES)
    )
    return (
        explode_payload_values(routed(feed))
        .groupBy(sort_hash(_GROUP_KEYS), *_GROUP_KEYS)
        .agg(F.count("*").alias("key_messages"), top_k.alias("top"))
        .select("*", F.inline("top").alias("value_text", "count_estimate"))
        .where(F.col("count_estimate") >= threshold * F.col("key_messages"))
        .select(*_GROUP_KEYS, "value_text", "key_messages", "count_estimate")
    )


def estimate_size_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of payload size in bytes per entity."""
    size = F.octet_length("entitydata").cast("bigint")
    quantiles = F.percentile_approx(
        size, [pct / 100 for pct in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        routed(feed.where(F.isnotnull("entitydata")))
        .groupBy("entity")
        .agg(
            F.count("*").alias("messages"),
            *(
                quantiles[i].alias(f"p{pct}_bytes")
                for i, pct in enumerate(_PERCENTILES)
            ),
            F.max(size).alias("max_bytes"),
        )
    )
