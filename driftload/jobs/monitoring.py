"""Jobs that monitor feed freshness, volume and payload statistics."""

from pyspark.sql import DataFrame, SparkSession

from driftload.operators import feed_health, sketches
from driftload.sources.scratch import new_scratch_path, write_table
from driftload.sources.snapshot import Snapshot


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical and maximum arrival lag and out-of-order messages per entity and day."""
    return feed_health.compute_arrival_lags(
        Snapshot(spark, data_dir).feed(for_parsing=False)
    )


def batch_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect batches where an entity's volume spikes or drops, e.g. in a bulk import or outage."""
    return feed_health.detect_volume_anomalies(
        Snapshot(spark, data_dir).feed(for_parsing=False)
    )


def approx_key_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch per batch and key; estimate each key's cardinality from them alone."""
    sketches_df = sketches.build_cardinality_sketches(Snapshot(spark, data_dir).feed())
    stored_df = write_table(
        sketches_df, out_dir or new_scratch_path(spark, "key-summaries")
    )
    return sketches.estimate_cardinalities(stored_df)


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size quantiles per entity to size loads and spot oversized messages."""
    return sketches.estimate_size_quantiles(
        Snapshot(spark, data_dir).feed(for_parsing=False)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each key's most frequent values, such as enums, placeholders and IDs that skew joins."""
    return sketches.find_frequent_values(Snapshot(spark, data_dir).feed())
