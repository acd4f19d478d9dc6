"""Size thresholds that select execution plans or limit memory use. None of them affects results.

Each is a regular Spark config and can be overridden with ``spark.conf.set`` or on the command
line, e.g. ``--conf spark.driftload.smallInputBytes=0``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size cannot contain a group too large for one task, so hot keys are not split.
SMALL_INPUT_BYTES = Setting("spark.driftload.smallInputBytes", 8 << 20)

# Maximum uncompressed size of a lookup table that is broadcast.
BROADCAST_BYTES = Setting("spark.driftload.broadcastBytes", 64 << 20)

# At most one row in this many is sampled to detect hot keys.
SAMPLE_STRIDE = Setting("spark.driftload.sampleStride", 2_000)

# Up to this message count, one number per message is broadcast to avoid shuffling rows.
BROADCAST_KEYS = Setting("spark.driftload.broadcastKeys", 2_000_000)

# Stored keys are indexed once the unindexed files exceed this size.
UNINDEXED_BYTES = Setting("spark.driftload.unindexedBytes", 256 << 20)

# Target number of keys per index bucket. A lookup reads only the buckets it needs.
KEYS_PER_BUCKET = Setting("spark.driftload.keysPerBucket", 250_000)

# A job fails if it would have to list more tables, batches or runs than this.
METADATA_ROWS = Setting("spark.driftload.metadataRows", 500_000)

# Maximum number of concurrent Spark jobs per step, such as writes to different tables.
PARALLEL_JOBS = Setting("spark.driftload.parallelJobs", 12)

# Built-in Spark config, used to derive the number of splits for hot keys.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
