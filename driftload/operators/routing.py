"""Order a mixed feed by entity and fan it out into one partition folder per entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.errors import QualityError
from driftload.functions import message
from driftload.names import LONGEST_NAME
from driftload.operators.skew import rows_before, scan_in_order
from driftload.sources.scratch import write_table

# Entity names never contain a hyphen, so this cannot collide with one.
UNROUTED_FOLDER = "no-entity"


def with_row_index(feed: DataFrame) -> DataFrame:
    """Add a 1-based ``columnindex`` in parallel, ordered by raw entity name and then arrival."""
    indexed_df = scan_in_order(
        feed, [], ["entitylogicalname", "msg_seq"], columnindex=rows_before()
    )
    return indexed_df.withColumn("columnindex", F.col("columnindex") + 1)


def require_unique(df: DataFrame, column: str) -> None:
    """Raise :class:`QualityError` if ``column`` contains duplicate values."""
    duplicate = df.groupBy(column).count().where(F.col("count") > 1).first()
    if duplicate is not None:
        raise QualityError(
            f"{column} {duplicate[column]!r} occurs {duplicate['count']} times"
        )


def fan_out(feed: DataFrame, path: str) -> DataFrame:
    """Write messages unchanged to ``path/entity=<entity>`` in one pass, then read them back.

    Rebalancing splits a skewed entity across many tasks and coalesces a small one into one file.
    Overlong entity names are shortened in the partition path and restored on read.
    """
    partition_value = F.coalesce(
        message.entity_folder(message.entity()), F.lit(UNROUTED_FOLDER)
    )
    rebalanced_df = feed.withColumn("entity", partition_value).hint(
        "rebalance", "entity"
    )
    full_name = F.when(F.length("entity") > LONGEST_NAME, message.entity()).otherwise(
        F.col("entity")
    )
    return write_table(rebalanced_df, path, "entity").withColumn("entity", full_name)


def summarize_destinations(partitioned_df: DataFrame) -> DataFrame:
    """Return message statistics per destination; unrouted messages appear as entity ''."""
    totals = partitioned_df.groupBy("entity").agg(
        F.count("*").alias("messages"),
        F.count_distinct("entitylogicalname").alias("spellings"),
        F.coalesce(F.sum(F.octet_length("entitydata")), F.lit(0)).alias(
            "payload_bytes"
        ),
    )
    return totals.replace(UNROUTED_FOLDER, "", "entity")
