"""Batch-level views of the landing area: inventory, backlog and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions import message, times
from driftload.operators.skew import (
    salted_lookup_join,
    materialize_if_costly,
    rows_before,
    scan_in_order,
)

_QUEUE_ORDER = ["modified_at", "batch_path"]


def list_batches(batches: DataFrame, files: DataFrame) -> DataFrame:
    """Return each batch folder with its date, file counts, total size and latest file timestamp."""
    file_stats = files.groupBy("batch_path").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("content") == "").alias("empty_files"),
        F.sum(F.octet_length("content")).alias("total_bytes"),
        F.max("modified_at").alias("newest_file_at"),
    )
    batch_metadata = batches.select(
        "batch_path",
        F.substring_index("batch_path", "/", -1).alias("batch_name"),
        times.format_date(F.col("modified_at")).alias("date_"),
    )
    return batch_metadata.join(file_stats, "batch_path", "left").fillna(0)


def audited_paths(audit: DataFrame) -> DataFrame:
    """Return the ``batch_path`` of every batch recorded as processed in the audit table."""
    return audit.select(F.col("id").alias("batch_path"))


def pending(batches: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the batches not yet recorded as processed in the audit table."""
    return batches.join(audited_paths(audit), "batch_path", "left_anti")


def get_oldest_batches(batches: DataFrame, limit: int | None) -> DataFrame:
    """Return up to ``limit`` batches, oldest first, each with the ``date_`` for its audit row."""
    queue = batches.orderBy(*_QUEUE_ORDER)
    selected_batches = queue if limit is None else queue.limit(limit)
    return selected_batches.select(
        "batch_path", times.format_date(F.col("modified_at")).alias("date_")
    )


def plan_backlog(
    batches: DataFrame, audit: DataFrame, files: DataFrame, batches_per_run: int
) -> DataFrame:
    """Assign each pending batch its queue position and the run that will process it.

    A batch is ``overtaken`` if a newer one is already audited, so its rows will load out of order.
    """
    audited_batches = batches.join(audited_paths(audit), "batch_path", "left_semi")
    high_water_mark = audited_batches.select(F.max("modified_at")).scalar()
    queue = scan_in_order(
        pending(batches, audit), [], _QUEUE_ORDER, ahead=rows_before()
    )
    queue_no = F.col("ahead") + 1
    return queue.join(files.groupBy("batch_path").count(), "batch_path", "left").select(
        "batch_path",
        queue_no.cast("int").alias("queue_no"),
        F.ceil(queue_no / batches_per_run).cast("int").alias("run_no"),
        F.coalesce(F.col("modified_at") < high_water_mark, F.lit(False)).alias(
            "overtaken"
        ),
        F.coalesce("count", F.lit(0)).alias("files"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the non-empty files whose content is identical to that of an earlier file."""
    hashed_files = materialize_if_costly(
        files.where(F.col("content") != "").select(
            "file_id",
            "batch_path",
            F.octet_length("content").cast("bigint").alias("bytes"),
            message.fingerprint("content").alias("content"),
        )
    )
    originals = hashed_files.groupBy("content").agg(
        F.min("file_id").alias("first_file_id"),
        F.min_by("batch_path", "file_id").alias("first_batch_path"),
        F.count("*").alias("copies"),
    )
    return (
        salted_lookup_join(
            hashed_files,
            originals.where(F.col("copies") > 1),
            ["content"],
            "file_id",
            "inner",
        )
        .where(F.col("file_id") != F.col("first_file_id"))
        .drop("content", "copies")
    )


def overlap(messages: DataFrame) -> DataFrame:
    """Compute the shared content key count and overlap coefficient for overlapping batch pairs.

    The coefficient is the shared count divided by the smaller batch's distinct key count. Keys that
    occur in the same set of batches are aggregated first, so pairs are generated once per distinct
    set rather than per message.
    """
    batch_sets = (
        messages.where(F.isnull("defect"))
        .groupBy(F.unhex(message.content_key()))
        .agg(F.sort_array(F.collect_set("batch_path")).alias("paths"))
        .groupBy("paths")
        .count()
        .select("count", "paths", F.posexplode("paths").alias("place", "batch_a"))
    )
    batch_sizes = batch_sets.groupBy("batch_a").agg(F.sum("count").alias("size_a"))
    remaining_paths = F.slice("paths", F.col("place") + 2, F.size("paths"))
    shared_counts = (
        batch_sets.withColumn("batch_b", F.explode(remaining_paths))
        .groupBy("batch_a", "batch_b")
        .agg(F.sum("count").alias("shared"))
    )
    return (
        shared_counts.join(batch_sizes, "batch_a")
        .join(batch_sizes.toDF("batch_b", "size_b"), "batch_b")
        .select("batch_a", "batch_b", "shared", "size_a", "size_b")
        .withColumn("overlap", F.col("shared") / F.least("size_a", "size_b"))
    )
