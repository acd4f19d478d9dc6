"""Small DataFrame helpers used throughout the library."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from driftload import settings
from driftload.errors import QualityError
from driftload.functions.columns import collection_literal

Item = TypeVar("Item")
Result = TypeVar("Result")

# The size Spark reports for a source with no size statistics.
UNKNOWN_BYTES = 2**63 - 1

# Below the minimum, a shuffle costs more than it saves. 128 MiB is a typical Parquet row group.
_MIN_REPARTITION_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20

# Hash table memory overhead per field and per row, on top of the values themselves.
_FIELD_BYTES, _ENTRY_BYTES = 16, 48


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column, evaluating it only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. It does not
    inline generator output, so the value is passed through a one-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name, as a balanced tree so that hundreds of DataFrames stay cheap to analyse."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to union")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame in the JVM, without a Python worker."""
    records_array = collection_literal(list(records), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect metadata (tables, columns, batches or runs), raising if it exceeds the row limit."""
    limit = settings.METADATA_ROWS.of(df.sparkSession)
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise QualityError(
            f"more than {limit} {description}; see {settings.METADATA_ROWS.key}"
        )
    return rows


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without running a job.

    A source of unknown size counts as :data:`UNKNOWN_BYTES`, so it exceeds every size threshold.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Check whether the total input is small enough for a single task."""
    return input_bytes(df) <= settings.SMALL_INPUT_BYTES.of(df.sparkSession)


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated in-memory size is within the broadcast threshold.

    File size alone is not enough: compression ratios can reach 1000x, and literals have no input
    files. A small input only makes it cheap to measure the actual rows.
    """
    if not is_small(df):
        return False
    overhead = _ENTRY_BYTES + _FIELD_BYTES * len(df.columns)
    (size,) = df.select(
        F.sum(F.octet_length(F.struct("*").cast("string")) + overhead)
    ).first()
    return (size or 0) <= settings.BROADCAST_BYTES.of(df.sparkSession)


def repartition_for_parsing(df: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition before parsing if the input files have too few row groups to use all cores.

    Large inputs are never shuffled. For medium-sized inputs, a job that reads no columns counts
    the non-empty partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not _MIN_REPARTITION_BYTES <= input_bytes(df) < cores * _ROW_GROUP_BYTES:
        return df
    if (
        is_small(df)
        or df.select(F.spark_partition_id()).distinct().count() <= cores / 2
    ):
        return df.repartition(cores, *id_columns)
    return df


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently, so that small Spark jobs can use idle cores."""
    with ThreadPoolExecutor(settings.PARALLEL_JOBS.of(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps with :func:`map_in_parallel` and return their results."""
    return map_in_parallel(spark, lambda step: step(), steps)
