"""Shared test helpers for Spark sessions, raw input and order-independent row comparison."""

import json
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from operator import getitem
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from driftload import settings
from driftload.sources.warehouse import Warehouse

# Test jobs are too short to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session in a time zone with DST, which must not affect any result."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.debug.maxToStringFields", "200")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return spark


def create_large_data_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that forces the query plans for large, skewed data on any input."""
    session = spark.newSession()
    session.conf.set(settings.SMALL_INPUT_BYTES.key, "-1")
    session.conf.set(settings.SAMPLE_STRIDE.key, "3")
    session.conf.set(settings.BROADCAST_KEYS.key, "100")
    session.conf.set(settings.UNINDEXED_BYTES.key, "0")
    session.conf.set(settings.KEYS_PER_BUCKET.key, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run tasks in a thread pool, as small Spark jobs mostly wait. Futures capture exceptions."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


class SparkEventLog(NamedTuple):
    """Parsed events from a Spark event log."""

    events: list[dict]

    @property
    def plans(self) -> list[str]:
        """The initial physical plan of each query."""
        return [
            event["physicalPlanDescription"]
            for event in self.named("SQLExecutionStart")
        ]

    @property
    def bytes_read(self) -> int:
        """Total bytes read from files across all tasks."""
        return self.task_total("Input Metrics", "Bytes Read")

    def named(self, event_type: str) -> list[dict]:
        """Return the events whose type name ends with ``event_type``."""
        return [event for event in self.events if event["Event"].endswith(event_type)]

    def task_total(self, *metric_path: str) -> int:
        """Sum the metric at ``metric_path`` across all tasks."""
        tasks = (task for task in self.named("TaskEnd") if "Task Metrics" in task)
        return sum(reduce(getitem, metric_path, task["Task Metrics"]) for task in tasks)


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> SparkEventLog:
    """Run ``action`` with a temporary event log listener and return the captured Spark events."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return SparkEventLog(
        list(map(json.loads, (log_dir / "log").read_text().split("\n")[:-1]))
    )


def envelope(entity: str | None, payload: dict | str | None, **fields) -> str:
    """Build a raw record in the producer's format, serializing a dict payload to a JSON string."""
    entitydata = json.dumps(payload) if isinstance(payload, dict) else payload
    return json.dumps({"entitydata": entitydata, "entitylogicalname": entity} | fields)


def write_landing_batch(root: Path, batch: str, *file_contents: str) -> None:
    """Create a batch directory with one file per string and an mtime later than earlier batches."""
    batch_dir = root / batch
    batch_dir.mkdir(parents=True)
    for index, content in enumerate(file_contents):
        (batch_dir / f"file-{index:03}.json").write_bytes(content.encode())
    mtime = 1_743_500_000 + 60 * len(list(root.iterdir()))
    os.utime(batch_dir, (mtime, mtime))


class FaultyWarehouse(Warehouse):
    """A warehouse whose appends to one table either raise an error or silently drop all rows."""

    def __init__(self, warehouse: Warehouse, table: str, silently: bool = False):
        super().__init__(warehouse.spark, warehouse.folder.root)
        self.table, self.silently = table, silently

    def append(self, table, rows, part, schema=None):
        if table == self.table and not self.silently:
            raise OSError("disk full")
        super().append(
            table, rows.limit(0) if table == self.table else rows, part, schema
        )


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts = Counter(
        map(_to_hashable, actual.collect() if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
