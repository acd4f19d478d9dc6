"""Feed health checks for issues that load reconciliation misses: lag and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions import message, payload, times
from driftload.operators.messages import INSTANCE_KEYS, routed
from driftload.operators.skew import (
    salted_lookup_join,
    max_before,
    materialize_if_costly,
    rows_before,
    scan_in_order,
    sum_before,
)
from driftload.sources.scratch import materialize

_ENTITY_DAY_KEYS = ["entity", "arrival_date"]


def compute_arrival_lags(feed: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and max lag and the out-of-order count per entity and day."""
    changed_at = F.col("operationcreatedon")
    enqueued_at = F.col("enqueued_at")
    lag_ms = F.floor(times.seconds_between(changed_at, enqueued_at) * 1000).cast(
        "bigint"
    )
    lags = routed(feed.where(changed_at.isNotNull())).withColumns(
        {"arrival_date": enqueued_at.cast("date"), "lag": lag_ms}
    )
    with_instance_id = lags.where(F.isnotnull("primaryentityid"))
    out_of_order = (
        scan_in_order(
            with_instance_id, INSTANCE_KEYS, ["msg_seq"], newest=max_before(changed_at)
        )
        .groupBy(*_ENTITY_DAY_KEYS)
        .agg(F.count_if(F.col("newest") > changed_at).alias("out_of_order"))
    )
    return (
        _lag_percentiles(lags)
        .join(out_of_order, _ENTITY_DAY_KEYS, "left")
        .fillna(0, ["out_of_order"])
    )


def _lag_percentiles(lags: DataFrame) -> DataFrame:
    """Compute exact percentiles from a cumulative histogram, without collecting a day's lags."""

    def percentile(rank: int) -> Column:
        is_within = F.col("smaller") * 100 < F.col("messages") * rank
        return F.max(F.when(is_within, F.col("lag"))).alias(f"p{rank}_lag_ms")

    histogram = materialize_if_costly(lags.groupBy(*_ENTITY_DAY_KEYS, "lag").count())
    totals = histogram.groupBy(*_ENTITY_DAY_KEYS).agg(F.sum("count").alias("messages"))
    cumulative = scan_in_order(
        histogram, _ENTITY_DAY_KEYS, ["lag"], smaller=sum_before(F.col("count"))
    )
    return (
        salted_lookup_join(
            cumulative, materialize_if_costly(totals), _ENTITY_DAY_KEYS, "lag", "inner"
        )
        .groupBy(*_ENTITY_DAY_KEYS, "messages")
        .agg(percentile(50), percentile(95), F.max("lag").alias("max_lag_ms"))
    )


def detect_volume_anomalies(
    feed: DataFrame, lookback: int = 8, factor: int = 4
) -> DataFrame:
    """Compare each entity's volume in every batch since its first against a trailing median.

    A volume over ``factor`` times above or below the median of the previous ``lookback`` batches
    is flagged as a spike or a drop. The first aggregation reduces the data to one row per batch
    and entity, regardless of feed size.
    """
    counts = materialize(
        feed.groupBy("batch_id", _entity_or_blank()).count(), "volumes"
    )
    lookback_window = (
        Window.partitionBy("entity").orderBy("batch_id").rowsBetween(-lookback, -1)
    )
    recent = F.col("recent")
    messages = F.col("messages")
    baseline = F.col("baseline")
    median = (recent[(lookback - 1) // 2] + recent[lookback // 2]) / 2
    alert = (
        F.when(messages > factor * baseline, "spike")
        .when(factor * messages < baseline, "drop")
        .otherwise("none")
    )
    return (
        _batches_since_first(counts)
        .join(counts, ["batch_id", "entity"], "left")
        .withColumn("messages", F.coalesce("count", F.lit(0)))
        .withColumn(
            "recent", F.sort_array(F.collect_list(messages).over(lookback_window))
        )
        .withColumn("baseline", F.when(F.size(recent) == lookback, median))
        .select("batch_id", "entity", messages, baseline, alert.alias("alert"))
    )


def _batches_since_first(counts: DataFrame) -> DataFrame:
    """Pair each entity with every batch from its first onward, using a reverse batch index."""
    batches = counts.select(
        "batch_id", F.bitwise_not("batch_id").alias("reversed")
    ).distinct()
    indexed_batches = scan_in_order(
        batches, [], ["reversed"], later=rows_before()
    ).drop("reversed")
    return (
        counts.where(F.col("entity") != "")
        .groupBy("entity")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(indexed_batches, "batch_id")
        .select("entity", F.explode(F.sequence(F.lit(0), "later")).alias("later"))
        .join(indexed_batches, "later")
    )


def hourly_health(feed: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Count messages, bad payloads and late arrivals per event-time hour (batch or streaming)."""
    lag_seconds = times.seconds_between(message.changed_at(), F.col("enqueued_at"))
    hour_start = times.hour_start(message.changed_at()).alias("hour_start")
    return feed.groupBy(hour_start, _entity_or_blank()).agg(
        F.count("*").alias("messages"),
        F.sum((~payload.is_object()).cast("bigint")).alias("bad_payloads"),
        F.count_if(lag_seconds > late_seconds).alias("late"),
    )


def _entity_or_blank() -> Column:
    return F.coalesce(message.entity(), F.lit("")).alias("entity")
