"""Payload schema drift detection, both over time and against the target tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.frames import collect_metadata, from_records
from driftload.functions import json_text, payload
from driftload.names import entity_from_table_name
from driftload.operators.messages import routed, with_parsed
from driftload.sources.tables import Tables


def get_incoming_columns(feed: DataFrame, *group_by: str) -> DataFrame:
    """Return each ``entity`` and ``column_name`` in the valid messages, with its ``first_seq``.

    An empty payload yields a null column name so that its entity is still included.
    """
    return (
        with_parsed(routed(feed), "keys", payload.member_keys())
        .withColumn("key", F.explode_outer("keys"))
        .groupBy(
            *group_by, "entity", payload.column_name(F.col("key")).alias("column_name")
        )
        .agg(F.min("msg_seq").alias("first_seq"))
    )


def get_table_columns(tables: Tables) -> DataFrame:
    """Return one row per entity table: its ``entity`` and payload columns (``stored_columns``)."""
    records = (
        {
            "entity": entity_from_table_name(table),
            "stored_columns": schema.payload_columns,
        }
        for table, schema in tables.entity_schemas().items()
    )
    return from_records(
        tables.spark, records, "entity string, stored_columns array<string>"
    )


def collect_names(pairs: DataFrame) -> dict[str, list[str]]:
    """Collect distinct ``(owner, name)`` rows into names per owner, the only input DDL needs.

    A null name registers its owner without adding to the owner's list.
    """
    names_by_owner: dict[str, list[str]] = {}
    for owner, name in collect_metadata(pairs, "columns"):
        names_by_owner.setdefault(owner, [])
        if name is not None:
            names_by_owner[owner].append(name)
    return names_by_owner


def diff_against_tables(feed: DataFrame, tables: Tables) -> DataFrame:
    """Return the columns a load would add or leave empty, per batch and entity."""
    batch_columns = (
        get_incoming_columns(feed, "batch_id")
        .groupBy("batch_id", "entity")
        .agg(F.collect_list("column_name").alias("columns"))
    )
    stored_columns = F.coalesce("stored_columns", F.array())
    return batch_columns.join(get_table_columns(tables), "entity", "left").select(
        "batch_id",
        "entity",
        F.isnotnull("stored_columns").alias("table_exists"),
        F.sort_array(F.array_except("columns", stored_columns)).alias("new_columns"),
        F.sort_array(F.array_except(stored_columns, "columns")).alias(
            "missing_columns"
        ),
    )


def detect_schema_additions(feed: DataFrame, tables: Tables) -> DataFrame:
    """Return an ``alert`` row for each entity with no table and each column its table lacks."""
    incoming = get_incoming_columns(feed).join(
        get_table_columns(tables), "entity", "left"
    )
    column_exists = F.array_contains(
        F.coalesce("stored_columns", F.array()), F.col("column_name")
    )
    return (
        incoming.select(
            "entity",
            "first_seq",
            F.when(F.isnull("stored_columns"), "").alias("new_table"),
            F.when(~column_exists, F.col("column_name")).alias("new_column"),
        )
        .unpivot(["entity", "first_seq"], None, "alert", "column_name")
        .where(F.isnotnull("column_name"))
        .groupBy("entity", "alert", "column_name")
        .agg(F.min("first_seq").alias("example_seq"))
    )


def build_column_history(feed: DataFrame) -> DataFrame:
    """Return each column's first and last batch, schema version and ordinal position.

    The windows run over one row per column and one per batch of an entity, not over messages.
    """
    column_keys = ("entity", "column_name")
    batch_keys = ("entity", "batch_id")
    batch_ranges = (
        get_incoming_columns(feed, "batch_id")
        .withColumn("seen_in", F.col("batch_id"))
        .groupingSets([column_keys, batch_keys], *column_keys, "batch_id")
        .agg(
            F.min("seen_in").alias("first_batch"), F.max("seen_in").alias("last_batch")
        )
    )
    entity_window = Window.partitionBy("entity")
    newest_first = entity_window.orderBy(
        F.desc("last_batch"), F.asc_nulls_first("batch_id")
    )
    return (
        batch_ranges.withColumn("idle_batches", F.count("batch_id").over(newest_first))
        .where(F.isnotnull("column_name"))
        .select(
            *column_keys,
            "first_batch",
            "last_batch",
            F.dense_rank()
            .over(entity_window.orderBy("first_batch"))
            .alias("schema_version"),
            F.row_number()
            .over(entity_window.orderBy("first_batch", "column_name"))
            .alias("ordinal"),
            "idle_batches",
        )
    )


def detect_type_drift(feed: DataFrame) -> DataFrame:
    """Return keys that have more than one JSON type, with the ``msg_seq`` range of each type."""
    return (
        routed(feed)
        .select(
            "entity",
            "msg_seq",
            F.explode(payload.tagged_values()).alias("payload_key", "value"),
        )
        .where(F.isnotnull("value"))
        .groupBy(
            "entity", "payload_key", json_text.kind(F.col("value")).alias("json_kind")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_seq").alias("first_seq"),
            F.max("msg_seq").alias("last_seq"),
        )
        .withColumn(
            "kinds", F.count("*").over(Window.partitionBy("entity", "payload_key"))
        )
        .where(F.col("kinds") > 1)
        .drop("kinds")
    )
