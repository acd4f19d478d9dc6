"""Integrity checks of loaded data against its hashes, the audit table and the raw files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import (
    with_column_evaluated_once,
    from_records,
    map_in_parallel,
    repartition_for_parsing,
    union_all,
)
from driftload.functions import message, payload
from driftload.functions.columns import column_array, string_array, struct_of
from driftload.operators.batches import audited_paths
from driftload.operators.dedupe import (
    CONTENT_KEY_COLUMNS,
    prune_stored_keys,
    with_content_key,
)
from driftload.operators.envelopes import quarantine_to_intake, records_to_intake
from driftload.operators.skew import salted_lookup_join, materialize_if_costly
from driftload.sources.landing import extract_archived_records
from driftload.sources.tables import Tables

_CORRUPT_ROWS_SCHEMA = "table_name string, sha_key string, problem string, column_name string, stored_rows bigint"


def find_corrupt_rows(tables: Tables) -> DataFrame:
    """Find stored rows with a hash mismatch, no valid payload, or a column/payload mismatch."""
    table_dfs = [
        tables.read(table).select(
            F.lit(table).alias("table_name"),
            *names.KEY_COLUMNS,
            string_array(schema.payload_columns).alias("columns"),
            column_array(schema.payload_columns).alias("cells"),
        )
        for table, schema in tables.entity_schemas().items()
    ]
    if not table_dfs:
        return from_records(tables.spark, [], _CORRUPT_ROWS_SCHEMA)
    df = repartition_for_parsing(union_all(table_dfs))
    df = with_column_evaluated_once(
        df, "entitydata", message.extract_hashed_payload("sha_key2")
    )
    return (
        with_column_evaluated_once(df, "sent", payload.column_values())
        .select("table_name", "sha_key", F.inline(_integrity_problems()))
        .groupBy("table_name", "sha_key", "problem", "column_name")
        .agg(F.count("*").alias("stored_rows"))
    )


def _integrity_problems() -> Column:
    def build_problem(kind: str, column: Column | str = "") -> Column:
        return struct_of(problem=kind, column_name=column)

    def check_value(column: Column, actual: Column) -> Column:
        expected = F.coalesce(F.col("sent")[column], F.lit(""))
        return F.when(~actual.eqNullSafe(expected), build_problem("value", column))

    hash_problems = F.array(
        F.when(F.col("sha_key") != message.digest("sha_key2"), build_problem("hash"))
    )
    payload_problems = F.when(
        F.isnull("sent"), F.array(build_problem("no_payload"))
    ).otherwise(F.zip_with("columns", "cells", check_value))
    return F.array_compact(F.concat(hash_problems, payload_problems))


def build_table_inventory(tables: Tables) -> DataFrame:
    """List each warehouse table with its column, row and run counts and its load date range."""
    table_names = tables.warehouse_tables()
    column_counts = (
        {"table_name": table, "column_count": len(schema.columns)}
        for table, schema in zip(
            table_names, map_in_parallel(tables.spark, tables.schema, table_names)
        )
    )
    load_stats = (
        tables.stacked(
            {table: table for table in table_names}, "table_name", names.STAMP_COLUMNS
        )
        .groupBy("table_name", *names.STAMP_COLUMNS)
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("table_rows"),
            F.count_distinct("process__id").alias("runs"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    column_counts_df = from_records(
        tables.spark, column_counts, "table_name string, column_count int"
    )
    return column_counts_df.join(load_stats, "table_name", "left").fillna(0)


def summarize_runs(tables: Tables) -> DataFrame:
    """Return the row counts and audit status of every run that wrote at least one row."""
    audited_batches = (
        tables.read(names.LOAD_AUDIT, names.AUDIT_COLUMNS)
        .groupBy("process__id", "id")
        .agg(F.min("load_date").alias("load_date"))
    )
    dfs_by_kind = {
        "batches": audited_batches,
        "loaded": tables.entity_rows(names.STAMP_COLUMNS),
        "bad": tables.read(names.BAD_RECORDS, names.STAMP_COLUMNS),
        "duplicates": tables.read(names.DUPLICATE_RECORDS, names.STAMP_COLUMNS),
    }
    counts = union_all(
        df.groupBy(*names.STAMP_COLUMNS).count().withColumn("kind", F.lit(kind))
        for kind, df in dfs_by_kind.items()
    )
    totals = (
        F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(kind)
        for kind in dfs_by_kind
    )
    rejected = F.col("bad") + F.col("duplicates")
    return (
        counts.groupBy("process__id")
        .agg(F.min("load_date").alias("load_date"), *totals)
        .select(
            *names.STAMP_COLUMNS,
            "batches",
            (F.col("batches") > 0).alias("audited"),
            "loaded",
            "bad",
            "duplicates",
            F.try_divide(rejected, F.col("loaded") + rejected).alias("reject_share"),
        )
    )


def trace_duplicates(tables: Tables) -> DataFrame:
    """Count quarantined duplicates per content key and find the earliest stored match, if any."""
    duplicates = tables.read(
        names.DUPLICATE_RECORDS, names.DUPLICATE_COLUMNS
    ).withColumn("entity", F.lower("entitylogicalname"))
    stored_df = tables.entity_rows(["sha_key", "message__id", *names.STAMP_COLUMNS])
    load_order = F.struct(
        "load_date", "process__id", F.isnull("message__id"), "message__id"
    )
    originals = (
        prune_stored_keys(stored_df, duplicates)
        .groupBy(*CONTENT_KEY_COLUMNS)
        .agg(F.min(load_order).alias("first"))
    )
    counts_by_id = duplicates.groupBy(
        *CONTENT_KEY_COLUMNS, F.col("message__id").alias("original_message")
    ).count()
    return (
        duplicates.groupBy(*CONTENT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("copies"), F.count_distinct("process__id").alias("runs")
        )
        .join(originals, CONTENT_KEY_COLUMNS, "left")
        .withColumn("original_message", F.col("first.message__id"))
        .join(counts_by_id, [*CONTENT_KEY_COLUMNS, "original_message"], "left")
        .select(
            "entity",
            "sha_key",
            "copies",
            "runs",
            F.isnotnull("first").alias("has_original"),
            F.col("first.process__id").alias("original_run"),
            "original_message",
            F.coalesce("count", F.lit(0)).alias("same_id_copies"),
        )
    )


def find_missing_records(files: DataFrame, tables: Tables) -> DataFrame:
    """Find valid records from audited batches that are missing from their entity table.

    ``in_bad_records`` is true if replaying the quarantine table would recover the record.
    """
    audited_batches = audited_paths(tables.read(names.LOAD_AUDIT, ["id"]))
    audited_files = salted_lookup_join(
        files, audited_batches, ["batch_path"], "file_id", "left_semi"
    )
    records = _valid_rows_with_content_key(
        records_to_intake(extract_archived_records(audited_files))
    )
    records = materialize_if_costly(
        records.select("position", "batch_path", *CONTENT_KEY_COLUMNS)
    )
    quarantined_df = tables.read(names.BAD_RECORDS, names.BAD_RECORD_COLUMNS)
    replayable_df = _valid_rows_with_content_key(quarantine_to_intake(quarantined_df))
    key_status = (
        prune_stored_keys(tables.entity_rows(["sha_key"]), records)
        .select(*CONTENT_KEY_COLUMNS, F.lit(True).alias("is_stored"))
        .union(replayable_df.select(*CONTENT_KEY_COLUMNS, F.lit(False)))
        .groupBy(*CONTENT_KEY_COLUMNS)
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    in_bad_records = F.isnotnull("is_stored").alias("in_bad_records")
    return (
        salted_lookup_join(records, key_status, CONTENT_KEY_COLUMNS, "position")
        .where(~F.col("is_stored").eqNullSafe(True))
        .select("position.*", "batch_path", "entity", "sha_key", in_bad_records)
    )


def _valid_rows_with_content_key(intake: DataFrame) -> DataFrame:
    return with_content_key(intake.where(F.isnull("defect")))
