"""Jobs that ingest data from a landing area and return an operational report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import collect_metadata, from_records, map_in_parallel, union_all
from driftload.functions.columns import column_map, string_array
from driftload.operators.dedupe import with_content_key
from driftload.operators.envelopes import feed_to_intake
from driftload.operators.profiling import Cells
from driftload.plans.ingest import ingest, ingest_feed, drain_backlog
from driftload.plans.maintenance import count_table_rows
from driftload.plans.reconcile import (
    count_outcomes,
    reconcile,
    read_load_report,
    read_written_rows,
)
from driftload.plans.screening import predict_outcomes
from driftload.sources.catalog_warehouse import CatalogWarehouse
from driftload.sources.landing import Landing
from driftload.sources.snapshot import Snapshot
from driftload.sources.tables import Tables
from driftload.sources.target import LoadTarget
from driftload.sources.warehouse import Sandbox, Warehouse
from driftload.stamp import RunStamp

# Fixed run stamp, so jobs that include it in their output produce reproducible results.
DETERMINISTIC_RUN_STAMP = RunStamp(
    "00000000-0000-1000-8000-000000000001", "2025-05-01 06:00:00"
)


def load_next_batches(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Run one scheduled load and return written row counts by entity and outcome."""
    result = ingest(landing, warehouse)
    return count_outcomes(
        read_written_rows(warehouse, [result.run_id] if result else [])
    )


def load_backlog(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Run loads until the backlog is empty; return each batch's run number and outcome counts."""
    report_rows = []
    for run_no, result in enumerate(drain_backlog(landing, warehouse), start=1):
        for path in result.run.batches:
            counts = {
                outcome: result.records[path, outcome] for outcome in names.OUTCOMES
            }
            total = sum(counts.values())
            report_rows.append(
                {"batch_path": path, "run_no": run_no, "records": total, **counts}
            )
    metrics_ddl = ", ".join(f"{name} bigint" for name in ("records", *names.OUTCOMES))
    return from_records(
        warehouse.spark, report_rows, f"batch_path string, run_no int, {metrics_ddl}"
    )


def load_archive(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Backfill all batches in one run, as for a new warehouse, and report column completeness."""
    ingest(landing, warehouse, max_batches=None)
    cells = Cells(
        warehouse, lambda s: [c for c in s.columns if c not in names.SYSTEM_COLUMNS]
    )
    filled_count = F.col("table_rows") - F.col("empty_rows") - F.col("null_rows")
    return cells.counts_equal_to(empty_rows="", null_rows=None).select(
        "table_name",
        "column_name",
        "origin",
        "table_rows",
        filled_count.alias("filled_rows"),
    )


def reload_twice(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Force two full reloads: the first backfills missing rows, the second shows none remain."""
    results = [
        ingest(landing, warehouse, max_batches=None, reload=True) for _ in range(2)
    ]
    run_ids = [result.run_id for result in results if result]
    pass_no = F.array_position(string_array(run_ids), F.col("run_id")).cast("int")
    written_df = read_written_rows(warehouse, run_ids).withColumn("pass_no", pass_no)
    return count_outcomes(written_df, "pass_no")


def resume_load(landing: Landing, warehouse: Warehouse, baseline: Tables) -> DataFrame:
    """Resume an interrupted run and return each table's row count before and after.

    ``baseline`` holds the tables as they were before the first attempt.
    """
    ingest(landing, warehouse)
    system_tables = (names.BAD_RECORDS, names.DUPLICATE_RECORDS, names.LOAD_AUDIT)
    tables = [*warehouse.entity_tables(), *system_tables]
    counts_after_df = count_table_rows(warehouse, tables, "rows_after")
    return count_table_rows(baseline, tables, "rows_before").join(
        counts_after_df, "table_name"
    )


def load_feed_in_place(feed_df: DataFrame, warehouse: LoadTarget) -> DataFrame:
    """Load a feed in one run, then read back all rows of every entity table."""
    run_id = ingest_feed(feed_df, warehouse, "queue feed").run_id
    run_column = warehouse.stamp_columns[0]

    def read_table_rows(table: str) -> DataFrame:
        columns = sorted(warehouse.schema(table).payload_columns)
        table_df = warehouse.read(
            table, ["sha_key", "message__id", run_column, *columns]
        ).select(
            "sha_key",
            "message__id",
            F.col(run_column).eqNullSafe(run_id),
            column_map(columns),
        )
        filled_cells = F.map_filter("cells", lambda _, value: value != "")
        return table_df.toDF("sha_key", "message__id", "appended", "cells").select(
            F.lit(table).alias("table_name"),
            "sha_key",
            "message__id",
            "appended",
            F.map_keys(filled_cells).alias("filled_columns"),
            F.map_values(filled_cells).alias("filled_values"),
            F.size(F.map_filter("cells", lambda _, value: value == "")).alias(
                "empty_columns"
            ),
        )

    return union_all(
        map_in_parallel(warehouse.spark, read_table_rows, warehouse.entity_tables())
    )


def load_catalog_tables(landing: Landing, warehouse: CatalogWarehouse) -> DataFrame:
    """Run one scheduled load into catalog tables; report row counts and columns by catalog name."""
    system_tables = [names.BAD_RECORDS, names.DUPLICATE_RECORDS, names.LOAD_AUDIT]
    counts_before_df = count_table_rows(
        warehouse, warehouse.entity_tables() + system_tables, "rows"
    )
    counts_before = dict(collect_metadata(counts_before_df, "tables"))
    result = ingest(landing, warehouse)
    schemas = warehouse.entity_schemas() | {
        t: s for t in system_tables if (s := warehouse.schema(t))
    }
    report_rows = (
        {
            "table": table,
            "area": "audit" if table == names.LOAD_AUDIT else "data",
            "table_name": warehouse.naming.locate(table)[1],
            "rows_before": counts_before.get(table, 0),
            "column_names": sorted(set(schema.columns) - schema.envelope_columns),
        }
        for table, schema in schemas.items()
    )
    ddl = "table string, area string, table_name string, rows_before bigint"
    metadata_df = from_records(
        warehouse.spark, report_rows, f"{ddl}, column_names array<string>"
    )
    run_column = warehouse.stamp_columns[0]
    is_new = F.col(run_column) == (result and result.run_id)
    counts_after_df = (
        warehouse.stacked({table: table for table in schemas}, "table", [run_column])
        .groupBy("table")
        .agg(F.count_if(is_new).alias("run_rows"), F.count("*").alias("rows_after"))
    )
    return (
        metadata_df.join(counts_after_df, "table", "left")
        .fillna(0)
        .select(
            "area",
            "table_name",
            "rows_before",
            "run_rows",
            "rows_after",
            "column_names",
        )
    )


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full feed load, returning each message's outcome without modifying any table."""
    snapshot = Snapshot(spark, data_dir)
    keyed_df = with_content_key(feed_to_intake(snapshot.feed()))
    outcomes_df = predict_outcomes(
        keyed_df.select("position", "entity", "defect", "sha_key"), snapshot
    )
    return outcomes_df.select(F.col("position").alias("msg_seq"), "entity", "outcome")


def load_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all pending batches and return the stored source-to-target reconciliation report."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(snapshot, out_dir)
    stamp = RunStamp()
    result = ingest(snapshot.landing(), warehouse, max_batches=None, stamp=stamp)
    if result is None:
        reconcile(warehouse, stamp, read={})
    return read_load_report(warehouse, result.run_id if result else stamp.run_id)


def audit_commit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stamp: RunStamp = DETERMINISTIC_RUN_STAMP,
) -> DataFrame:
    """Load all pending batches and return the audit table, which records each as completed."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(snapshot, out_dir)
    ingest(snapshot.landing(), warehouse, max_batches=None, stamp=stamp)
    return warehouse.read(names.LOAD_AUDIT, names.AUDIT_COLUMNS)
