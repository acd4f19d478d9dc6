"""Warehouse maintenance jobs. Each replaces a table only once fully written and reports changes.

A DataFrame created before a table is replaced keeps reading the old snapshot, which is how the
reports compare before and after.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload import names
from driftload.errors import LoadError
from driftload.frames import (
    collect_metadata,
    with_column_evaluated_once,
    from_records,
    map_in_parallel,
    union_all,
)
from driftload.functions import message
from driftload.functions.columns import quote_identifier
from driftload.operators.dedupe import (
    CONTENT_KEY_COLUMNS,
    prune_stored_keys,
    with_content_key,
)
from driftload.operators.envelopes import quarantine_to_intake
from driftload.operators.profiling import Cells
from driftload.plans.ingest import ingest_named
from driftload.plans.journal import Journal
from driftload.sources.scratch import materialize
from driftload.sources.tables import Tables
from driftload.sources.warehouse import Warehouse


def compact(warehouse: Warehouse) -> DataFrame:
    """Deduplicate on ``sha_key``, keeping the earliest row, and report rows dropped per key."""

    def compact_table(table: str) -> DataFrame:
        before_df = warehouse.read(table)
        earliest_row = F.min_by(
            F.struct("*"), F.struct("load_date", "process__id")
        ).alias("kept")
        warehouse.replace(
            table, before_df.groupBy("sha_key").agg(earliest_row).select("kept.*")
        )
        dropped_counts = before_df.groupBy("sha_key").agg(
            (F.count("*") - 1).alias("rows_dropped")
        )
        after_df = warehouse.read(table, ["sha_key", "load_date", "process__id"])
        return after_df.join(dropped_counts, "sha_key")

    return _for_each_entity_table(warehouse, compact_table)


def rekey(warehouse: Warehouse) -> DataFrame:
    """Recompute each row's stable content key from its raw payload and report the changed keys.

    ``rows_with_key`` greater than ``stored_rows`` indicates duplicates that the legacy keys missed.
    A row whose payload is not intact is left unchanged and reported with the new key ''.
    """

    def rekey_table(table: str) -> DataFrame:
        prefix = F.lit(names.entity_from_table_name(table) + message.KEY_SEPARATOR)
        hash_input = F.concat(prefix, message.extract_hashed_payload("row.sha_key2"))
        # Wrap the row in a struct so that payload columns cannot collide with the added column.
        df = with_column_evaluated_once(
            warehouse.read(table).select(F.struct("*").alias("row")), "text", hash_input
        )
        new_key = message.digest("text")
        rekeyed_row = (
            F.col("row")
            .withField("sha_key", F.coalesce(new_key, "row.sha_key"))
            .withField("sha_key2", F.coalesce("text", "row.sha_key2"))
        )
        rekeyed_df = df.select(rekeyed_row.alias("row")).select("row.*")
        warehouse.replace(
            table, rekeyed_df, expected_rows=warehouse.read(table).count()
        )
        return df.select("row.sha_key", F.coalesce(new_key, F.lit(""))).toDF(
            "old_key", "new_key"
        )

    # Partition rows without a payload by their old key to avoid a skewed window partition.
    is_payload_missing = F.col("new_key") == ""
    content_window = Window.partitionBy(
        "new_key", "table_name", F.when(is_payload_missing, F.col("old_key"))
    )
    rows_with_key = F.when(is_payload_missing, 0).otherwise(
        F.sum("stored_rows").over(content_window)
    )
    return (
        _for_each_entity_table(warehouse, rekey_table)
        .groupBy("table_name", "old_key", "new_key")
        .agg(F.count("*").alias("stored_rows"))
        .withColumn("rows_with_key", rows_with_key)
        .where(F.col("old_key") != F.col("new_key"))
    )


def clear_null_texts(warehouse: Warehouse) -> DataFrame:
    """Replace JSON null placeholders with '' in all payload columns; report counts per column."""
    Journal(warehouse).require_idle()

    def replace_null_text(table: str) -> None:
        columns = [
            quote_identifier(column)
            for column in warehouse.schema(table).payload_columns
        ]
        df = warehouse.read(table)
        warehouse.replace(table, df.replace(names.NULL_TEXT, "", columns), df.count())

    counts_before = Cells(warehouse).counts_equal_to(replaced=names.NULL_TEXT)
    map_in_parallel(warehouse.spark, replace_null_text, warehouse.entity_tables())
    counts_after = Cells(warehouse).counts_equal_to(empty_after="", null_after=None)
    return counts_before.join(counts_after, ["table_name", "column_name"]).select(
        "table_name", "column_name", "replaced", "empty_after", "null_after"
    )


def roll_back_unaudited(warehouse: Warehouse) -> DataFrame:
    """Delete the rows of every unaudited run so that its batches can be reloaded cleanly.

    Rows without a run id are kept, as they belong to no interrupted run. A table is replaced only
    if it has rows to delete and its row counts reconcile. Must not run concurrently with a load.
    """
    quarantine_tables = {names.BAD_RECORDS, names.DUPLICATE_RECORDS}.intersection(
        warehouse.names()
    )
    tables = [*warehouse.entity_tables(), *sorted(quarantine_tables)]
    audited_runs = warehouse.read(names.LOAD_AUDIT, ["process__id"])
    counts_by_run = (
        _read_run_ids(warehouse, tables)
        .dropna()
        .groupBy("process__id", "table_name")
        .count()
    )
    removed_counts = {table: Counter() for table in tables}
    unaudited_runs = counts_by_run.join(audited_runs, "process__id", "left_anti")
    for run_id, table, row_count in collect_metadata(unaudited_runs, "unaudited runs"):
        removed_counts[table][run_id] = row_count
    counts_before = dict(
        collect_metadata(count_table_rows(warehouse, tables, "rows"), "tables")
    )

    def roll_back_table(table: str) -> None:
        is_retained = F.isnull("process__id") | ~F.col("process__id").isin(
            *removed_counts[table]
        )
        retained_df = warehouse.read(table).where(is_retained)
        warehouse.replace(
            table,
            retained_df,
            expected_rows=counts_before[table] - removed_counts[table].total(),
        )

    map_in_parallel(
        warehouse.spark,
        roll_back_table,
        [table for table in tables if removed_counts[table]],
    )
    Journal(warehouse).close()
    columns = ("table_name", "rows_before", "rows_removed", "runs_removed")
    report_rows = (
        dict(
            zip(
                columns,
                (table, counts_before[table], run_counts.total(), sorted(run_counts)),
            )
        )
        for table, run_counts in removed_counts.items()
    )
    schema = "{} string, {} bigint, {} bigint, {} array<string>".format(*columns)
    return (
        from_records(warehouse.spark, report_rows, schema)
        .join(count_table_rows(warehouse, tables, "rows_after"), "table_name")
        .select(
            "table_name", "rows_before", "rows_removed", "rows_after", "runs_removed"
        )
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Load the valid messages from the bad-record table, leaving only invalid ones in it.

    The replay is a regular run, so duplicates go to the duplicate table. Messages are removed from
    the bad-record table only after the run is audited. Reports the outcome per content key.
    """
    quarantined_df = warehouse.read(names.BAD_RECORDS, names.BAD_RECORD_COLUMNS)
    intake = materialize(quarantine_to_intake(quarantined_df), "replay")
    valid_df = intake.where(F.isnull("defect"))
    invalid_df = intake.where(F.isnotnull("defect"))
    result = ingest_named(valid_df, warehouse, f"replay of {names.BAD_RECORDS}")
    warehouse.replace(names.BAD_RECORDS, invalid_df.select(*names.BAD_RECORD_COLUMNS))

    keyed_df = with_content_key(valid_df)
    is_new = F.bool_and(F.col("process__id") == result.run_id)
    outcomes = (
        prune_stored_keys(warehouse.entity_rows(["sha_key", "process__id"]), keyed_df)
        .groupBy(*CONTENT_KEY_COLUMNS)
        .agg(
            F.when(is_new, names.LOADED).otherwise(names.DUP_TABLE).alias("outcome"),
            F.count("*").alias("rows_in_table"),
        )
    )
    return (
        keyed_df.groupBy(*CONTENT_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("load_date").alias("first_rejected"))
        .join(outcomes, CONTENT_KEY_COLUMNS, "left")
    )


def count_table_rows(
    source: Tables, tables: Sequence[str], count_column: str
) -> DataFrame:
    """Return each ``table_name`` with its current row count in ``count_column``."""
    tables_df = from_records(
        source.spark, ({"table_name": t} for t in tables), "table_name string"
    )
    counts = (
        _read_run_ids(source, tables)
        .groupBy("table_name")
        .agg(F.count("*").alias(count_column))
    )
    return tables_df.join(counts, "table_name", "left").fillna(0)


def _read_run_ids(source: Tables, tables: Sequence[str]) -> DataFrame:
    return source.stacked(
        {table: table for table in tables}, "table_name", ["process__id"]
    )


def _for_each_entity_table(
    warehouse: Warehouse, repair_table: Callable[[str], DataFrame]
) -> DataFrame:
    Journal(warehouse).require_idle()
    tables = warehouse.entity_tables()
    if not tables:
        raise LoadError(f"{warehouse.folder.root} has no entity tables")
    return union_all(
        report.select(F.lit(table).alias("table_name"), "*")
        for table, report in zip(
            tables, map_in_parallel(warehouse.spark, repair_table, tables)
        )
    )
