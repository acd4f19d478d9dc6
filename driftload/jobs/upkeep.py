"""Maintenance jobs that inspect and repair data written by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from driftload.operators import integrity, profiling
from driftload.plans import erasure, maintenance
from driftload.sources.snapshot import Snapshot
from driftload.sources.warehouse import Sandbox


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tables with their column count, size and last load date."""
    return integrity.build_table_inventory(Snapshot(spark, data_dir))


def column_first_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the run that first populated each payload column. Before it, '' means "not sent yet"."""
    return profiling.find_first_populated_runs(Snapshot(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload columns to identify those that are sparse, constant or no longer populated."""
    return profiling.profile_columns(Snapshot(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each payload column's data type and count the values that would fail to convert."""
    return profiling.propose_types(Snapshot(spark, data_dir))


def verify_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that do not match their hash or raw payload, e.g. due to swapped columns."""
    return integrity.find_corrupt_rows(Snapshot(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the report for every past run from the tables, including unaudited runs."""
    return integrity.summarize_runs(Snapshot(spark, data_dir))


def duplicate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each quarantined duplicate to its original stored row, flagging those with no match."""
    return integrity.trace_duplicates(Snapshot(spark, data_dir))


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid messages from audited batches that are missing from their target table."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.find_missing_records(snapshot.landing_files(), snapshot)


def rekey_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate rows from batch-dependent keys to stable keys and return the old-to-new mapping."""
    return maintenance.rekey(Sandbox(Snapshot(spark, data_dir), out_dir))


def rollback_unaudited_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete rows written by unaudited runs from all tables and report the deletions."""
    return maintenance.roll_back_unaudited(Sandbox(Snapshot(spark, data_dir), out_dir))


def compact_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored rows and return the row retained for each key."""
    return maintenance.compact(Sandbox(Snapshot(spark, data_dir), out_dir))


def clear_null_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the string 'None' with '' in all payload columns and report changes per column."""
    return maintenance.clear_null_texts(Sandbox(Snapshot(spark, data_dir), out_dir))


def erase_deleted_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase contacts deleted in the CRM and their quarantined copies; return a receipt for each."""
    snapshot = Snapshot(spark, data_dir)
    deleted_df = erasure.find_deleted_instances(snapshot.feed(), "contact")
    receipts_df = erasure.erase(Sandbox(snapshot, out_dir), "contact", deleted_df)
    return receipts_df.withColumnRenamed("erased_id", "contact_id")
