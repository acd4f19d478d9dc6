"""Jobs that inspect and parse the raw files in the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.names import LOAD_AUDIT
from driftload.operators import batches, envelopes
from driftload.plans.ingest import BATCHES_PER_RUN
from driftload.sources.landing import extract_archived_records, split_files
from driftload.sources.scratch import new_scratch_path
from driftload.sources.snapshot import Snapshot
from driftload.sources.warehouse import Warehouse

STAGED_RECORDS = "staged_records"


def batch_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch directory with its date, file count and size."""
    snapshot = Snapshot(spark, data_dir)
    return batches.list_batches(snapshot.landing_batches(), snapshot.landing_files())


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches not yet in the audit table and the run that will load each."""
    snapshot = Snapshot(spark, data_dir)
    audit_df = snapshot.read(LOAD_AUDIT, ["id"])
    return batches.plan_backlog(
        snapshot.landing_batches(), audit_df, snapshot.landing_files(), BATCHES_PER_RUN
    )


def split_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split all raw files into records and overwrite the staging table with them."""
    staging = Warehouse(spark, out_dir or new_scratch_path(spark, "staging"))
    records_df = split_files(Snapshot(spark, data_dir).landing_files())
    staging.replace(STAGED_RECORDS, records_df)
    typed_columns = (F.col(column).cast(dtype) for column, dtype in records_df.dtypes)
    return staging.read(STAGED_RECORDS).select(*typed_columns)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into envelope columns, keeping malformed text in a separate column."""
    return envelopes.envelope_columns(_read_landing_records(spark, data_dir))


def envelope_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each batch's envelope schema to expose new fields and type changes."""
    return envelopes.infer_envelope_types(_read_landing_records(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered with identical content and match each to its first occurrence."""
    return batches.find_duplicate_files(Snapshot(spark, data_dir).landing_files())


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches with overlapping messages, e.g. after an upstream re-export."""
    return batches.overlap(
        envelopes.records_to_intake(_read_landing_records(spark, data_dir))
    )


def _read_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_archived_records(Snapshot(spark, data_dir).landing_files())
