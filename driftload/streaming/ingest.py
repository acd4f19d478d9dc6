"""End-to-end streaming ingestion from a landing directory."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftload import names
from driftload.operators.batches import pending
from driftload.operators.envelopes import records_to_intake
from driftload.plans.ingest import ingest_named
from driftload.plans.journal import Journal
from driftload.plans.load import DEFAULT_OPTIONS, LoadOptions
from driftload.plans.reconcile import count_outcomes, read_written_rows
from driftload.sources.landing import FolderLanding
from driftload.sources.target import LoadTarget
from driftload.stamp import RunStamp
from driftload.streaming.increments import for_each_increment

_AUDIT_PREFIX = "stream increment "


class StreamingLoad:
    """Loads files as they arrive. Each micro-batch is reconciled and audited as a regular run.

    Files in batch directories already audited by a scheduled load are skipped without being opened.
    """

    def __init__(
        self,
        landing: FolderLanding,
        warehouse: LoadTarget,
        options: LoadOptions = DEFAULT_OPTIONS,
    ):
        self.landing = landing
        self.warehouse = warehouse
        self.options = options

    def start(
        self, max_files: int = 100_000, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint stored in the warehouse."""
        checkpoint_path = self.warehouse.folder.path("_stream_progress")
        return for_each_increment(
            self.landing.watch(max_files), self.load, checkpoint_path, interval
        )

    def load(self, files_df: DataFrame, increment_id: str) -> None:
        """Load one micro-batch.

        The run ID is derived from ``increment_id``, so a replay detects the rows it already wrote.
        """
        audit_id = _AUDIT_PREFIX + increment_id
        stamp = RunStamp(str(uuid.uuid5(uuid.NAMESPACE_OID, increment_id)))
        unfinished_run = Journal(self.warehouse).unfinished(audit_id)
        if not unfinished_run and self.warehouse.has_part(
            names.LOAD_AUDIT, stamp.run_id
        ):
            return
        # Safe to collect: a micro-batch lists at most max_files files.
        pending_files = pending(
            files_df, self.warehouse.read(names.LOAD_AUDIT, ["id"])
        ).collect()
        if pending_files:
            intake = records_to_intake(
                self.landing.records_of_files([file.path for file in pending_files])
            )
            ingest_named(
                intake, self.warehouse, audit_id, stamp=stamp, options=self.options
            )

    def outcomes(self) -> DataFrame:
        """Count the rows the stream has written to the tables, per entity and outcome.

        Micro-batch boundaries are arbitrary, so within-batch and cross-batch duplicates are both
        reported as 'duplicate'.
        """
        audit_df = self.warehouse.read(
            names.LOAD_AUDIT, ["id", self.warehouse.stamp_columns[0]]
        )
        stream_runs_df = audit_df.where(F.col("id").startswith(_AUDIT_PREFIX)).toDF(
            "id", "run_id"
        )
        return (
            count_outcomes(read_written_rows(self.warehouse), "run_id")
            .join(stream_runs_df, "run_id", "left_semi")
            .replace([names.DUP_BATCH, names.DUP_TABLE], "duplicate", "outcome")
            .groupBy("entity", "outcome")
            .agg(F.sum("records").alias("records"))
        )
