"""Execute a load run: classify messages, write them to their tables, reconcile, then audit.

The input is read and staged once, partitioned by entity, with a single copy of each payload.
Outcomes are computed from keys alone, and only the duplicates, normally few, are joined back.
Payloads are therefore not shuffled, or shuffled once if there are too many duplicates to broadcast.
Only counts and a bounded number of column names are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload import names, settings
from driftload.frames import (
    collect_metadata,
    with_column_evaluated_once,
    map_in_parallel,
    run_in_parallel,
)
from driftload.functions import message, payload
from driftload.operators import dedupe, envelopes, quarantine
from driftload.operators.flatten import EntityLayout
from driftload.operators.surplus import Admission, count_most_common_names
from driftload.plans.journal import Journal, Run
from driftload.plans.reconcile import reconcile
from driftload.sources.scratch import Scratch
from driftload.sources.target import LoadTarget
from driftload.stamp import RunStamp

# Sentinels for the staging partition of rejected records and the owner of envelope fields.
# Entity names never contain a hyphen, so these cannot collide with one.
_REJECTS, _ENVELOPE = "set-aside", "the-envelope"

# Caps the number of files a run writes to each table, to avoid small files.
_MIN_ROWS_PER_FILE = 3_000


@dataclass(frozen=True)
class LoadOptions:
    """Deduplication key and storage options. Keep them the same for all runs of a warehouse.

    ``key_columns`` are envelope columns, such as eventtype, to include in the content key.
    ``batch_wide_keys`` selects the legacy key, computed over all columns of a run, instead.
    ``null_text`` is the string stored for JSON null; None stores SQL null.
    ``max_columns`` limits table width; additional fields share one overflow column.
    """

    key_columns: tuple[str, ...] = ()
    batch_wide_keys: bool = False
    null_text: str | None = names.NULL_TEXT
    max_columns: int = 5_000

    def __post_init__(self) -> None:
        if not set(self.key_columns) <= set(names.ENVELOPE_COLUMNS):
            raise ValueError(
                f"key columns must be among {', '.join(names.ENVELOPE_COLUMNS)}"
            )
        if self.key_columns and self.batch_wide_keys:
            raise ValueError("batch-wide keys take no further key columns")


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class RunResult:
    """A completed run and its record counts by batch and outcome."""

    run: Run
    records: Counter[tuple[str, str]]

    @property
    def run_id(self) -> str:
        """The ``process__id`` of the rows that the run wrote."""
        return self.run.stamp.run_id


def complete_run(
    warehouse: LoadTarget,
    run: Run,
    intake: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> RunResult:
    """Load, reconcile and audit a started run. On failure, retry with the same run and input.

    Writes are atomic per table. A retry excludes the run's own rows from duplicate detection and
    skips tables that were already written.
    """
    with Scratch(warehouse.spark, "load") as scratch:
        routable_df = envelopes.unroute_reserved_entities(
            intake, warehouse.reserved_entities()
        )
        staged_df = _stage_messages(routable_df, options, scratch)
        read_counts = dict(
            collect_metadata(staged_df.groupBy("entity").count(), "entities")
        )
        routed_counts = {
            entity: count for entity, count in read_counts.items() if entity
        }
        incoming_keys = staged_df.where(F.col("shelf") != _REJECTS)
        stored_keys = warehouse.stored_keys(
            incoming_keys, routed_counts, run.stamp.run_id
        )
        classified_df = _assign_outcomes(
            staged_df, stored_keys, sum(read_counts.values()), scratch
        )
        writer = _TableWriter(warehouse, classified_df, run.stamp, options)
        outcome_counts, _ = run_in_parallel(
            warehouse.spark,
            lambda: _count_batch_outcomes(classified_df),
            lambda: writer.write(read_counts),
        )
    reconcile(warehouse, run.stamp, read_counts)
    Journal(warehouse).commit(run)
    return RunResult(run, outcome_counts)


def _stage_messages(
    intake: DataFrame, options: LoadOptions, scratch: Scratch
) -> DataFrame:
    """Stage messages with a content key and ``row_id``, partitioned by ``shelf``."""
    partition = F.when(
        F.isnull("defect"), message.entity_folder(F.col("entity"))
    ).otherwise(_REJECTS)
    keyed_df = _with_keys(envelopes.strip_payload_from_record(intake), options, scratch)
    return scratch.table(
        dedupe.with_row_id(keyed_df).withColumn("shelf", partition), "shelf"
    )


def _with_keys(intake: DataFrame, options: LoadOptions, scratch: Scratch) -> DataFrame:
    if not options.batch_wide_keys:
        # The hash input duplicates the payload, so drop it here and rebuild it when needed.
        return dedupe.with_content_key(intake, options.key_columns).drop("sha_key2")
    staged_df = scratch.table(intake)
    is_valid = F.isnull("defect")
    keyed_df = dedupe.with_batch_wide_key(
        staged_df.where(is_valid), ["entity"], "position"
    )
    return keyed_df.drop("key_count").unionByName(
        staged_df.where(~is_valid), allowMissingColumns=True
    )


def _assign_outcomes(
    staged_df: DataFrame, stored_keys: DataFrame, row_count: int, scratch: Scratch
) -> DataFrame:
    """Add the ``outcome`` column. ``row_count`` is the number of rows in ``staged_df``."""
    keys = staged_df.select(
        "row_id", "shelf", "position", "defect", *dedupe.CONTENT_KEY_COLUMNS
    )
    duplicates = scratch.table(
        dedupe.with_outcome(keys, stored_keys, row_count)
        .where(F.col("outcome").isin(names.DUP_BATCH, names.DUP_TABLE))
        .select("row_id", "shelf", F.col("outcome").alias("copy"))
    )
    broadcast_threshold = settings.BROADCAST_KEYS.of(staged_df.sparkSession)
    can_broadcast = (
        row_count <= broadcast_threshold or duplicates.count() <= broadcast_threshold
    )
    joined_df = staged_df.join(
        F.broadcast(duplicates) if can_broadcast else duplicates,
        ["row_id", "shelf"],
        "left",
    )
    classified_df = joined_df.withColumn(
        "outcome", F.coalesce("defect", "copy", F.lit(names.LOADED))
    )
    return classified_df if can_broadcast else scratch.table(classified_df, "shelf")


def _count_batch_outcomes(classified_df: DataFrame) -> Counter[tuple[str, str]]:
    counts = collect_metadata(
        classified_df.groupBy("batch_path", "outcome").count(), "batches"
    )
    return Counter({(batch, outcome): count for batch, outcome, count in counts})


@dataclass(frozen=True)
class _TableWriter:
    """Appends classified messages to their target tables in parallel."""

    warehouse: LoadTarget
    judged: DataFrame
    stamp: RunStamp
    options: LoadOptions

    def write(self, read_counts: Mapping[str | None, int]) -> None:
        """Write every table that has incoming rows, widest first."""
        key_counts_by_table, loaded_df = run_in_parallel(
            self.warehouse.spark,
            lambda: count_most_common_names(
                self._sent_names(), self.options.max_columns
            ),
            self._loaded,
        )
        field_counts = key_counts_by_table.pop(_ENVELOPE, Counter())

        def write_table(table: str) -> None:
            if entity := names.entity_from_table_name(table):
                entity_df = loaded_df.where(
                    F.col("shelf") == names.shorten_name(entity)
                )
                self._load(
                    table,
                    _coalesce_for_write(entity_df, read_counts[entity]),
                    field_counts,
                    key_counts_by_table[table],
                )
            else:
                self._set_aside(table, sum(read_counts.values()))

        tables_by_width = sorted(
            key_counts_by_table, key=lambda table: -len(key_counts_by_table[table])
        )
        map_in_parallel(self.warehouse.spark, write_table, tables_by_width)

    def _sent_names(self) -> DataFrame:
        """Return ``(owner, name)`` for each table's incoming payload keys and envelope fields."""
        is_loaded = F.col("outcome") == names.LOADED
        entity_table = F.concat(F.lit(names.ENTITY_TABLE_PREFIX), "entity")
        table = F.coalesce(quarantine.destination(), entity_table)
        payload_keys = F.when(
            is_loaded, F.array_distinct(F.transform("member_names", F.lower))
        )
        envelope_fields = self.judged.select(
            F.lit(_ENVELOPE), F.explode(F.map_keys("extras"))
        )
        return (
            self.judged.select(table, F.explode_outer(payload_keys))
            .union(envelope_fields)
            .toDF("owner", "name")
        )

    def _loaded(self) -> DataFrame:
        """Return new messages with payload values in ``texts``, as a plan shared by all tables."""
        df = self._with_key_text(self.judged.where(F.col("outcome") == names.LOADED))
        return with_column_evaluated_once(
            df, "texts", payload.values(null_text=self.options.null_text)
        )

    def _load(
        self,
        table: str,
        df: DataFrame,
        field_counts: Counter[str],
        key_counts: Counter[str],
    ) -> None:
        current_schema = self.warehouse.schema(table)
        admission = Admission.decide(
            current_schema, field_counts, key_counts, self.options.max_columns
        )
        layout = EntityLayout.plan(
            current_schema, admission.fields, admission.keys, self.stamp.column_names
        )
        output_df = layout.table_rows(admission.apply(df), self.stamp)
        self.warehouse.append(table, output_df, self.stamp.run_id, layout.schema)

    def _set_aside(self, table: str, max_rows: int) -> None:
        partition_filter = (F.col("shelf") == _REJECTS) == (table == names.BAD_RECORDS)
        quarantined_df = self.judged.where(
            partition_filter & (quarantine.destination() == table)
        )
        restored_df = envelopes.restore_full_record(
            self._with_key_text(_coalesce_for_write(quarantined_df, max_rows))
        )
        entity_string = envelopes.entitystring(self.stamp.column_names)
        stamped_df = restored_df.withColumns(self.stamp.columns()).withColumn(
            "entitystring", entity_string
        )
        output_df = quarantine.table_rows(stamped_df, table, self.stamp)
        self.warehouse.append(table, output_df, self.stamp.run_id)

    def _with_key_text(self, df: DataFrame) -> DataFrame:
        if self.options.batch_wide_keys:
            return df
        hash_input = message.key_text("entity", "entitydata", *self.options.key_columns)
        return df.withColumn("sha_key2", hash_input)


def _coalesce_for_write(df: DataFrame, max_rows: int) -> DataFrame:
    return df.coalesce(math.ceil(max_rows / _MIN_ROWS_PER_FILE))
