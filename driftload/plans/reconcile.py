"""Reconcile row counts against the written files to verify each message was stored exactly once."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.errors import ReconciliationError
from driftload.frames import collect_metadata, from_records
from driftload.functions import json_text
from driftload.functions.columns import cache_expression, string_map
from driftload.sources.target import LoadTarget
from driftload.stamp import RunStamp

_REPORT_TYPES = {
    "table_name": "string",
    "count_read": "bigint",
    "count_loaded": "bigint",
    "difference": "bigint",
    "balanced": "boolean",
}


def reconcile(
    warehouse: LoadTarget, stamp: RunStamp, read: Mapping[str | None, int]
) -> None:
    """Write the run's load report and raise :class:`ReconciliationError` if the totals differ.

    ``read`` holds message counts per entity, with None for unrouted messages. Each entity table is
    short by its rejected and duplicate rows, which the quarantine tables must offset exactly.
    """
    expected_counts = Counter({names.BAD_RECORDS: 0, names.DUPLICATE_RECORDS: 0})
    for entity, message_count in read.items():
        expected_counts[
            names.entity_table_name(entity) if entity else names.BAD_RECORDS
        ] += message_count
    run_column = stamp.column_names[0]
    counts_df = (
        warehouse.read_parts(expected_counts, [stamp.run_id], [run_column])
        .where(F.col(run_column) == stamp.run_id)
        .groupBy("table_name")
        .count()
    )
    actual_counts = Counter(dict(collect_metadata(counts_df, "tables")))
    is_balanced = expected_counts.total() == actual_counts.total()
    report_rows = (
        dict(
            zip(
                _REPORT_TYPES,
                (
                    table,
                    count,
                    actual_counts[table],
                    count - actual_counts[table],
                    is_balanced,
                ),
            )
        )
        for table, count in sorted(expected_counts.items())
    )
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in _REPORT_TYPES.items()
    )
    report = from_records(warehouse.spark, report_rows, schema).withColumns(
        stamp.columns()
    )
    part = stamp.run_id if is_balanced else f"{stamp.run_id}-unbalanced"
    warehouse.append(names.LOAD_REPORT, report, part)
    if not is_balanced:
        raise ReconciliationError(
            f"run {stamp.run_id} of {stamp.started} read {expected_counts.total()} messages "
            f"but wrote {actual_counts.total()} rows"
        )


def read_load_report(warehouse: LoadTarget, run_id: str) -> DataFrame:
    """Return the stored load report for a run."""
    run_column = warehouse.stamp_columns[0]
    return (
        warehouse.read(names.LOAD_REPORT, [*_REPORT_TYPES, run_column])
        .where(F.col(run_column) == run_id)
        .select(
            *(
                F.col(column).cast(data_type)
                for column, data_type in _REPORT_TYPES.items()
            )
        )
    )


def read_written_rows(
    warehouse: LoadTarget, run_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return ``run_id``, ``entity`` and ``outcome`` for every row appended by the given runs.

    Only those runs' files are read; ``run_ids=None`` reads all runs. The entity is '' for messages
    that have none.
    """

    def read_tables(tables: list[str], *columns: str) -> DataFrame:
        selected_columns = [warehouse.stamp_columns[0], "reason", *columns]
        if run_ids is None:
            df = warehouse.stacked(
                {table: table for table in tables}, "table_name", selected_columns
            )
        else:
            df = warehouse.read_parts(tables, run_ids, selected_columns)
        return df.toDF("table_name", "run_id", "reason", *columns)

    outcome = string_map({reason: name for name, reason in names.REASONS.items()})[
        F.col("reason")
    ]
    is_duplicate = F.col("table_name") == names.DUPLICATE_RECORDS
    valid_message_tables = [*warehouse.entity_tables(), names.DUPLICATE_RECORDS]
    routed_df = read_tables(valid_message_tables, "entitylogicalname").select(
        "run_id",
        F.lower("entitylogicalname").alias("entity"),
        F.when(is_duplicate, outcome).otherwise(names.LOADED).alias("outcome"),
    )
    entity = F.when(outcome == names.PAYLOAD_BAD, _quarantined_entity()).otherwise("")
    return routed_df.union(
        read_tables([names.BAD_RECORDS], "entitystring").select(
            "run_id", entity, outcome
        )
    )


@cache_expression
def _quarantined_entity() -> Column:
    return F.lower(
        json_text.parse_untyped_map(F.col("entitystring"))["entitylogicalname"]
    )


def count_outcomes(written_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``records`` by entity and outcome in the output of :func:`read_written_rows`."""
    return written_df.groupBy(*group_columns, "entity", "outcome").agg(
        F.count("*").alias("records")
    )
