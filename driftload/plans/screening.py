"""Standalone quarantine steps, for pipelines that load the remaining rows elsewhere."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.operators import dedupe, quarantine
from driftload.operators.envelopes import entitystring
from driftload.operators.quarantine import Rule, SplitResult
from driftload.sources.scratch import materialize
from driftload.sources.tables import Tables
from driftload.sources.warehouse import Warehouse
from driftload.stamp import RunStamp


def predict_outcomes(keyed_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``outcome`` a run would assign to each keyed intake row. No table is modified."""
    staged_df = materialize(dedupe.with_row_id(keyed_df), "screened")
    outcome_df = dedupe.with_outcome(
        staged_df, tables.entity_rows(["sha_key"]), staged_df.count()
    )
    return outcome_df.drop("row_id")


def set_aside_rejects(
    intake_df: DataFrame, warehouse: Warehouse, stamp: RunStamp
) -> SplitResult:
    """Append invalid intake rows to the bad-record table."""
    invalid_df = intake_df.where(F.isnotnull("defect")).withColumn(
        "outcome", F.col("defect")
    )
    return SplitResult(
        kept=intake_df.where(F.isnull("defect")),
        set_aside=_set_aside(invalid_df, warehouse, names.BAD_RECORDS, stamp),
    )


def set_aside_duplicates(
    valid_df: DataFrame, warehouse: Warehouse, stamp: RunStamp
) -> SplitResult:
    """Append duplicates of earlier input rows or of stored rows to the duplicate table."""
    outcome_df = predict_outcomes(dedupe.with_content_key(valid_df), warehouse)
    is_new = F.col("outcome") == names.LOADED
    return SplitResult(
        kept=outcome_df.where(is_new).drop("outcome"),
        set_aside=_set_aside(
            outcome_df.where(~is_new), warehouse, names.DUPLICATE_RECORDS, stamp
        ),
    )


def _set_aside(
    df: DataFrame, warehouse: Warehouse, table: str, stamp: RunStamp
) -> DataFrame:
    text_cols = {"reason": quarantine.reason(), "entitystring": entitystring()}
    rejected_df = materialize(
        df.withColumns(stamp.columns()).withColumns(text_cols), "set-aside"
    )
    warehouse.append(
        table, quarantine.table_rows(rejected_df, table, stamp), stamp.run_id
    )
    return rejected_df


def quarantine_by_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    columns: Sequence[str],
    warehouse: Warehouse,
    table: str,
    part: str,
) -> DataFrame:
    """Append ``columns`` of the rows matching any rule to a quarantine table and return the rest.

    The table is created on the first non-empty write. Appends are idempotent per ``part``.
    """
    split = quarantine.split_by_rules(df, rules, columns)
    if not split.set_aside.isEmpty():
        warehouse.append(table, split.set_aside, part)
    return split.kept
