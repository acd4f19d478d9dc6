"""Quarantine rejected rows with a reason, so they are never lost and never fail a load."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.functions.columns import quote_identifier, string_map
from driftload.stamp import RunStamp

# The quarantine table for each outcome, and the columns of each table.
TABLE_BY_OUTCOME = {
    names.ENVELOPE_BAD: names.BAD_RECORDS,
    names.UNROUTED: names.BAD_RECORDS,
    names.PAYLOAD_BAD: names.BAD_RECORDS,
    names.DUP_BATCH: names.DUPLICATE_RECORDS,
    names.DUP_TABLE: names.DUPLICATE_RECORDS,
}
COLUMNS_BY_TABLE = {
    names.BAD_RECORDS: names.BAD_RECORD_COLUMNS,
    names.DUPLICATE_RECORDS: names.DUPLICATE_COLUMNS,
}


class SplitResult(NamedTuple):
    """The valid and the rejected rows. Each input row appears in exactly one of the two."""

    kept: DataFrame
    set_aside: DataFrame


@dataclass(frozen=True)
class Rule:
    """A validation rule that rejects rows with ``reason`` if ``column`` meets ``condition``."""

    column: str
    condition: Callable[[Column], Column]
    reason: str

    @classmethod
    def is_null(cls, column: str, reason: str) -> "Rule":
        """Reject rows where the column is null; empty strings are kept."""
        return cls(column, F.isnull, reason)

    @classmethod
    def is_not_null(cls, column: str, reason: str) -> "Rule":
        """Reject rows where the column is not null."""
        return cls(column, F.isnotnull, reason)

    @classmethod
    def equals(cls, column: str, value: object, reason: str) -> "Rule":
        """Reject rows where the column equals ``value``; nulls are kept."""
        return cls(column, lambda col: col == value, reason)


def split_by_rules(
    df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
) -> SplitResult:
    """Reject rows matching any rule, keeping ``columns`` and the first matching rule's ``reason``.

    Rules on columns missing from ``df`` are skipped. Valid rows are returned unchanged.
    """
    existing_columns = {column.lower() for column in df.columns}
    reasons = (
        F.when(rule.condition(F.col(quote_identifier(rule.column))), rule.reason)
        for rule in rules
        if rule.column.lower() in existing_columns
    )
    first_reason = F.coalesce(*reasons, F.lit(None).cast("string"))
    rejected_df = df.where(first_reason.isNotNull())
    return SplitResult(
        kept=df.where(first_reason.isNull()),
        set_aside=rejected_df.select(
            *map(quote_identifier, columns), first_reason.alias("reason")
        ),
    )


def reason() -> Column:
    """Return the quarantine reason for a row's ``outcome``."""
    return string_map(names.REASONS)[F.col("outcome")]


def destination() -> Column:
    """Return the quarantine table for a row's ``outcome``, or null if the row is loaded."""
    return string_map(TABLE_BY_OUTCOME)[F.col("outcome")]


def table_rows(df: DataFrame, table: str, stamp: RunStamp) -> DataFrame:
    """Project intake rows with ``outcome`` and ``entitystring`` to a quarantine table's schema."""
    stamped_df = df.withColumns(stamp.columns() | {"reason": reason()})
    column_mapping = dict(zip(names.STAMP_COLUMNS, stamp.column_names))
    return stamped_df.select(
        *(column_mapping.get(column, column) for column in COLUMNS_BY_TABLE[table])
    )
