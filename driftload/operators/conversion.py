"""Type conversion for values that the tables store as strings."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.frames import with_column_evaluated_once
from driftload.functions import payload
from driftload.functions.columns import alias_columns, collection_literal, matches
from driftload.names import FALSE_TEXT, NULL_TEXT, TRUE_TEXT
from driftload.operators.messages import routed, with_parsed

# Converts a string column to a typed column, returning null for invalid values.
Converter = Callable[[Column], Column]


def has_value(text: Column) -> Column:
    """Return whether a string is neither empty nor the stored representation of JSON null."""
    return ~text.isin("", NULL_TEXT)


def to_amount(text: Column) -> Column:
    """Parse a decimal with up to 15 integer digits, rounding half away from zero to two places."""
    return F.when(
        matches(text, r"-?[0-9]{1,15}(?:\.[0-9]+)?"), text.try_cast("decimal(18,2)")
    )


def to_count(text: Column) -> Column:
    """Parse a non-negative integer of 1 to 9 digits."""
    return F.when(matches(text, "[0-9]{1,9}"), text.try_cast("int"))


def to_boolean(text: Column) -> Column:
    """Parse a boolean, accepting only the exact stored representations of JSON true and false."""
    return F.when(text == TRUE_TEXT, True).when(text == FALSE_TEXT, False)


def to_code(codes: Mapping[str, int]) -> Converter:
    """Build a converter that maps option labels to their integer codes."""
    return lambda text: collection_literal(dict(codes), "map<string,int>")[text]


@dataclass(frozen=True)
class TypedColumn:
    """A column of a typed view, populated from the first of ``keys`` that has a value."""

    name: str
    keys: Sequence[str]
    convert: Converter

    def sent(self, value_map: Column) -> Column:
        """Look up the raw string to convert in ``value_map``, or null if no key has a value."""
        return F.coalesce(
            *(F.when(has_value(value_map[key]), value_map[key]) for key in self.keys)
        )


def typed_view(
    feed: DataFrame, entity: str, columns: Sequence[TypedColumn]
) -> DataFrame:
    """Return an entity's valid messages with typed columns.

    Missing keys, empty strings and JSON nulls become null. A value that fails conversion also
    becomes null, and its column is listed in ``failed_columns``; no row is dropped.
    """
    source_keys = sorted({key for column in columns for key in column.keys})
    parsed = with_parsed(routed(feed, entity), "texts", payload.values(*source_keys))
    parsed = with_column_evaluated_once(
        parsed, "sent", F.array(*(column.sent(F.col("texts")) for column in columns))
    )
    raw_values = {
        column.name: F.get("sent", index) for index, column in enumerate(columns)
    }
    typed_values = {
        column.name: column.convert(raw_values[column.name]) for column in columns
    }
    failed_columns = (
        F.when(raw_values[name].isNotNull() & F.isnull(name), name)
        for name in sorted(typed_values)
    )
    return (
        parsed.select("msg_seq", "sent", *alias_columns(typed_values))
        .withColumn("failed_columns", F.array_compact(F.array(*failed_columns)))
        .drop("sent")
    )
