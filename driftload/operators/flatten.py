"""Flatten nested payloads into string columns."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import with_column_evaluated_once
from driftload.functions import json_text, payload
from driftload.functions.columns import (
    cache_expression,
    let,
    string_array,
    string_map,
    struct_of,
)
from driftload.operators.messages import routed, with_parsed
from driftload.sources.table_schema import TableSchema, evolve_entity_schema
from driftload.stamp import RunStamp


@dataclass(frozen=True)
class EntityLayout:
    """An entity table's schema and column mappings for a run's envelope fields and payload keys."""

    schema: TableSchema
    column_of_field: dict[str, str]
    column_of_key: dict[str, str]

    @classmethod
    def plan(
        cls,
        current_schema: TableSchema | None,
        fields: Iterable[str],
        keys: Iterable[str],
        stamp_columns: tuple[str, str] = names.STAMP_COLUMNS,
    ) -> "EntityLayout":
        """Map fields and keys to columns of a new or existing table, never repurposing a column."""
        base_schema = current_schema or TableSchema(()).stamped_with(stamp_columns)
        used_names = {*base_schema.system_columns, *base_schema.payload_columns}
        field_mapping = {
            field: _resolve_name_collision(field, used_names, names.ENVELOPE_PREFIX)
            for field in fields
        }
        used_names = {
            *base_schema.system_columns,
            *base_schema.envelope_columns,
            *field_mapping.values(),
        }
        key_mapping = {
            key: _resolve_name_collision(key, used_names, names.PAYLOAD_PREFIX)
            for key in keys
        }
        schema = evolve_entity_schema(
            current_schema, key_mapping.values(), field_mapping.values(), stamp_columns
        )
        return cls(schema, field_mapping, key_mapping)

    def table_rows(self, intake: DataFrame, stamp: RunStamp) -> DataFrame:
        """Project keyed intake rows with a ``texts`` value map onto the table schema."""
        mapped_columns = set(self.column_of_field.values())
        system_columns = self.schema.system_columns
        field_columns = [
            column for column in self.schema.columns if column in mapped_columns
        ]
        key_columns = [
            c
            for c in self.schema.columns
            if c not in mapped_columns and c not in system_columns
        ]
        constants = stamp.columns() | {
            "field_columns": string_array(field_columns),
            "moved_fields": _column_rename_map(self.column_of_field),
            "key_columns": string_array(key_columns),
            "moved_keys": _column_rename_map(self.column_of_key),
        }
        with_cells = with_column_evaluated_once(
            intake.withColumns(constants), "cells", _all_cells(system_columns)
        )
        cell_index = {
            c: i for i, c in enumerate((*system_columns, *field_columns, *key_columns))
        }
        # Tables can have hundreds of columns, and SQL strings are much faster to pass to Spark.
        select_exprs = [
            f"get(cells, {cell_index[column]})" for column in self.schema.columns
        ]
        return with_cells.selectExpr(select_exprs).toDF(*self.schema.columns)


def _resolve_name_collision(name: str, used_names: Collection[str], prefix: str) -> str:
    while name in used_names:
        name = prefix + name
    return name


def _column_rename_map(mapping: Mapping[str, str]) -> Column:
    return string_map(
        {name: column for name, column in mapping.items() if name != column}
    )


@cache_expression
def _all_cells(system_columns: tuple[str, ...]) -> Column:
    """Concatenate system, envelope and payload values, keeping the last if keys share a column."""

    def apply_renames(map_column: str, renames_column: str) -> Column:
        renamed = json_text.rename_keys_keep_last(
            F.col(map_column), lambda k: F.coalesce(F.col(renames_column)[k], k)
        )
        return F.when(F.size(renames_column) > 0, renamed).otherwise(F.col(map_column))

    return F.concat(
        F.array(*system_columns),
        _lookup_cells(
            apply_renames("extras", "moved_fields"),
            F.col("field_columns"),
            missing=None,
        ),
        _lookup_cells(apply_renames("texts", "moved_keys"), F.col("key_columns")),
    )


def _lookup_cells(entries: Column, keys: Column, missing: str | None = "") -> Column:
    """Look up an array of keys in a map, returning ``missing`` for absent keys.

    One lookup expression per column would make the generated code too long for the JVM to compile.
    """

    def get_values(lookup: Column) -> Column:
        def get_value(key: Column) -> Column:
            return F.get(
                lookup["values"], F.array_position(lookup["keys"], key).cast("int")
            )

        return F.transform(keys, get_value)

    def lookup_with_default(value_map: Column) -> Column:
        padded = F.array_prepend(F.map_values(value_map), F.lit(missing).cast("string"))
        return let(struct_of(keys=F.map_keys(value_map), values=padded), get_values)

    return let(entries, lookup_with_default)


def _as_columns(array_column: str, columns: Iterable[str]) -> list[Column]:
    return [
        F.get(array_column, index).alias(column) for index, column in enumerate(columns)
    ]


def explode_column_values(feed: DataFrame) -> DataFrame:
    """Return one row per valid message and column, with the value as a string."""
    cells = F.explode(payload.column_values()).alias("column_name", "value_text")
    exploded = routed(feed).select("msg_seq", "entity", cells)
    return exploded.select("msg_seq", "column_name", "entity", "value_text")


def conform_payloads(feed: DataFrame, entity: str, schema: TableSchema) -> DataFrame:
    """Conform an entity's payloads to its table schema, listing unmapped keys in ``other_keys``."""
    original_names = {
        names.PAYLOAD_PREFIX + name: name for name in names.SYSTEM_COLUMNS
    }
    keys = string_array(
        original_names.get(column, column) for column in schema.payload_columns
    )
    unmapped_keys = F.sort_array(F.array_except(F.map_keys("texts"), keys))
    parsed = with_parsed(routed(feed, entity), "texts", payload.values())
    return with_column_evaluated_once(
        parsed, "cells", _lookup_cells(F.col("texts"), keys)
    ).select(
        "msg_seq",
        *_as_columns("cells", schema.payload_columns),
        unmapped_keys.alias("other_keys"),
    )


def explode_child_rows(
    feed: DataFrame, entity: str, key: str, child_keys: Sequence[str]
) -> DataFrame:
    """Explode the array under ``key`` into one row per object.

    A single object is treated as a one-element array. ``line_no`` is the 1-based array position,
    so non-object elements leave gaps in the numbering.
    """

    def as_array(value: Column) -> Column:
        return F.when(value.startswith("["), json_text.elements(value)).otherwise(
            F.array(value)
        )

    elements = F.posexplode(let(payload.tagged_values(key)[key], as_array)).alias(
        "place", "child"
    )
    children = (
        routed(feed, entity)
        .select("msg_seq", "primaryentityid", elements)
        .where(F.col("child").startswith("{"))
    )
    cells = _lookup_cells(payload.nested_values("child"), string_array(child_keys))
    line_no = (F.col("place") + 1).alias("line_no")
    return with_column_evaluated_once(children, "cells", cells).select(
        "msg_seq", line_no, "primaryentityid", *_as_columns("cells", child_keys)
    )
