"""Schema evolution and Avro schema serialization for all-string tables."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace

from driftload.names import ENVELOPE_COLUMNS, KEY_COLUMNS, STAMP_COLUMNS

# External readers depend on this Avro record name, field type and default.
_RECORD_NAME = "topLevelRecord"
_FIELD_TYPE = ["string", "null"]
_FIELD_DEFAULT = ""

# Marks envelope columns in schema files and catalogs.
ENVELOPE_DOC = "envelope field"

# Avro field property that stores the original column name when it is not a valid Avro name.
COLUMN_PROPERTY = "column"


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered column names, and which of them hold envelope fields and run metadata."""

    columns: tuple[str, ...]
    envelope_columns: frozenset[str] = frozenset()
    stamp_columns: tuple[str, str] = STAMP_COLUMNS

    def widened(
        self, columns: Iterable[str], envelope_cols: Iterable[str] = ()
    ) -> "TableSchema":
        """Return a copy with any new columns appended, sorted by name."""
        envelope_cols = self.envelope_columns.union(envelope_cols)
        new_cols = sorted(envelope_cols.union(columns).difference(self.columns))
        return TableSchema(
            (*self.columns, *new_cols), envelope_cols, self.stamp_columns
        )

    def stamped_with(self, stamp_columns: tuple[str, str]) -> "TableSchema":
        """Return a copy that treats the given columns as the run ID and start time."""
        return replace(self, stamp_columns=stamp_columns)

    def require_extends(self, previous: "TableSchema | None", table: str) -> None:
        """Raise ``ValueError`` if any column of the previous schema was dropped or moved."""
        if previous and self.columns[: len(previous.columns)] != previous.columns:
            raise ValueError(
                f"columns of {table} can be added, but not dropped or moved"
            )

    @property
    def system_columns(self) -> tuple[str, ...]:
        """The columns common to all entity tables."""
        return (*ENVELOPE_COLUMNS, *self.stamp_columns, *KEY_COLUMNS)

    def origin(self, column: str) -> str:
        """Classify a column as system, envelope or payload."""
        if column in self.system_columns:
            return "system"
        return "envelope" if column in self.envelope_columns else "payload"

    @property
    def payload_columns(self) -> list[str]:
        """The columns that hold payload values."""
        return [column for column in self.columns if self.origin(column) == "payload"]

    @property
    def late_columns(self) -> tuple[str, ...]:
        """The columns that may be missing from older files.

        Key columns come last in a table's initial schema, so anything after them was added later.
        In a table without key columns, any column may be missing.
        """
        if KEY_COLUMNS[-1] in self.columns:
            return self.columns[self.columns.index(KEY_COLUMNS[-1]) + 1 :]
        return self.columns

    def to_avro(self) -> str:
        """Serialize to an Avro record schema in JSON."""
        fields = [
            {"name": column, "type": _FIELD_TYPE, "default": _FIELD_DEFAULT}
            | ({"doc": ENVELOPE_DOC} if column in self.envelope_columns else {})
            for column in self.columns
        ]
        record = {"type": "record", "name": _RECORD_NAME, "fields": fields}
        return json.dumps(record, indent=2, ensure_ascii=False)

    @classmethod
    def from_avro(cls, schema_json: str) -> "TableSchema":
        """Parse an Avro schema produced by :meth:`to_avro`."""
        fields = json.loads(schema_json)["fields"]
        by_name = {field.get(COLUMN_PROPERTY, field["name"]): field for field in fields}
        envelope_cols = (
            name for name, field in by_name.items() if field.get("doc") == ENVELOPE_DOC
        )
        return cls(tuple(by_name), frozenset(envelope_cols))


def evolve_entity_schema(
    current: TableSchema | None,
    payload_cols: Iterable[str],
    envelope_cols: Iterable[str] = (),
    stamp_columns: tuple[str, str] = STAMP_COLUMNS,
) -> TableSchema:
    """Add the given columns to an entity table's schema, or build the schema for a new table."""
    if current is not None:
        return current.widened([*current.system_columns, *payload_cols], envelope_cols)
    envelope_cols = frozenset(envelope_cols)
    entity_cols = (*sorted(envelope_cols), *sorted(set(payload_cols)))
    columns = (*ENVELOPE_COLUMNS, *stamp_columns, *entity_cols, *KEY_COLUMNS)
    return TableSchema(columns, envelope_cols, stamp_columns)
