"""Read and write published table schemas, stored as ``schema/<table>/<table>.avsc``."""

from driftload.names import is_shortened, shorten_name
from driftload.sources.folder import Folder
from driftload.sources.table_schema import TableSchema


class SchemaFiles:
    """A file-based schema store. A table exists once it has a schema file.

    If a table name was shortened, the full name is stored in a ``_name`` sidecar file.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def tables(self) -> list[str]:
        """Return the names of all tables that have a schema file."""
        return [
            (
                self._folder.read_text(f"schema/{name}/_name")
                if is_shortened(name)
                else name
            )
            for name in self._folder.names("schema")
            if self._folder.exists(f"schema/{name}/{name}.avsc")
        ]

    def text(self, table: str) -> str | None:
        """Return the contents of a table's schema file, or None if it does not exist."""
        name = shorten_name(table)
        return self._folder.read_text(f"schema/{name}/{name}.avsc")

    def schema(self, table: str) -> TableSchema | None:
        """Return a table's parsed schema, or None if it has no schema file."""
        schema_json = self.text(table)
        return None if schema_json is None else TableSchema.from_avro(schema_json)

    def write(self, table: str, schema_json: str) -> None:
        """Atomically create or replace a table's schema file."""
        name = shorten_name(table)
        if is_shortened(name):
            self._folder.write_text(f"schema/{name}/_name", table)
        self._folder.write_text(f"schema/{name}/{name}.avsc", schema_json)
