"""Storage-independent interface for the target tables of a load."""

from abc import abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload import names
from driftload.functions.columns import quote_identifier
from driftload.sources.folder import Folder
from driftload.sources.table_schema import TableSchema
from driftload.sources.tables import Tables


class LoadTarget(Tables):
    """Tables that support appends and additive schema evolution, with one writer at a time.

    Tables are addressed by their logical names in :mod:`driftload.names`, regardless of their
    physical names. ``folder`` holds the journal entry of the run in progress, and
    ``stamp_columns`` names the run ID and start time columns.
    """

    folder: Folder
    stamp_columns: tuple[str, str] = names.STAMP_COLUMNS

    @abstractmethod
    def publish(self, table: str, schema: TableSchema) -> None:
        """Create a table or add columns to it. New columns default to '' for existing rows."""

    @abstractmethod
    def has_part(self, table: str, part: str) -> bool:
        """Return whether ``part`` was ever appended to the table."""

    @abstractmethod
    def read_parts(
        self, tables: Iterable[str], parts: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Read the given ``parts`` of ``tables``, prepending a ``table_name`` column."""

    @abstractmethod
    def _write_part(self, table: str, df: DataFrame, part: str) -> None:
        """Idempotently append rows matching the table schema, completing any interrupted write."""

    def append(
        self, table: str, df: DataFrame, part: str, schema: TableSchema | None = None
    ) -> None:
        """Append rows by column name, creating the table or evolving its schema as needed.

        Columns missing from ``df`` are filled with ''. An existing ``part`` is not written again,
        so reruns are idempotent. New columns are added at the end unless ``schema`` specifies
        their position.
        """
        if schema is None:
            current = self.schema(table)
            schema = (
                current.widened(df.columns)
                if current
                else TableSchema(tuple(df.columns))
            )
        self.publish(table, schema)
        self._write_part(table, conform_to_schema(df, schema), part)

    def reserved_entities(self) -> Collection[str]:
        """Return the entities that cannot have a table because of a name collision."""
        return ()

    def stored_keys(
        self, lookup_df: DataFrame, row_counts: Mapping[str, int], run_id: str
    ) -> DataFrame:
        """Return ``(entity, sha_key)`` pairs written by runs other than ``run_id``.

        The result includes every such pair that occurs in ``lookup_df``, and possibly others.
        ``row_counts`` is an upper bound on the number of rows per entity in ``lookup_df``.
        """
        run_id_col = self.stamp_columns[0]
        tables = {names.entity_table_name(entity): entity for entity in row_counts}
        stored_df = self.stacked(tables, "entity", ["sha_key", run_id_col])
        return stored_df.where(
            ~F.col(quote_identifier(run_id_col)).eqNullSafe(run_id)
        ).select("entity", "sha_key")


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the schema's columns by name, casting to string and filling missing ones with ''."""
    dtypes = dict(df.dtypes)
    if list(dtypes.items()) == [(column, "string") for column in schema.columns]:
        return df
    unknown_cols = dtypes.keys() - set(schema.columns)
    if unknown_cols:
        raise ValueError(f"the table has no column for {sorted(unknown_cols)}")
    exprs = (
        F.col(quote_identifier(c)).cast("string") if c in dtypes else F.lit("")
        for c in schema.columns
    )
    return df.select(*exprs).toDF(*schema.columns)
