"""Read access to the all-string tables of a live warehouse or an export."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from driftload.frames import from_records, map_in_parallel, union_all
from driftload.functions.columns import quote_identifier
from driftload.names import (
    BOOKKEEPING_TABLES,
    entity_table_name,
    entity_from_table_name,
)
from driftload.sources.folder import escape_glob
from driftload.sources.table_schema import TableSchema

# Field metadata for a column declared DEFAULT ''. Spark uses it when a file lacks the column.
_EMPTY_DEFAULT_METADATA = {"EXISTS_DEFAULT": "''"}


def read_strings(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    late: Collection[str] = (),
) -> DataFrame:
    """Read string columns from all Parquet files under ``paths``.

    Columns listed in ``late`` default to '' in files that lack them.
    """
    if not paths:
        return from_records(
            spark, [], ", ".join(f"{quote_identifier(c)} string" for c in columns)
        )
    schema = StructType(
        [
            StructField(
                column,
                StringType(),
                True,
                _EMPTY_DEFAULT_METADATA if column in late else None,
            )
            for column in columns
        ]
    )
    return spark.read.schema(schema).parquet(
        *map(escape_glob, paths), recursiveFileLookup=True
    )


class Tables(ABC):
    """Interface for listing tables and reading them by name."""

    spark: SparkSession

    @abstractmethod
    def names(self) -> list[str]:
        """List the tables that currently exist."""

    @abstractmethod
    def schema(self, table: str) -> TableSchema | None:
        """Return a table's current schema, or None if the table does not exist."""

    @abstractmethod
    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally selecting only ``columns``.

        If ``columns`` is given and the table does not exist, return an empty DataFrame.
        """

    def existing_schema(self, table: str) -> TableSchema:
        """Return a table's current schema, or raise ``LookupError`` if the table does not exist."""
        schema = self.schema(table)
        if schema is None:
            raise LookupError(f"there is no table {table}")
        return schema

    def entity_tables(self) -> list[str]:
        """List the tables that hold loaded messages."""
        return [table for table in self.names() if entity_from_table_name(table)]

    def warehouse_tables(self) -> list[str]:
        """List the entity tables, followed by the bookkeeping tables that loads write."""
        return [
            *self.entity_tables(),
            *(t for t in self.names() if t in BOOKKEEPING_TABLES),
        ]

    def entity_schemas(self) -> dict[str, TableSchema]:
        """Return the schema of each entity table, keyed by table name."""
        tables = self.entity_tables()
        return dict(zip(tables, map_in_parallel(self.spark, self.schema, tables)))

    def entity_rows(
        self, columns: Sequence[str], entities: Iterable[str] | None = None
    ) -> DataFrame:
        """Union ``columns`` across the tables of ``entities`` (default: all), adding ``entity``."""
        tables = self.entity_tables()
        if entities is not None:
            tables = sorted(set(tables).intersection(map(entity_table_name, entities)))
        return self.stacked(
            {table: entity_from_table_name(table) for table in tables},
            "entity",
            columns,
        )

    def stacked(
        self, labels: Mapping[str, str], label_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Union ``columns`` across tables, prepending each table's label as ``label_col``."""
        if not labels:
            return read_strings(self.spark, [], [label_col, *columns])

        def read_with_label(table: str) -> DataFrame:
            return self.read(table, columns).select(
                F.lit(labels[table]).alias(label_col), "*"
            )

        return union_all(map_in_parallel(self.spark, read_with_label, labels))


class ParquetTables(Tables):
    """Tables backed by Parquet files."""

    @abstractmethod
    def data_paths(self, table: str) -> list[str]:
        """List the files or directories that hold a table's current data."""

    def parts(self, table: str) -> list[str]:
        """List immutable files or directories covering the same data as :meth:`data_paths`."""
        return self.data_paths(table)

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        if columns is not None:
            return read_strings(
                self.spark, self.data_paths(table), columns, late=columns
            )
        schema = self.existing_schema(table)
        late_columns = set(schema.late_columns)
        return read_strings(
            self.spark, self.data_paths(table), schema.columns, late_columns
        )
