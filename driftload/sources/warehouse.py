"""All-string Parquet tables that support adding rows and columns without rewriting existing files.

Warehouse directory layout::

    schema/<table>/<table>.avsc    table schema, used by this library and external readers
    <table>/v<n>/<part>/           Parquet files, one part per appending run
    _keys/<table>/                 rebuildable key index for a large entity table

Writes are staged under a hidden name and committed by rename, so an interrupted job never exposes
an incomplete part. The highest ``v<n>`` is the current version; nothing is ever deleted.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.errors import ReconciliationError
from driftload.frames import map_in_parallel, union_all
from driftload.names import entity_table_name, shorten_name
from driftload.sources.catalog import register_table
from driftload.sources.folder import Folder
from driftload.sources.key_index import KeyIndex
from driftload.sources.schema_files import SchemaFiles
from driftload.sources.scratch import new_scratch_path
from driftload.sources.table_schema import TableSchema
from driftload.sources.tables import ParquetTables, read_strings
from driftload.sources.target import LoadTarget, conform_to_schema

_REWRITTEN_PART = "rewritten"


class Warehouse(ParquetTables, LoadTarget):
    """Tables stored under ``root``, also registered in the Spark catalog if ``database`` is set.

    Supports concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.database = database
        self._schemas = SchemaFiles(self.folder)

    def names(self) -> list[str]:
        return self._schemas.tables()

    def schema(self, table: str) -> TableSchema | None:
        return self._schemas.schema(table)

    def data_paths(self, table: str) -> list[str]:
        version_dir = self._current(table)
        return (
            [self.folder.path(version_dir)] if self.folder.exists(version_dir) else []
        )

    def parts(self, table: str) -> list[str]:
        version_dir = self._current(table)
        return [
            self.folder.path(f"{version_dir}/{part}")
            for part in self.folder.names(version_dir)
        ]

    def published_schema(self, table: str) -> str | None:
        """Return the contents of the schema file used by external readers."""
        return self._schemas.text(table)

    def publish(self, table: str, schema: TableSchema) -> None:
        schema.require_extends(self.schema(table), table)
        if schema != self._schemas.schema(table):
            self._schemas.write(table, schema.to_avro())

    def replace(
        self, table: str, df: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Overwrite a table with ``df``, which may be derived from the table itself.

        The new version becomes visible only once it is fully written and its row count matches
        ``expected_rows``, if given. The previous version is retained.
        """
        schema = self.schema(table) or TableSchema(tuple(df.columns))
        with self.folder.drafting(
            f"{shorten_name(table)}/v{self._version(table) + 1}"
        ) as staging_path:
            part_path = f"{staging_path}/{_REWRITTEN_PART}"
            conform_to_schema(df, schema).write.parquet(part_path)
            if expected_rows is not None:
                row_count = read_strings(
                    self.spark, [part_path], schema.columns[:1]
                ).count()
                if row_count != expected_rows:
                    raise ReconciliationError(
                        f"{table} stays as it was: rewritten, it has {row_count} rows "
                        f"instead of {expected_rows}"
                    )
        self.publish(table, schema)
        self._register(table)

    def has_part(self, table: str, part: str) -> bool:
        table_dir = shorten_name(table)
        return any(
            self.folder.exists(f"{table_dir}/{v}/{part}")
            for v in self.folder.names(table_dir)
        )

    def read_parts(
        self, tables: Iterable[str], parts: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Read only the given parts, in one scan. Parts predating a table rewrite are skipped."""
        tables = list(tables)
        candidates = [
            f"{v}/{part}" for v in map(self._current, tables) for part in parts
        ]
        paths = [
            self.folder.path(part) for part in candidates if self.folder.exists(part)
        ]
        if not paths:
            return read_strings(self.spark, [], ["table_name", *columns])
        table_name = F.element_at(F.split("_metadata.file_path", "/"), -4).alias(
            "table_name"
        )
        df = read_strings(self.spark, paths, columns).select(table_name, "*")
        full_names = {
            shorten_name(table): table
            for table in tables
            if shorten_name(table) != table
        }
        return df.replace(full_names, subset="table_name") if full_names else df

    def stored_keys(
        self, lookup_df: DataFrame, row_counts: Mapping[str, int], run_id: str
    ) -> DataFrame:
        def get_entity_keys(entity: str) -> DataFrame | None:
            table = entity_table_name(entity)
            parts = [
                part for part in self.parts(table) if not part.endswith(f"/{run_id}")
            ]
            if not parts:
                return None
            index = self._key_index(table, parts)
            # Indexing only pays off from the second run onward, and a trial load runs only once.
            if len(parts) > 1:
                index.catch_up()
            keys_df = index.candidates(
                lookup_df.where(F.col("entity") == entity), row_counts[entity]
            )
            return keys_df.select(F.lit(entity).alias("entity"), "sha_key")

        key_dfs = [
            df
            for df in map_in_parallel(self.spark, get_entity_keys, row_counts)
            if df is not None
        ]
        return union_all(
            key_dfs or [read_strings(self.spark, [], ["entity", "sha_key"])]
        )

    def superseded(self) -> list[str]:
        """List superseded table versions and index segments, to archive once no longer in use."""
        version_paths = [
            self.folder.path(f"{shorten_name(table)}/v{version}")
            for table in self.names()
            for version in self._versions(table)[:-1]
        ]
        indexes = (
            self._key_index(table, self.parts(table)) for table in self.entity_tables()
        )
        return version_paths + [
            segment for index in indexes for segment in index.superseded()
        ]

    def _write_part(self, table: str, df: DataFrame, part: str) -> None:
        part_dir = f"{self._current(table)}/{part}"
        if not self.folder.exists(part_dir):
            with self.folder.drafting(part_dir) as staging_path:
                df.write.parquet(staging_path)
        self._register(table)

    def _key_index(self, table: str, parts: Sequence[str]) -> KeyIndex:
        return KeyIndex(
            self.spark, self.folder.path(f"_keys/{shorten_name(table)}"), parts
        )

    def _register(self, table: str) -> None:
        if self.database:
            location = self.folder.path(self._current(table))
            schema = self.schema(table)
            register_table(
                self.spark, self.database, shorten_name(table), schema, location
            )

    def _versions(self, table: str) -> list[int]:
        return sorted(
            int(name.removeprefix("v"))
            for name in self.folder.names(shorten_name(table))
        )

    def _version(self, table: str) -> int:
        return max(self._versions(table), default=0)

    def _current(self, table: str) -> str:
        return f"{shorten_name(table)}/v{self._version(table)}"


class Sandbox(Warehouse):
    """A writable, zero-copy overlay on ``base`` that never modifies the base tables.

    Reads combine appended rows with the base files, unless the table has been replaced. Use it
    to test a load or a repair against production tables.
    """

    def __init__(self, base: ParquetTables, root: str | None = None):
        super().__init__(base.spark, root or new_scratch_path(base.spark, "sandbox"))
        self.base = base

    def names(self) -> list[str]:
        return sorted({*self.base.names(), *super().names()})

    def schema(self, table: str) -> TableSchema | None:
        return super().schema(table) or self.base.schema(table)

    def data_paths(self, table: str) -> list[str]:
        base_paths = self.base.data_paths(table) if self._version(table) == 0 else []
        return base_paths + super().data_paths(table)

    def parts(self, table: str) -> list[str]:
        base_parts = self.base.parts(table) if self._version(table) == 0 else []
        return base_parts + super().parts(table)
