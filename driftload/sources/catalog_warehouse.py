"""Load existing Spark catalog tables in place, under user-configured names."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import map_in_parallel
from driftload.functions.columns import quote_identifier
from driftload.sources import catalog
from driftload.sources.folder import Folder
from driftload.sources.table_schema import TableSchema
from driftload.sources.tables import read_strings
from driftload.sources.target import LoadTarget, conform_to_schema


@dataclass(frozen=True)
class CatalogNames:
    """Catalog naming configuration. Entity tables are named ``entity_prefix`` plus the entity name.

    Entity and quarantine tables are in ``database``. The audit and load report tables are in
    ``audit_database``, which may be the same database.
    """

    database: str
    audit_database: str
    audit_table: str = names.LOAD_AUDIT
    report_table: str = names.LOAD_REPORT
    bad_table: str = names.BAD_RECORDS
    duplicate_table: str = names.DUPLICATE_RECORDS
    entity_prefix: str = ""
    stamp_columns: tuple[str, str] = names.STAMP_COLUMNS

    def locate(self, table: str) -> tuple[str, str]:
        """Resolve a logical table name to its catalog database and table name."""
        if entity := names.entity_from_table_name(table):
            return self.database, names.shorten_name(self.entity_prefix + entity)
        return {
            names.BAD_RECORDS: (self.database, self.bad_table),
            names.DUPLICATE_RECORDS: (self.database, self.duplicate_table),
            names.LOAD_AUDIT: (self.audit_database, self.audit_table),
            names.LOAD_REPORT: (self.audit_database, self.report_table),
        }[table]


class CatalogWarehouse(LoadTarget):
    """Evolves schemas with ``ALTER TABLE`` and appends with ``INSERT``, never rewriting rows.

    Both databases must exist, and existing tables must use a format that supports column defaults,
    such as Parquet or ORC. New tables use Parquet. Run metadata is stored in a hidden folder under
    the database location.
    """

    def __init__(self, spark: SparkSession, naming: CatalogNames):
        self.spark = spark
        self.naming = naming
        self.stamp_columns = tuple(naming.stamp_columns)
        location = catalog.get_database_location(spark, naming.database)
        self.folder = Folder(spark, f"{location}/_loads")

    def names(self) -> list[str]:
        bookkeeping_tables = [
            table for table in names.BOOKKEEPING_TABLES if self.schema(table)
        ]
        entities = (
            entity for entity, has_key in self._named_like_entities().items() if has_key
        )
        return sorted([*bookkeeping_tables, *map(names.entity_table_name, entities)])

    def reserved_entities(self) -> Collection[str]:
        """Return entity names that collide with bookkeeping tables or tables lacking ``sha_key``."""
        unmanaged = {
            name for name, has_key in self._named_like_entities().items() if not has_key
        }
        return unmanaged | self._bookkeeping_entities()

    def schema(self, table: str) -> TableSchema | None:
        schema = catalog.get_table_schema(self.spark, self._name(table))
        return schema and schema.stamped_with(self.stamp_columns)

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        if columns is None:
            return self.spark.table(self._name(table)).toDF(
                *self.existing_schema(table).columns
            )
        schema = self.schema(table)
        if schema is None:
            return read_strings(self.spark, [], columns)
        exprs = (
            F.col(quote_identifier(c)) if c in schema.columns else F.lit("")
            for c in columns
        )
        return self.spark.table(self._name(table)).select(*exprs).toDF(*columns)

    def publish(self, table: str, schema: TableSchema) -> None:
        schema.require_extends(self.schema(table), table)
        entity, (_, physical_name) = names.entity_from_table_name(
            table
        ), self.naming.locate(table)
        if entity and names.is_shortened(physical_name):
            self.folder.write_text(f"names/{physical_name}", entity)
        catalog.create_or_evolve_table(self.spark, self._name(table), schema)

    def has_part(self, table: str, part: str) -> bool:
        """Check for the run's rows, scanning the table only if their insert was ever started."""
        if not self.folder.exists(self._insert_note(table, part)):
            return False
        return not self.read_parts([table], [part], []).isEmpty()

    def read_parts(
        self, tables: Iterable[str], parts: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        run_id_col = self.stamp_columns[0]
        df = self.stacked(
            {t: t for t in tables}, "table_name", sorted({run_id_col, *columns})
        )
        parts_df = df.where(F.col(quote_identifier(run_id_col)).isin(*parts))
        return parts_df.select("table_name", *map(quote_identifier, columns))

    def _write_part(self, table: str, df: DataFrame, part: str) -> None:
        if not self.has_part(table, part):
            self.folder.write_text(self._insert_note(table, part), "")
            # insertInto matches columns by position, and the catalog may put partition columns last.
            conform_to_schema(df, self.schema(table)).write.insertInto(
                self._name(table)
            )
            self.spark.catalog.refreshTable(self._name(table))

    def _name(self, table: str) -> str:
        return ".".join(map(quote_identifier, self.naming.locate(table)))

    def _insert_note(self, table: str, part: str) -> str:
        return f"inserts/{part}/{names.shorten_name(table)}"

    def _entity_of(self, physical_name: str) -> str | None:
        if names.is_shortened(physical_name):
            return self.folder.read_text(f"names/{physical_name}")
        prefix = self.naming.entity_prefix
        return (
            physical_name[len(prefix) :] if physical_name.startswith(prefix) else None
        )

    def _bookkeeping_entities(self) -> set[str]:
        identifiers = map(self.naming.locate, names.BOOKKEEPING_TABLES)
        same_db_tables = (
            table.lower() for db, table in identifiers if db == self.naming.database
        )
        return set(filter(None, map(self._entity_of, same_db_tables)))

    def _named_like_entities(self) -> dict[str, bool]:
        """Map each entity name derived from a table name to whether that table has ``sha_key``."""
        tables = catalog.list_table_names(self.spark, self.naming.database)
        entities = (
            set(filter(None, map(self._entity_of, tables)))
            - self._bookkeeping_entities()
        )
        schemas = map_in_parallel(
            self.spark, self.schema, map(names.entity_table_name, entities)
        )
        return {
            entity: "sha_key" in schema.columns
            for entity, schema in zip(entities, schemas)
        }
