"""Migrate tables written by another loader into a warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from driftload import names
from driftload.errors import QualityError
from driftload.frames import map_in_parallel
from driftload.functions.columns import quote_identifier
from driftload.sources.target import LoadTarget

_PART = "imported"
_FIXED_COLUMNS = {
    names.BAD_RECORDS: names.BAD_RECORD_COLUMNS,
    names.DUPLICATE_RECORDS: names.DUPLICATE_COLUMNS,
    names.LOAD_AUDIT: names.AUDIT_COLUMNS,
    names.LOAD_REPORT: names.STAMP_COLUMNS,
}


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return a catalog database's tables, in any format, keyed by warehouse table name.

    A table with content keys is assumed to be named after its entity. Unrelated tables are skipped.
    """
    tables = {}
    for table in (
        entry.name for entry in spark.catalog.listTables(database) if entry.namespace
    ):
        df = spark.table(f"{quote_identifier(database)}.{quote_identifier(table)}")
        if table in names.BOOKKEEPING_TABLES or names.entity_from_table_name(table):
            tables[table] = df
        elif set(names.KEY_COLUMNS) <= set(df.columns):
            tables[names.entity_table_name(table)] = df
    return tables


def import_tables(
    tables: Mapping[str, DataFrame],
    warehouse: LoadTarget,
    renames: Mapping[str, str] | None = None,
) -> None:
    """Copy tables, lowercasing and then renaming columns while preserving their order.

    The import is idempotent. Nothing is copied unless every table has the columns required by
    later loads.
    """
    renames = renames or {}
    normalized_tables = {
        table: df.toDF(
            *(renames.get(column.lower(), column.lower()) for column in df.columns)
        )
        for table, df in tables.items()
    }
    for table, df in normalized_tables.items():
        required_columns = _FIXED_COLUMNS.get(
            table, names.STAMP_COLUMNS + names.KEY_COLUMNS
        )
        if missing := [
            column for column in required_columns if column not in df.columns
        ]:
            raise QualityError(f"{table} has no column {', '.join(missing)}")
    map_in_parallel(
        warehouse.spark,
        lambda name: warehouse.append(name, normalized_tables[name], _PART),
        normalized_tables,
    )
