"""Create, evolve and describe all-string tables in the Spark catalog."""

from pyspark.sql import SparkSession

from driftload.functions.columns import quote_identifier
from driftload.sources.table_schema import ENVELOPE_DOC, TableSchema


def register_table(
    spark: SparkSession, database: str, table: str, schema: TableSchema, location: str
) -> None:
    """Create or evolve ``database.table`` and point it at ``location``. Idempotent."""
    quoted_name = f"{quote_identifier(database)}.{quote_identifier(table)}"
    location_clause = f"LOCATION {_sql_literal(location)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    create_or_evolve_table(
        spark,
        quoted_name,
        schema,
        f"OPTIONS (recursiveFileLookup true) {location_clause}",
    )
    spark.sql(f"ALTER TABLE {quoted_name} SET {location_clause}")
    spark.catalog.refreshTable(quoted_name)


def create_or_evolve_table(
    spark: SparkSession, quoted_name: str, schema: TableSchema, storage_clause: str = ""
) -> None:
    """Create the table or add its missing columns, which default to '' in existing rows."""
    current = get_table_schema(spark, quoted_name)
    new_cols = [
        col for col in schema.columns if not current or col not in current.columns
    ]
    # Column names come from payloads, so pass them as string literals to prevent SQL injection.
    column_defs = ", ".join(
        f"IDENTIFIER({_sql_literal(quote_identifier(col))}) STRING DEFAULT ''"
        + (
            f" COMMENT {_sql_literal(ENVELOPE_DOC)}"
            if col in schema.envelope_columns
            else ""
        )
        for col in new_cols
    )
    if current is None:
        spark.sql(
            f"CREATE TABLE {quoted_name} ({column_defs}) USING parquet {storage_clause}"
        )
    elif new_cols:
        spark.sql(f"ALTER TABLE {quoted_name} ADD COLUMNS ({column_defs})")


def get_table_schema(spark: SparkSession, quoted_name: str) -> TableSchema | None:
    """Return the table's schema with lowercase column names, or None if it does not exist."""
    if not spark.catalog.tableExists(quoted_name):
        return None
    fields = spark.table(quoted_name).schema
    comments = {field.name.lower(): field.metadata.get("comment") for field in fields}
    envelope_cols = (
        col for col, comment in comments.items() if comment == ENVELOPE_DOC
    )
    return TableSchema(tuple(comments), frozenset(envelope_cols))


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    """Return the table names in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return [table.tableName for table in tables if not table.isTemporary]


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return the location URI of a database."""
    return spark.catalog.getDatabase(quote_identifier(database)).locationUri


def _sql_literal(text: str) -> str:
    """Quote text as a SQL literal, escaping ``${`` to prevent Spark's variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
