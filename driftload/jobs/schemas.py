"""Jobs for payload schema discovery, drift detection and table schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload import names
from driftload.frames import from_records, map_in_parallel
from driftload.functions.columns import column_map
from driftload.operators import discovery, drift, history
from driftload.operators.messages import routed
from driftload.operators.profiling import Cells
from driftload.plans.ingest import ingest_feed
from driftload.sources.scratch import new_scratch_path, write_table
from driftload.sources.snapshot import Snapshot
from driftload.sources.table_schema import evolve_entity_schema
from driftload.sources.warehouse import Sandbox


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's payload keys with their occurrence and null counts."""
    return discovery.profile_key_presence(Snapshot(spark, data_dir).feed())


def sampled_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview payload keys and estimate their frequencies from a 10% sample of messages."""
    return discovery.estimate_key_counts(
        Snapshot(spark, data_dir).feed(for_parsing=False)
    )


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity's observed payload key sets by descending frequency."""
    return discovery.rank_key_sets(Snapshot(spark, data_dir).feed())


def nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON paths within nested values, which the tables store as opaque strings."""
    return discovery.extract_leaf_paths(Snapshot(spark, data_dir).feed())


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would break a table schema or silently map to the same column."""
    return discovery.find_key_problems(Snapshot(spark, data_dir).feed())


def payload_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each key's JSON type, which are not visible in all-string tables."""
    return drift.detect_type_drift(Snapshot(spark, data_dir).feed())


def renamed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely key renames, which split an attribute across two columns."""
    return history.detect_key_renames(Snapshot(spark, data_dir).feed())


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table schema changes each batch would cause, without loading it."""
    snapshot = Snapshot(spark, data_dir)
    return drift.diff_against_tables(snapshot.feed(), snapshot)


def schema_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a table of when each column first appeared and whether it is still sent."""
    history_df = drift.build_column_history(Snapshot(spark, data_dir).feed())
    return write_table(history_df, out_dir or new_scratch_path(spark, "schema-history"))


def publish_schemas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evolve each entity table's Avro schema to fit the feed, then publish and return it."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(snapshot, out_dir)
    columns_by_entity = drift.collect_names(
        drift.get_incoming_columns(snapshot.feed()).drop("first_seq")
    )

    def publish_schema(table: str) -> dict:
        columns = columns_by_entity.get(names.entity_from_table_name(table), ())
        schema = evolve_entity_schema(warehouse.schema(table), columns)
        warehouse.publish(table, schema)
        schema_json = warehouse.published_schema(table)
        return {
            "table_name": table,
            "field_names": schema.columns,
            "schema_json": schema_json,
        }

    tables = {
        *warehouse.entity_tables(),
        *map(names.entity_table_name, columns_by_entity),
    }
    ddl = "table_name string, field_names array<string>, schema_json string"
    return from_records(
        spark, map_in_parallel(spark, publish_schema, sorted(tables)), ddl
    )


def evolve_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the full feed and list all entity table columns, flagging the newly added ones."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(snapshot, out_dir)
    baseline_df = Cells(warehouse, lambda schema: schema.columns).columns
    ingest_feed(snapshot.feed(), warehouse, "queue feed")
    old_columns_df = baseline_df.select(
        "table_name", "column_name", F.lit(False).alias("is_new")
    )
    return (
        Cells(warehouse, lambda schema: schema.columns)
        .counts_equal_to(empty_rows="")
        .join(old_columns_df, ["table_name", "column_name"], "left")
        .fillna(True, "is_new")
        .select(
            "table_name", "column_name", "ordinal", "is_new", "table_rows", "empty_rows"
        )
    )


def load_entity_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entity: str = "workorder",
) -> DataFrame:
    """Load one entity's messages and return the appended rows with payload columns unpivoted."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(snapshot, out_dir)
    table = names.entity_table_name(entity)
    result = ingest_feed(
        routed(snapshot.feed(), entity), warehouse, f"queue feed of {entity}"
    )
    columns = evolve_entity_schema(warehouse.schema(table), ()).payload_columns
    return (
        warehouse.read(table, ["sha_key", "message__id", "process__id", *columns])
        .where(F.col("process__id") == result.run_id)
        .select("sha_key", "message__id", F.explode(column_map(columns)))
        .withColumnsRenamed({"key": "column_name", "value": "value_text"})
        .select("sha_key", "column_name", "message__id", "value_text")
    )
