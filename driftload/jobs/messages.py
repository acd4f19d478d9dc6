"""Jobs that add run metadata to queue feed messages and index, route and flatten them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions import message, payload, times
from driftload.jobs.ingestion import DETERMINISTIC_RUN_STAMP
from driftload.names import entity_table_name
from driftload.operators import conversion, envelopes, flatten, messages, routing
from driftload.operators.conversion import TypedColumn
from driftload.operators.entity_model import EntityModel
from driftload.sources.scratch import materialize, new_scratch_path, write_table
from driftload.sources.snapshot import Snapshot
from driftload.stamp import RunStamp

# Work order priority is a number in older messages and a label in newer ones.
PRIORITIES = {"1": 1, "high": 1, "2": 2, "normal": 2, "3": 3, "low": 3}

WORKORDER_COLUMNS = (
    TypedColumn("totalamount", ["totalamount"], conversion.to_amount),
    TypedColumn(
        "duration_minutes", ["new_minutes", "estimatedduration"], conversion.to_count
    ),
    TypedColumn("priority", ["priority"], conversion.to_code(PRIORITIES)),
    TypedColumn("isbillable", ["isbillable"], conversion.to_boolean),
    TypedColumn("windowstart", ["windowstart"], times.parse_instant),
)


def stamp_messages(
    spark: SparkSession, data_dir: str, stamp: RunStamp | None = DETERMINISTIC_RUN_STAMP
) -> DataFrame:
    """Serialize each message as JSON with run metadata.

    Pass ``stamp=None`` to generate a new run ID and start time.
    """
    return envelopes.stamp_feed(
        Snapshot(spark, data_dir).feed(for_parsing=False), stamp
    )


def index_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign messages a contiguous index ordered by entity name and validate its uniqueness."""
    feed_df = (
        Snapshot(spark, data_dir)
        .feed(for_parsing=False)
        .select("msg_seq", "entitylogicalname")
    )
    indexed_df = materialize(routing.with_row_index(feed_df), "index")
    routing.require_unique(indexed_df, "columnindex")
    return indexed_df


def route_by_entity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write messages to one directory per entity and return a summary of each destination."""
    feed_df = Snapshot(spark, data_dir).feed(for_parsing=False)
    return routing.summarize_destinations(
        routing.fan_out(feed_df, out_dir or new_scratch_path(spark, "routed"))
    )


def payload_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payload as a single JSON object, another JSON value, malformed or missing."""
    return messages.classify_payloads(Snapshot(spark, data_dir).feed())


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all payloads into column names and string values, one row per message and column."""
    return flatten.explode_column_values(Snapshot(spark, data_dir).feed())


def conform_to_table(
    spark: SparkSession, data_dir: str, entity: str = "contact"
) -> DataFrame:
    """Conform an entity's payloads to its table schema and list keys that have no column yet."""
    snapshot = Snapshot(spark, data_dir)
    return flatten.conform_payloads(
        snapshot.feed(), entity, snapshot.schema(entity_table_name(entity))
    )


def typed_workorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed view of work orders across schema versions, reporting conversion failures."""
    return conversion.typed_view(
        Snapshot(spark, data_dir).feed(), "workorder", WORKORDER_COLUMNS
    )


def workorder_product_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the products nested in work orders into a child table, then write and return it."""
    feed_df = Snapshot(spark, data_dir).feed()
    products_df = flatten.explode_child_rows(
        feed_df, "workorder", "products", ("code", "quantity", "unitprice")
    )
    return write_table(products_df, out_dir or new_scratch_path(spark, "product-lines"))


def learn_entity_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier, then predict entities for messages with no usable entity name.

    Three sixteenths of the routed payloads form a holdout set, which is also scored so that
    prediction quality can be evaluated. The split is hash-based to keep duplicates in the same set.
    """
    dataset_split = (
        F.when(F.isnull("entity"), "unrouted")
        .when(message.digest("entitydata") < "3", "holdout")
        .otherwise("training")
    )
    feed_df = Snapshot(spark, data_dir).feed().withColumn("entity", message.entity())
    parsed_df = messages.with_parsed(feed_df, "keys", F.sort_array(payload.keys()))
    examples_df = materialize(
        parsed_df.select("msg_seq", dataset_split.alias("role"), "entity", "keys"),
        "keys",
    )
    is_training = F.col("role") == "training"
    model_path = out_dir or new_scratch_path(spark, "model")
    EntityModel.train(examples_df.where(is_training)).save(model_path)
    return (
        EntityModel.load(spark, model_path)
        .predict(examples_df.where(~is_training), "msg_seq")
        .withColumnRenamed("entity", "known_entity")
        .select("msg_seq", "role", "known_entity", "predicted_entity", "confidence")
    )
