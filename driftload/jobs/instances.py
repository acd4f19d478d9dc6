"""Jobs that derive the state, history and relationships of CRM instances from change messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.names import entity_table_name
from driftload.operators import history, links
from driftload.operators.messages import split_into_increments
from driftload.plans.current_state import CurrentState
from driftload.sources.scratch import new_scratch_path, write_table
from driftload.sources.snapshot import Snapshot

# Maps each foreign key in the payload to the entity it references.
FOREIGN_KEY_TARGETS = {
    "parentaccountid": "account",
    "parentcustomerid": "account",
    "serviceaccount": "account",
    "masterid": "contact",
    "reportedbycontact": "contact",
    "workorder": "workorder",
}


def upsert_current_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_increments: int = 2,
) -> DataFrame:
    """Seed a current-state table from the warehouse, upsert the feed and return the table."""
    snapshot = Snapshot(spark, data_dir)
    state = CurrentState(spark, out_dir or new_scratch_path(spark, "current-state"))
    state.start_from(snapshot)
    for increment_df in split_into_increments(snapshot.feed(), num_increments):
        state.merge_feed(increment_df)
    return state.read().drop("attributes")


def merge_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial updates (changed keys only) into each instance's full current attributes."""
    return history.merge_latest_attributes(Snapshot(spark, data_dir).feed())


def instance_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all instance versions with their payloads and return their validity intervals."""
    versions_df = history.build_validity_intervals(Snapshot(spark, data_dir).feed())
    return write_table(versions_df, out_dir or new_scratch_path(spark, "history")).drop(
        "entitydata"
    )


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log with old and new values."""
    return history.find_changed_attributes(Snapshot(spark, data_dir).feed())


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each instance's version numbers, which indicate missing or corrupt changes."""
    snapshot = Snapshot(spark, data_dir)
    stored_df = snapshot.entity_rows(["primaryentityid", history.VERSION_KEY])
    return history.find_version_gaps(snapshot.feed(), stored_df)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions with conflicting payloads, which require a tiebreaker when merging."""
    return history.find_version_conflicts(Snapshot(spark, data_dir).feed())


def workorder_account_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account name at the time of each work order change using an as-of join."""
    feed_df = Snapshot(spark, data_dir).feed()
    joined_df = history.join_as_of(
        feed_df, "workorder", "serviceaccount", "account", "name"
    )
    return joined_df.toDF("msg_seq", "account_id", "account_seq", "account_name")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference instances that were never delivered."""
    snapshot = Snapshot(spark, data_dir)
    stored_df = snapshot.entity_rows(["primaryentityid"], FOREIGN_KEY_TARGETS.values())
    return links.find_dangling_references(
        snapshot.feed(), stored_df, FOREIGN_KEY_TARGETS
    )


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root and depth in the hierarchy, flagging cycles in its ancestry."""
    accounts_df = links.resolve_hierarchy(
        Snapshot(spark, data_dir).feed(), "account", "parentaccountid"
    )
    return accounts_df.select(
        F.col("node").alias("account_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("in_loop"),
    )


def merged_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contact IDs that belong to the same person by following merges transitively."""
    snapshot = Snapshot(spark, data_dir)
    stored_df = snapshot.read(
        entity_table_name("contact"), ["primaryentityid", "masterid"]
    )
    groups_df = links.cluster_linked_ids(
        snapshot.feed(), stored_df, "contact", "masterid"
    )
    return groups_df.withColumnRenamed("node", "contact_id")
