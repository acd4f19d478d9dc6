"""Jobs that populate, triage and replay the quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload import names
from driftload.operators import batches, triage
from driftload.operators.envelopes import records_to_intake
from driftload.operators.quarantine import Rule
from driftload.operators.skew import salted_lookup_join
from driftload.plans import maintenance, screening
from driftload.sources.landing import extract_archived_records
from driftload.sources.snapshot import Snapshot
from driftload.sources.warehouse import Sandbox
from driftload.stamp import RunStamp

HELD_MESSAGES = "held_messages"
FEED_RULES = (
    Rule.is_not_null("_corrupt_record", "Corrupt record"),
    Rule.is_null("messageid", "Missing message id"),
    Rule.equals("eventtype", "Delete", "Delete event"),
)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all raw files, append rejected records to the bad-record table and return them."""
    snapshot = Snapshot(spark, data_dir)
    intake_df = records_to_intake(extract_archived_records(snapshot.landing_files()))
    split = screening.set_aside_rejects(
        intake_df, Sandbox(snapshot, out_dir), RunStamp()
    )
    return split.set_aside.select("position.*", "reason", "message__id", "entitystring")


def quarantine_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append duplicates from all pending batches to the duplicate table and return them."""
    snapshot = Snapshot(spark, data_dir)
    pending_df = batches.pending(
        snapshot.landing_batches(), snapshot.read(names.LOAD_AUDIT, ["id"])
    )
    files_df = salted_lookup_join(
        snapshot.landing_files(), pending_df, ["batch_path"], "file_id", "left_semi"
    )
    valid_df = records_to_intake(extract_archived_records(files_df)).where(
        F.isnull("defect")
    )
    split = screening.set_aside_duplicates(
        valid_df, Sandbox(snapshot, out_dir), RunStamp()
    )
    return split.set_aside.select(
        "position.*", "reason", "message__id", "entitylogicalname", *names.KEY_COLUMNS
    )


def quarantine_by_rule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply :data:`FEED_RULES` to the feed in order and return each message's destination."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(snapshot, out_dir)
    run_id = RunStamp().run_id
    remaining_df = snapshot.feed(for_parsing=False)
    part_names = [f"{run_id}-rule-{index}" for index in range(len(FEED_RULES))]
    for rule, part_name in zip(FEED_RULES, part_names):
        remaining_df = screening.quarantine_by_rules(
            remaining_df,
            [rule],
            remaining_df.columns,
            warehouse,
            HELD_MESSAGES,
            part_name,
        )
    quarantined_df = warehouse.read_parts(
        [HELD_MESSAGES], part_names, ["msg_seq", "reason"]
    )
    return (
        remaining_df.select("msg_seq", F.lit("kept"), F.lit(None))
        .union(
            quarantined_df.select(
                F.col("msg_seq").cast("bigint"), F.lit("quarantine"), "reason"
            )
        )
        .toDF("msg_seq", "destination", "reason")
    )


def replay_bad_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay valid messages that earlier runs rejected; return the outcome per distinct content."""
    return maintenance.replay_quarantine(Sandbox(Snapshot(spark, data_dir), out_dir))


def cluster_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quarantined messages by failure cause, with an example of each."""
    return triage.group_by_cause(_read_bad_records(spark, data_dir))


def salvage_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each malformed record's entity, message ID and intact fields as a loadable record."""
    return triage.salvage(_read_bad_records(spark, data_dir))


def _read_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(names.BAD_RECORDS, names.BAD_RECORD_COLUMNS)
