"""Tests for the tables jobs write, read back from storage rather than from job return values."""

from functools import partial

import pytest

from driftload import names
from driftload.jobs import all_jobs, landing
from driftload.sources.snapshot import Snapshot
from driftload.sources.warehouse import Warehouse
from tests import odd_snapshot
from tests.bruteforce import instances, loads
from tests.bruteforce.data import SnapshotData
from tests.support import assert_same_rows, run_concurrently

WRITERS = (
    "quarantine_bad_records",
    "quarantine_duplicates",
    "route_by_entity",
    "instance_history",
)


@pytest.fixture(scope="module")
def data(odd_dir):
    return SnapshotData(odd_dir)


@pytest.fixture(scope="module")
def written_by(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("written")
    jobs = all_jobs()
    futures = run_concurrently(
        {
            name: partial(jobs[name], spark, str(odd_dir), str(root / name))
            for name in WRITERS
        }
    )

    def get_output_dir(job_name):
        futures[job_name].result()
        return str(root / job_name)

    return get_output_dir


def test_bad_records_are_appended_with_their_reasons(spark, written_by, data):
    rows = (
        Warehouse(spark, written_by("quarantine_bad_records"))
        .read(names.BAD_RECORDS)
        .collect()
    )
    expected = [
        (reason, text) for _, _, reason, _, text in loads.quarantine_bad_records(data)
    ]
    assert_same_rows(
        [(row.reason, loads.normalize_envelope(row.entitystring)) for row in rows],
        expected,
    )
    assert len({(row.process__id, row.load_date) for row in rows}) == 1


def test_duplicates_are_appended_with_their_reasons_and_keys(spark, written_by, data):
    columns = ["reason", "message__id", "entitylogicalname", *names.KEY_COLUMNS]
    warehouse = Warehouse(spark, written_by("quarantine_duplicates"))
    expected = [row[2:] for row in loads.quarantine_duplicates(data)]
    assert_same_rows(warehouse.read(names.DUPLICATE_RECORDS, columns), expected)


def test_messages_are_written_unchanged_to_entity_partitions(spark, written_by, data):
    feed_df = Snapshot(spark, str(data.folder)).feed()
    reader = spark.read.schema(feed_df.schema.add("entity", "string"))
    routed_df = reader.parquet(written_by("route_by_entity"))
    values_by_seq = {row["msg_seq"]: row.values() for row in data.rows("crm_messages")}
    assert_same_rows(
        routed_df,
        [(*values_by_seq[m.msg_seq], m.entity or "no-entity") for m in data.feed],
    )


def test_history_table_stores_payload_for_each_version(spark, written_by, data):
    payloads_by_seq = {message.msg_seq: message.entitydata for message in data.feed}
    expected = [
        (*row, payloads_by_seq[row[0]]) for row in instances.instance_history(data)
    ]
    assert_same_rows(spark.read.parquet(written_by("instance_history")), expected)


def test_staging_overwrites_previous_run(spark, odd_dir, data, tmp_path):
    staging = Warehouse(spark, str(tmp_path / "staging"))
    landing.split_records(spark, str(odd_dir), staging.folder.root)
    staged_df = staging.read(landing.STAGED_RECORDS, ["record_text"])
    assert_same_rows(staged_df, [(record.text,) for record in data.records])
    landing.split_records(
        spark,
        str(odd_snapshot.write_empty_snapshot(odd_dir, tmp_path)),
        staging.folder.root,
    )
    assert (
        staging.read(landing.STAGED_RECORDS).isEmpty()
        and len(staging.superseded()) == 1
    )
