"""Tests that streaming job results are unaffected by arrival order, restarts and replays."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from driftload import names
from driftload.plans import maintenance
from driftload.plans.ingest import ingest
from driftload.sources.snapshot import Snapshot
from driftload.streaming.dedupe import StreamingDeduplicator
from driftload.streaming.follow_ups import FollowUpJoin
from driftload.streaming.health import HourlyHealth
from driftload.streaming.increments import read_feed_stream
from driftload.streaming.ingest import StreamingLoad
from driftload.streaming.latest import LatestMessages
from driftload.streaming.schema_alerts import SchemaAlerts
from tests.bruteforce import instances
from tests.bruteforce.data import SnapshotData
from tests.odd_snapshot import write_table
from tests.support import (
    FaultyWarehouse,
    assert_same_rows,
    envelope,
    write_landing_batch,
    run_concurrently,
)

JOBS = {
    "dedupe": StreamingDeduplicator,
    "alerts": SchemaAlerts,
    "health": lambda snapshot, path: HourlyHealth(snapshot.spark, path),
    "latest": lambda snapshot, path: LatestMessages(snapshot.spark, path),
    "bookings": lambda snapshot, path: FollowUpJoin(
        snapshot.spark, path, "workorder", "booking", "workorder", 24 * 3600
    ),
}


def roll_back_checkpoint(checkpoint_dir):
    """Delete the latest commit to simulate a crash before commit, forcing a micro-batch replay."""
    latest_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for filename in (f"{latest_batch_id}", f".{latest_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def data(odd_dir):
    return SnapshotData(odd_dir)


@pytest.fixture(scope="module", params=["spark", "large"])
def result_of(request, odd_dir, data, tmp_path_factory):
    """Provide each job's output for a shuffled feed in three files, with the second replayed."""
    session = request.getfixturevalue(request.param)
    root = tmp_path_factory.mktemp("streams")
    feed = random.Random(6).sample(data.rows("crm_messages"), len(data.feed))

    def run_job(job_name):
        input_dir = root / job_name / "inbox"
        job_dir = root / job_name / "job"
        input_dir.mkdir(parents=True)
        for batch_index, rows in enumerate([feed[:1], feed[1:400], feed[400:]]):
            write_table(input_dir / f"{batch_index}.parquet", rows)
            job = JOBS[job_name](Snapshot(session, str(odd_dir)), str(job_dir))
            job.start(read_feed_stream(session, str(input_dir))).awaitTermination()
            if batch_index == 1:
                roll_back_checkpoint(job_dir / "progress")
        return job.read().collect()

    futures = run_concurrently(
        {job_name: partial(run_job, job_name) for job_name in JOBS}
    )
    return lambda job_name: futures[job_name].result()


def test_deduplicator_emits_each_new_content_key_once(result_of, data):
    rows = result_of("dedupe")
    key_by_seq = {m.msg_seq: m.key for m in data.good}
    expected = [row[:2] for row in instances.stream_dedupe(data)]
    assert_same_rows([(row.sha_key, row.entity) for row in rows], expected)
    assert all(key_by_seq[row.msg_seq] == row.sha_key for row in rows)


def test_each_schema_change_raises_one_alert(result_of, data):
    rows = result_of("alerts")
    messages_by_seq = {m.msg_seq: m for m in data.good}
    assert_same_rows(
        [r[:3] for r in rows], [r[:3] for r in instances.stream_schema_alerts(data)]
    )
    for entity, alert, column, example_seq in rows:
        assert messages_by_seq[example_seq].entity == entity
        assert alert == "new_table" or column in messages_by_seq[example_seq].columns


def test_hourly_counts_include_every_message_once(result_of, data):
    assert_same_rows(result_of("health"), instances.stream_hourly_health(data))


def test_late_messages_do_not_overwrite_newer_state_or_undo_deletes(result_of, data):
    assert_same_rows(result_of("latest"), instances.stream_current_state(data))


def test_follow_up_join_matches_regardless_of_arrival_order(result_of, data):
    assert_same_rows(result_of("bookings"), instances.stream_workorder_bookings(data))


def test_streaming_load_recovers_from_failure_and_replay(
    landing, landing_dir, warehouse, tmp_path
):
    existing_a, new_a, new_b = (
        envelope(entity, {"n": n}) for n, entity in enumerate("aab")
    )
    write_landing_batch(landing_dir, "scheduled", existing_a)
    ingest(landing, warehouse)
    (landing_dir / "scheduled/never-opened.gz").write_text(
        "made up to fail whoever unpacks it"
    )
    # The truncated record is synthetic test data.
    write_landing_batch(landing_dir, "live", existing_a + new_a + new_b, new_a[:20])
    with pytest.raises(StreamingQueryException):
        StreamingLoad(
            landing, FaultyWarehouse(warehouse, "stored_b")
        ).start().awaitTermination()

    load = StreamingLoad(landing, warehouse)
    load.start().awaitTermination()
    roll_back_checkpoint(tmp_path / "warehouse/_stream_progress")
    (landing_dir / "live/later.json").write_text(new_a + envelope("b", {"wider": 1}))
    load.start().awaitTermination()

    expected = [("a", "loaded", 1), ("a", "duplicate", 2), ("b", "loaded", 2)]
    assert_same_rows(load.outcomes(), [*expected, ("", names.ENVELOPE_BAD, 1)])
    maintenance.compact(warehouse)
    assert_same_rows(load.outcomes(), [*expected, ("", names.ENVELOPE_BAD, 1)])
    assert_same_rows(warehouse.read("stored_b", ["n", "wider"]), [("2", ""), ("", "1")])
