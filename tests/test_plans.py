"""Tests for the physical plan properties that determine whether a job scales to large data."""

import re
from itertools import pairwise

import pytest

from driftload import settings
from driftload.jobs import all_jobs
from driftload.operators import dedupe
from driftload.operators.skew import SLICE
from tests.support import create_large_data_session, capture_spark_events

# Jobs that build a single lazy plan, with their expected payload scan counts under key skew.
PAYLOAD_SCANS = {
    "approx_frequent_values": 1,
    "attribute_changes": 2,
    "batch_volume_alerts": 0,
    "content_keys": 1,
    "discover_keys": 1,
    "flatten_payloads": 1,
    "key_collisions": 1,
    "nested_paths": 1,
    "payload_type_drift": 1,
    "renamed_keys": 2,
    "schema_diff": 1,
    "typed_workorders": 1,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", PAYLOAD_SCANS)
def test_job_runs_in_jvm_without_single_partition_bottlenecks(
    large, odd_dir, plan_of, job
):
    plan = plan_of(all_jobs()[job](large, str(odd_dir)))
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)
    # Global row numbering needs a running sum over slices. Nothing else may use a single partition.
    for node, next_node in pairwise(plan.split("\n\n")):
        if "SinglePartition" in next_node:
            assert re.search(rf"Keys \[1\]: \[{SLICE}#", node)
    assert len(re.findall("ReadSchema: .*entitydata", plan)) == PAYLOAD_SCANS[job]


@pytest.mark.parametrize("job", ["content_keys", "flatten_payloads", "parse_envelopes"])
def test_row_level_jobs_do_not_shuffle(large, odd_dir, plan_of, job):
    assert "Exchange" not in plan_of(all_jobs()[job](large, str(odd_dir)))


def test_filter_does_not_reparse_payload(large, odd_dir, plan_of):
    plan = plan_of(all_jobs()["discover_keys"](large, str(odd_dir)))
    (parse_node,) = [node for node in plan.split("\n\n") if "from_json" in node]
    assert parse_node.count("from_json(StructField(items,ArrayType(MapType") == 1


def test_stored_key_lookup_prunes_unused_columns(large, odd_dir, plan_of):
    plan = plan_of(all_jobs()["dedupe_against_tables"](large, str(odd_dir)))
    assert (
        "ReadSchema: struct<sha_key:string,load_date:string>" in plan
        and "sha_key2" not in plan
    )


def test_keys_are_broadcast_only_up_to_threshold(large, plan_of):
    staged_df = large.range(10).selectExpr(
        "id AS row_id",
        "id AS position",
        "string(id) AS sha_key",
        "'a' AS entity",
        "NULL AS defect",
    )
    stored_df = large.range(5).selectExpr("string(id) AS sha_key", "'a' AS entity")
    assert "BroadcastExchange" in plan_of(
        dedupe.with_outcome(staged_df, stored_df, rows=100)
    )
    assert "BroadcastExchange" not in plan_of(
        dedupe.with_outcome(staged_df, stored_df, rows=101)
    )


@pytest.mark.parametrize(
    ("job", "scans"), [("dedupe_in_batch", 1), ("instance_history", 2)]
)
def test_windows_exclude_payloads_and_payload_scans_are_bounded(
    large, odd_dir, job, scans
):
    plans = "".join(
        capture_spark_events(
            large, lambda: all_jobs()[job](large, str(odd_dir)).collect()
        ).plans
    )
    assert len(re.findall("ReadSchema: .*entitydata", plans)) == scans
    assert not re.search(r"\) Window\nInput .*entitydata", plans)


@pytest.mark.parametrize(("bound", "exchanges"), [(0, 1), (2_000, 0)])
def test_load_shuffles_payloads_at_most_once(spark, odd_dir, bound, exchanges):
    session = create_large_data_session(spark)
    session.conf.set(settings.BROADCAST_KEYS.key, bound)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    load = all_jobs()["load_report"]
    plans = "".join(
        capture_spark_events(session, lambda: load(session, str(odd_dir))).plans
    )
    payload_shuffle_pattern = (
        r"\) Exchange\nInput .*(?:entitydata|record_text|texts|sha_key2|entitystring)"
    )
    assert len(re.findall(payload_shuffle_pattern, plans)) == exchanges
