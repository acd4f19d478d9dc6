"""Tests for diagnosing and salvaging quarantined records, using corrupted synthetic data."""

import json

import pytest

from driftload.frames import from_records
from driftload.jobs import quarantine
from driftload.operators import triage
from tests.bruteforce.data import SnapshotData, record
from tests.support import assert_same_rows, envelope

PAYLOAD = {
    "id": "a1",
    "name": 'Ada "A"',
    "site": {"floor": [1, 2]},
    "revenue": 1250,
    "vip": True,
}
VALID_MESSAGE = envelope("account", PAYLOAD, messageid="m1")
EXPECTED_CAUSES = {
    VALID_MESSAGE: ("none", "sound", ""),
    VALID_MESSAGE[:40]: ("envelope", "cut_off", ""),
    VALID_MESSAGE + " retry 17": ("envelope", "trailing_text", "retry #"),
    VALID_MESSAGE.replace('\\"', '"'): ("envelope", "unescaped_payload", ""),
    VALID_MESSAGE.replace("Ada", "\\Ada"): ("envelope", "bad_escape", ""),
    "502 Bad Gateway": ("envelope", "not_json", "# Bad Gateway"),
    f"[{VALID_MESSAGE}]": ("envelope", "wrapped_in_array", ""),
    envelope(None, PAYLOAD): ("entity", "missing", ""),
    envelope("crm.account", PAYLOAD): ("entity", "unfit_name", "crm.account"),
    envelope("account", None): ("payload", "missing", ""),
    envelope("account", "42"): ("payload", "not_object", "#"),
    envelope("account", "{'id': 'a1'}"): ("payload", "single_quotes", ""),
    envelope("account", '{"id": "a1",}'): ("payload", "bad_syntax", ""),
    envelope("account", json.dumps(json.dumps(PAYLOAD))): (
        "payload",
        "double_encoded",
        "",
    ),
}


def make_quarantine_df(spark, texts):
    rows = (
        {"entitystring": text, "process__id": "r", "load_date": "2025-04-01"}
        for text in texts
    )
    return from_records(
        spark, rows, "entitystring string, process__id string, load_date string"
    )


def test_groups_records_by_cause_with_shortest_example(spark):
    groups_df = triage.group_by_cause(
        make_quarantine_df(
            spark, [*EXPECTED_CAUSES, VALID_MESSAGE[:60], VALID_MESSAGE + " retry 180"]
        )
    )
    repeated_cause_examples = (VALID_MESSAGE[:40], VALID_MESSAGE + " retry 17")
    expected = [
        (*cause, 1 + (text in repeated_cause_examples), text)
        for text, cause in EXPECTED_CAUSES.items()
    ]
    assert_same_rows(
        groups_df.select("level", "cause", "pattern", "records", "example"), expected
    )


def test_salvage_recovers_exactly_the_complete_fields_at_any_truncation_point(spark):
    truncated_messages = [
        VALID_MESSAGE[:length] for length in range(1, len(VALID_MESSAGE))
    ]
    rows = triage.salvage(
        make_quarantine_df(spark, [VALID_MESSAGE, *truncated_messages])
    ).collect()
    rows.sort(key=lambda row: len(row.entitystring))
    assert [row.entitystring for row in rows] == truncated_messages
    for row in rows:
        recovered_payload = json.loads(row.payload or "{}")
        assert recovered_payload == dict(list(PAYLOAD.items())[: row.fields_recovered])
        num_keys_present = sum(f'\\"{key}\\":' in row.entitystring for key in PAYLOAD)
        assert row.fields_recovered >= num_keys_present - 1
        assert (row.entity == "account") == bool(recovered_payload)
    assert rows[-1].message__id == "m1" and rows[-1].payload_complete
    assert not rows[-1].entity_inferred and rows[60].entity_inferred


def test_salvage_repairs_invalid_quoting_and_encoding(spark):
    simple_message = envelope(
        "account", {"id": "a1", "messageid": "own"}, messageid="m1"
    )
    expected = {
        simple_message.replace('\\"', '"'): {"id": "a1", "messageid": "own"},
        VALID_MESSAGE + "]": PAYLOAD,
        envelope("account", "{'id': 'a1'}", messageid="m1"): {"id": "a1"},
        envelope("account", '{"path": "C:\\data"}', messageid="m1"): {
            "path": "C:\\data"
        },
        envelope("account", json.dumps(json.dumps(PAYLOAD)), messageid="m1"): PAYLOAD,
    }
    rows = triage.salvage(make_quarantine_df(spark, expected)).collect()
    assert {row.entitystring: json.loads(row.payload) for row in rows} == expected
    assert {(row.entity, row.message__id) for row in rows} == {("account", "m1")}


@pytest.mark.parametrize("use_odd_rows", [False, True])
def test_triage_accounts_for_every_quarantined_row(
    spark, data_root, odd_dir, use_odd_rows
):
    snapshot_dir = odd_dir if use_odd_rows else data_root / "sf0.01"
    texts = [
        row["entitystring"] for row in SnapshotData(snapshot_dir).rows("bad_records")
    ]
    malformed_count = sum(bool(record(text).defect) for text in texts)

    groups = quarantine.cluster_bad_records(spark, str(snapshot_dir)).collect()
    assert sum(group.records for group in groups) == len(texts) and len(groups) < 40
    assert (
        sum(group.records for group in groups if group.cause != "sound")
        == malformed_count
    )

    salvaged = quarantine.salvage_broken_records(spark, str(snapshot_dir)).collect()
    assert sum(row.copies for row in salvaged) == malformed_count
    repaired = [record(row.repaired_record) for row in salvaged if row.repaired_record]
    assert repaired and not any(message.defect for message in repaired)
