"""Tests for the results and idempotency of table maintenance operations."""

import pytest

from driftload import names
from driftload.errors import ReconciliationError
from driftload.frames import from_records
from driftload.operators.messages import split_into_increments
from driftload.plans import erasure, maintenance
from driftload.plans.current_state import CurrentState
from driftload.sources.snapshot import Snapshot
from driftload.sources.warehouse import Sandbox, Warehouse
from tests.bruteforce.data import SYSTEM_COLUMNS, SnapshotData, record, sha
from tests.bruteforce.instances import upsert_current_state
from tests.bruteforce.loads import erased_rows
from tests.bruteforce.stored import hashed_payload
from tests.support import assert_same_rows, envelope

TABLE = "stored_account"


@pytest.fixture
def sandbox(spark, odd_dir):
    return Sandbox(Snapshot(spark, str(odd_dir)))


@pytest.fixture(scope="module")
def data(odd_dir):
    return SnapshotData(odd_dir)


def as_tuples(rows):
    return [tuple(row.values()) for row in rows]


def test_compaction_keeps_one_unmodified_row_per_key(sandbox, data):
    maintenance.compact(sandbox)
    compacted_rows = sandbox.read(TABLE).collect()
    assert sorted(row.sha_key for row in compacted_rows) == sorted(
        {r["sha_key"] for r in data.rows(TABLE)}
    )
    assert set(map(tuple, compacted_rows)) <= set(as_tuples(data.rows(TABLE)))
    assert maintenance.compact(sandbox).where("rows_dropped > 0").isEmpty()


def test_rekeying_changes_only_key_columns(sandbox, data):
    def rekey_row(row):
        payload = hashed_payload(row["sha_key2"])
        hash_input = f"account||{payload}"
        return (
            row | {"sha_key": sha(hash_input), "sha_key2": hash_input}
            if payload
            else row
        )

    maintenance.rekey(sandbox)
    assert_same_rows(sandbox.read(TABLE), as_tuples(map(rekey_row, data.rows(TABLE))))
    assert maintenance.rekey(sandbox).where("new_key != ''").isEmpty()


def test_clear_null_texts_replaces_only_exact_matches_in_payload_columns(sandbox, data):
    sandbox.append(
        TABLE, sandbox.spark.sql("SELECT 'None' AS eventtype, 'None' AS `a.b`"), "odd"
    )
    input_rows = [row | {"a.b": ""} for row in data.rows(TABLE)]
    input_rows.append(dict.fromkeys(input_rows[0], "") | {"eventtype": "None"})
    expected = [
        [v if c in SYSTEM_COLUMNS or v != "None" else "" for c, v in row.items()]
        for row in input_rows
    ]
    maintenance.clear_null_texts(sandbox)
    assert_same_rows(sandbox.read(TABLE), expected)
    assert maintenance.clear_null_texts(sandbox).where("replaced > 0").isEmpty()


def test_rollback_keeps_exactly_the_audited_rows(sandbox, data):
    maintenance.roll_back_unaudited(sandbox)
    audited_run_ids = {row["process__id"] for row in data.rows(names.LOAD_AUDIT)}
    for table in (TABLE, names.BAD_RECORDS, names.LOAD_AUDIT):
        expected = (
            row for row in data.rows(table) if row["process__id"] in audited_run_ids
        )
        assert_same_rows(sandbox.read(table), as_tuples(expected))
    assert maintenance.roll_back_unaudited(sandbox).where("rows_removed > 0").isEmpty()


def test_rollback_keeps_rows_without_a_run_id(spark, warehouse):
    df = spark.sql("VALUES 'done', 'done', NULL, 'stopped' AS rows(process__id)")
    warehouse.append(TABLE, df, "given")
    warehouse.append(names.LOAD_AUDIT, df.where("process__id = 'done'"), "given")
    assert_same_rows(
        maintenance.roll_back_unaudited(warehouse), [(TABLE, 4, 1, 3, ["stopped"])]
    )
    assert_same_rows(warehouse.read(TABLE), [("done",), ("done",), (None,)])


def test_rewrite_with_row_count_mismatch_is_not_committed(sandbox, data):
    original_rows = data.rows(TABLE)
    with pytest.raises(ReconciliationError, match="has 3 rows"):
        sandbox.replace(
            TABLE, sandbox.read(TABLE).limit(3), expected_rows=len(original_rows)
        )
    assert_same_rows(sandbox.read(TABLE), as_tuples(original_rows))


def test_erasure_removes_exactly_the_reported_rows(sandbox, data):
    deleted_df = erasure.find_deleted_instances(sandbox.base.feed(), "contact")
    erasure.erase(sandbox, "contact", deleted_df)
    _, *erased_by_table = zip(*erased_rows(data))
    for table, erased_groups in zip(
        ("stored_contact", names.BAD_RECORDS, names.DUPLICATE_RECORDS), erased_by_table
    ):
        expected = [
            row
            for row in data.rows(table)
            if not any(row in group for group in erased_groups)
        ]
        assert len(expected) < len(data.rows(table))
        assert_same_rows(sandbox.read(table), as_tuples(expected))
    assert sandbox.superseded() == []
    assert {
        row[2:] for row in erasure.erase(sandbox, "contact", deleted_df).collect()
    } == {(0, 0, 0)}


def test_erasure_matches_ids_as_substrings_of_malformed_records(large, tmp_path):
    # The truncated records are synthetic.
    erased_texts = [
        '{"cut":"xxé]^ 1y',
        "ab",
        "aab é]^ 1ab",
        envelope("Contact", {"masterid": "ab"}),
    ]
    retained_texts = ["a b é]^ ", "AB", envelope("account", {"owner": "ab"})]
    warehouse = Warehouse(large, str(tmp_path))
    bad_records = (
        {"entitystring": text, "process__id": "run"}
        for text in erased_texts + erased_texts[:1] + retained_texts
    )
    bad_records_df = from_records(
        large, bad_records, "entitystring string, process__id string"
    )
    warehouse.append(names.BAD_RECORDS, bad_records_df, "given")
    contacts_sql = "VALUES ('ab', 'ab', ''), (NULL, 'ab', ''), ('abc', NULL, '')"
    contacts_df = large.sql(contacts_sql).toDF("primaryentityid", "id", "process__id")
    warehouse.append("stored_contact", contacts_df, "given")
    deleted_df = large.sql(
        "VALUES ('ab', 1), ('é]^ 1', 2), ('none', 3) AS ids(erased_id, delete_seq)"
    )
    report_df = erasure.erase(warehouse, "contact", deleted_df)
    assert_same_rows(
        report_df, [("ab", 1, 2, 3, 0), ("é]^ 1", 2, 0, 3, 0), ("none", 3, 0, 0, 0)]
    )
    assert_same_rows(
        warehouse.read(names.BAD_RECORDS, ["entitystring"]), zip(retained_texts)
    )
    assert_same_rows(warehouse.read("stored_contact"), [("abc", None, "")])


def test_quarantine_replay_leaves_only_invalid_rows_and_is_idempotent(sandbox, data):
    maintenance.replay_quarantine(sandbox)
    invalid_rows = (
        row
        for row in data.rows(names.BAD_RECORDS)
        if record(row["entitystring"]).defect
    )
    assert_same_rows(sandbox.read(names.BAD_RECORDS), as_tuples(invalid_rows))
    stored_count = sandbox.entity_rows(["sha_key"]).count()
    assert maintenance.replay_quarantine(sandbox).isEmpty()
    assert sandbox.entity_rows(["sha_key"]).count() == stored_count


def test_current_state_merges_are_order_independent_and_idempotent(
    spark, odd_dir, data, tmp_path
):
    snapshot = Snapshot(spark, str(odd_dir))
    state = CurrentState(spark, str(tmp_path))
    earlier_df, later_df = split_into_increments(snapshot.feed(), 2)
    state.merge_feed(later_df)
    state.start_from(snapshot)
    state.merge_feed(earlier_df)
    state.merge_feed(later_df)
    assert_same_rows(state.read().drop("attributes"), upsert_current_state(data))
    expected_attributes = {message.key: message.columns for message in data.good}
    merged_rows = state.read().where("merge_action != 'kept'").collect()
    assert all(
        row.attributes == expected_attributes[row.sha_key] for row in merged_rows
    )
