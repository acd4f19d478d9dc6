"""Tests for loading from real folders: stored output, schema evolution and failure recovery.

All messages, including the corrupted ones, are synthetic.
"""

import gzip
import json

import pytest

from driftload import names, settings
from driftload.errors import LoadError, ReconciliationError, UnfinishedRunError
from driftload.functions.columns import quote_identifier
from driftload.plans import maintenance
from driftload.plans.ingest import ingest, drain_backlog
from driftload.plans.load import LoadOptions
from driftload.plans.reconcile import read_load_report
from driftload.sources.landing import FolderLanding
from driftload.sources.warehouse import Warehouse
from driftload.stamp import RunStamp
from tests.bruteforce.data import LEADING_COLUMNS, sha
from tests.support import (
    FaultyWarehouse,
    assert_same_rows,
    envelope,
    write_landing_batch,
)

STAMP = RunStamp("run-1", "2025-05-01 06:00:00")
ADA_MESSAGE = envelope(
    "Account", {"Name": "Ada", "vip": True}, eventtype="Create", messageid="m1", depth=2
)
ADA_DUPLICATE_MESSAGE = envelope(
    "account", {"Name": "Ada", "vip": True}, eventtype="Delete", messageid="m2"
)
BO_MESSAGE = envelope("contact", {"name": None})
MIXED_BATCH = (
    ADA_MESSAGE
    + ADA_DUPLICATE_MESSAGE
    + BO_MESSAGE
    + "\r\n"
    + envelope("contact", "[1]")
    + envelope("a/b", {})
    + ADA_MESSAGE[:30]
)


def sizes(warehouse):
    counts_df = maintenance.count_table_rows(warehouse, warehouse.names(), "rows")
    return {
        table: count
        for table, count in counts_df.collect()
        if table != names.LOAD_REPORT
    }


MIXED_BATCH_ROW_COUNTS = {
    "stored_account": 1,
    "stored_contact": 1,
    "bad_records": 3,
    "duplicate_records": 1,
    "load_audit": 1,
}


def test_single_run_accounts_for_every_record(landing, landing_dir, warehouse):
    write_landing_batch(landing_dir, "first [a+b] 100%", MIXED_BATCH, "", " \n")
    ingest(landing, warehouse, stamp=STAMP)

    stamp = (STAMP.run_id, STAMP.started)
    hash_input = 'account||{"Name": "Ada", "vip": true}'
    accounts_df = warehouse.read("stored_account")
    assert accounts_df.columns == [
        *LEADING_COLUMNS,
        "depth",
        "name",
        "vip",
        "sha_key",
        "sha_key2",
    ]
    envelope_values = ("Account", "Create", "m1", None, None)
    assert_same_rows(
        accounts_df,
        [(*envelope_values, *stamp, "2", "Ada", "True", sha(hash_input), hash_input)],
    )
    assert_same_rows(
        warehouse.read("stored_contact", ["depth", "name"]), [(None, "None")]
    )

    (duplicate,) = warehouse.read(names.DUPLICATE_RECORDS).collect()
    reason = names.REASONS[names.DUP_BATCH]
    assert duplicate[1:] == (
        *stamp,
        reason,
        "m2",
        "account",
        sha(hash_input),
        hash_input,
    )
    assert json.loads(duplicate.entitystring) == {
        "entitydata": '{"Name": "Ada", "vip": true}',
        "entitylogicalname": "account",
        "eventtype": "Delete",
        "message__id": "m2",
        "process__id": STAMP.run_id,
        "load_date": STAMP.started,
    }
    rejects = dict(
        warehouse.read(names.BAD_RECORDS, ["reason", "entitystring"]).collect()
    )
    assert (
        len(rejects) == 3
        and rejects[names.REASONS[names.ENVELOPE_BAD]] == ADA_MESSAGE[:30]
    )

    batch_path = str(landing_dir / "first [a+b] 100%")
    assert_same_rows(
        warehouse.read(names.LOAD_AUDIT), [(batch_path, "2025-04-01", *stamp)]
    )
    assert_same_rows(
        read_load_report(warehouse, STAMP.run_id),
        [
            ("stored_account", 2, 1, 1, True),
            ("stored_contact", 2, 1, 1, True),
            ("bad_records", 2, 3, -1, True),
            ("duplicate_records", 0, 1, -1, True),
        ],
    )
    assert ingest(landing, warehouse) is None
    with pytest.raises(LoadError, match="used before"):
        ingest(landing, warehouse, stamp=STAMP, reload=True)


def test_schema_evolves_without_rewriting_existing_files(
    spark, landing, landing_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), database="growing")
    edge_case_payload = {
        "a.b": 1,
        "it's `x`": 2,
        "${env:HOME}": 3,
        "": 4,
        "sha_key": 5,
        "depth": 6,
    }
    write_landing_batch(
        landing_dir, "z", envelope("account", {"name": "Ada", "tier": "1"})
    )
    write_landing_batch(landing_dir, "y")
    write_landing_batch(
        landing_dir,
        "x",
        envelope("account", edge_case_payload | {"NAME": "Bo"}, depth=7, tier=8),
    )

    runs = drain_backlog(landing, warehouse, max_batches=1)
    next(runs)
    old_files = {
        path: path.read_bytes() for path in tmp_path.rglob("stored_*/**/*.parquet")
    }
    assert [list(result.run.batches) for result in runs] == [
        [str(landing_dir / b)] for b in "yx"
    ]
    assert old_files and all(
        path.read_bytes() == content for path, content in old_files.items()
    )

    added_columns = {
        "": "4",
        "${env:home}": "3",
        "a.b": "1",
        "depth": "7",
        "envelope_tier": "8",
        "it's `x`": "2",
        "payload_depth": "6",
        "payload_sha_key": "5",
    }
    for table_df in (
        warehouse.read("stored_account"),
        spark.table("growing.stored_account"),
    ):
        assert table_df.columns == [
            *LEADING_COLUMNS,
            "name",
            "tier",
            "sha_key",
            "sha_key2",
            *added_columns,
        ]
        actual_df = table_df.select(
            "name", "tier", *map(quote_identifier, added_columns)
        )
        assert_same_rows(
            actual_df, [("Ada", "1", *[""] * 8), ("Bo", "", *added_columns.values())]
        )
    schema_files = list((tmp_path / "warehouse/schema/stored_account").iterdir())
    assert [file.name for file in schema_files] == ["stored_account.avsc"]
    fields = json.loads(schema_files[0].read_text())["fields"]
    assert [field["name"] for field in fields] == table_df.columns


@pytest.mark.parametrize("table", ["stored_contact", names.LOAD_AUDIT])
def test_interrupted_run_resumes_without_duplicating_rows(
    landing, landing_dir, warehouse, table
):
    write_landing_batch(landing_dir, "first", MIXED_BATCH)
    with pytest.raises(OSError):
        ingest(landing, FaultyWarehouse(warehouse, table), stamp=STAMP)
    assert (
        "stored_account" in warehouse.names()
        and names.LOAD_AUDIT not in warehouse.names()
    )
    with pytest.raises(UnfinishedRunError):
        maintenance.compact(warehouse)

    write_landing_batch(landing_dir, "arrived meanwhile", BO_MESSAGE)
    assert ingest(landing, warehouse).run_id == STAMP.run_id
    assert sizes(warehouse) == MIXED_BATCH_ROW_COUNTS


def test_run_with_data_loss_is_not_audited_and_can_be_rolled_back(
    landing, landing_dir, warehouse
):
    write_landing_batch(landing_dir, "first", MIXED_BATCH)
    with pytest.raises(ReconciliationError, match="read 6 messages but wrote 5"):
        ingest(
            landing,
            FaultyWarehouse(warehouse, "stored_contact", silently=True),
            stamp=STAMP,
        )
    assert names.LOAD_AUDIT not in warehouse.names()
    assert {
        row.balanced for row in read_load_report(warehouse, STAMP.run_id).collect()
    } == {False}

    maintenance.roll_back_unaudited(warehouse)
    ingest(landing, warehouse)
    assert sizes(warehouse) == MIXED_BATCH_ROW_COUNTS


def test_options_add_event_type_to_content_key_and_preserve_nulls(
    landing, landing_dir, warehouse
):
    write_landing_batch(
        landing_dir,
        "first",
        ADA_MESSAGE + ADA_DUPLICATE_MESSAGE + BO_MESSAGE + envelope("contact", {}),
    )
    ingest(
        landing,
        warehouse,
        options=LoadOptions(key_columns=("eventtype",), null_text=None),
    )
    accounts = warehouse.read("stored_account").collect()
    assert sorted(row.sha_key2.rpartition("||")[2] for row in accounts) == [
        "Create",
        "Delete",
    ]
    assert all(row.sha_key == sha(row.sha_key2) for row in accounts)
    assert_same_rows(warehouse.read("stored_contact", ["name"]), [(None,), ("",)])


def test_batch_wide_keys_include_all_columns_in_run(landing, landing_dir, warehouse):
    write_landing_batch(
        landing_dir,
        "first",
        envelope("a", {"y": 1}) * 2 + envelope("a", {"x": None}) + ADA_MESSAGE[:30],
    )
    ingest(landing, warehouse, options=LoadOptions(batch_wide_keys=True))
    hash_inputs = ['||1||{"y": 1}', 'None||||{"x": null}']
    assert_same_rows(
        warehouse.read("stored_a", names.KEY_COLUMNS),
        [(sha(t), t) for t in hash_inputs],
    )


def test_deduplication_keeps_first_record_across_splits_and_compressed_files(
    spark, landing_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    messages = [
        envelope("a", {"n": number // 150}, messageid=str(number))
        for number in range(450)
    ]
    write_landing_batch(landing_dir, "first", "\n".join(messages[:299]))
    (landing_dir / "first/later.json.gz").write_bytes(
        gzip.compress("".join(messages[299:]).encode())
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    ingest(FolderLanding(session, str(landing_dir)), warehouse)
    assert_same_rows(
        warehouse.read("stored_a", ["message__id"]), [("0",), ("150",), ("300",)]
    )


def test_column_overflow_with_long_entity_name_preserves_all_values(
    spark, landing_dir, tmp_path
):
    session, entity = spark.newSession(), "x" * 300
    session.conf.set(settings.METADATA_ROWS.key, "20")
    messages = (
        envelope(entity, {"name": "Ada", f"id-{n}": n}, **{f"f{n}": 1})
        for n in range(60)
    )
    write_landing_batch(landing_dir, "first", "".join(messages))
    duplicate = envelope(entity, {"name": "Ada", "id-7": 7})
    write_landing_batch(
        landing_dir,
        "second",
        duplicate + envelope(entity, {"city": "Pav", "surplus": "own"}),
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"), database="flooded")
    landing = FolderLanding(session, str(landing_dir))
    options = LoadOptions(max_columns=20)
    runs = list(drain_backlog(landing, warehouse, max_batches=1, options=options))

    assert [run.records.total() for run in runs] == [60, 2]
    assert sizes(warehouse) == {
        f"stored_{entity}": 61,
        "duplicate_records": 1,
        "load_audit": 2,
    }
    table_df = warehouse.read(f"stored_{entity}").drop(*names.SYSTEM_COLUMNS)
    assert table_df.columns == ["surplus", "name", "city", "payload_surplus"]
    surplus_template = '{"payload":{"id-%d":"%d"},"envelope":{"f%d":"1"}}'
    expected = [(surplus_template % (n, n, n), "Ada", "", "") for n in range(60)]
    assert_same_rows(table_df, [*expected, ("", "", "Pav", "own")])


def test_load_options_and_run_stamps_are_validated():
    with pytest.raises(ValueError):
        LoadOptions(key_columns=("name",))
    with pytest.raises(ValueError):
        LoadOptions(key_columns=("eventtype",), batch_wide_keys=True)
    with pytest.raises(ValueError):
        RunStamp("../elsewhere")
    assert RunStamp().run_id != RunStamp().run_id
