"""Tests for loading into existing Avro and catalog tables.

All messages are synthetic.
"""

import json

import pytest

from driftload import names
from driftload.cli import main
from driftload.plans.ingest import ingest
from driftload.sources.avro_warehouse import AvroWarehouse
from driftload.sources.catalog_warehouse import CatalogNames, CatalogWarehouse
from tests.bruteforce.data import sha
from tests.support import assert_same_rows, envelope, write_landing_batch

ADA_HASH_INPUT = 'account||{"name": "Ada"}'
EXISTING_ROW_SQL = f"SELECT 'old' AS run_id, 'Ada' AS name, string(NULL) AS fax, '{sha(ADA_HASH_INPUT)}' AS sha_key"
STAMP_COLUMNS = ("run_id", "loaded_at")
NEW_KEYS = {"name": "Bo", "Größe": 1, "gr__e": 2, "run_id": 3, "process__id": 4}


def inject_failure_before_audit(warehouse, monkeypatch):
    original_append = warehouse.append

    def fail_on_audit(table, *args):
        if table == names.LOAD_AUDIT:
            raise OSError("disk full")
        original_append(table, *args)

    monkeypatch.setattr(warehouse, "append", fail_on_audit)
    return warehouse


@pytest.fixture
def batch(landing_dir):
    messages = [
        envelope("account", {"name": "Ada"}),
        envelope("account", NEW_KEYS, depth=5),
    ]
    messages += [
        envelope(entity, {"n": 1}) for entity in ("x" * 300, "bad_records", "notes")
    ]
    write_landing_batch(landing_dir, "first", "".join(messages))


@pytest.mark.usefixtures("batch")
def test_avro_tables_evolve_through_schema_files(spark, landing, tmp_path, monkeypatch):
    root = tmp_path / "avro"
    warehouse = AvroWarehouse(spark, str(root), STAMP_COLUMNS)
    warehouse.append("stored_account", spark.sql(EXISTING_ROW_SQL), "old")
    old_files = {
        path: path.read_bytes() for path in (root / "stored_account").iterdir()
    }
    with pytest.raises(OSError):
        ingest(landing, inject_failure_before_audit(warehouse, monkeypatch))
    path_args = ["--landing", landing.folder.root, "--avro-tables", str(root)]
    assert main(["load", *path_args, "--stamp-columns", *STAMP_COLUMNS]) == 0

    assert all(path.read_bytes() == content for path, content in old_files.items())
    assert {path.read_bytes()[:4] for path in (root / "stored_account").iterdir()} == {
        b"Obj\x01"
    }
    columns = [
        "name",
        "fax",
        "größe",
        "gr__e",
        "payload_run_id",
        "process__id",
        "depth",
    ]
    expected = [("Ada", None, "", "", "", "", ""), ("Bo", "", "1", "2", "3", "4", "5")]
    assert_same_rows(warehouse.read("stored_account").select(columns), expected)
    fields = json.loads(
        (root / "schema/stored_account/stored_account.avsc").read_text()
    )["fields"]
    assert [field["name"] for field in fields[:4]] == [
        "run_id",
        "name",
        "fax",
        "sha_key",
    ]
    assert all(
        field["name"].isascii() and field["name"].isidentifier() for field in fields
    )
    assert {field["default"] for field in fields} == {""}
    assert warehouse.read(names.DUPLICATE_RECORDS).count() == 1


@pytest.mark.usefixtures("batch")
def test_catalog_load_uses_existing_table_names(spark, landing, monkeypatch):
    for statement in (
        "CREATE DATABASE team",
        "CREATE DATABASE team_ops",
        f"CREATE TABLE team.account USING orc AS {EXISTING_ROW_SQL}",
        "CREATE TABLE team.notes USING parquet AS SELECT 'unrelated' AS note",
    ):
        spark.sql(statement)
    old_files = set(spark.table("team.account").inputFiles())
    catalog_names = CatalogNames(
        "team", "team_ops", "done", stamp_columns=STAMP_COLUMNS
    )
    warehouse = CatalogWarehouse(spark, catalog_names)
    with pytest.raises(OSError):
        ingest(landing, inject_failure_before_audit(warehouse, monkeypatch))
    load_args = ["load", "--landing", landing.folder.root, "--catalog-tables", "team"]
    for _ in range(2):
        assert (
            main(
                [
                    *load_args,
                    "--audit-table",
                    "team_ops.done",
                    "--stamp-columns",
                    *STAMP_COLUMNS,
                ]
            )
            == 0
        )

    accounts_df = spark.table("team.account")
    assert old_files < set(accounts_df.inputFiles())
    actual_df = accounts_df.select(
        "name", "fax", "payload_run_id", "process__id", "depth"
    )
    assert_same_rows(actual_df, [("Ada", None, "", "", ""), ("Bo", "", "3", "4", "5")])
    (audit,) = spark.table("team_ops.done").collect()
    assert audit.run_id == accounts_df.where("name = 'Bo'").first().run_id
    rejects = spark.table("team.bad_records").collect()
    assert [row.reason for row in rejects] == [names.REASONS[names.UNROUTED]] * 2
    assert json.loads(rejects[0].entitystring)["loaded_at"] == audit.loaded_at
    assert_same_rows(spark.table("team.notes"), [("unrelated",)])
    assert warehouse.entity_tables() == ["stored_account", "stored_" + "x" * 300]
