"""End-to-end CLI tests covering arguments, output and exit codes."""

import pytest

from driftload.cli import main
from driftload.plans.journal import Journal
from tests.bruteforce.data import sha
from tests.support import assert_same_rows, envelope, write_landing_batch


@pytest.fixture
def paths(landing_dir, warehouse):
    write_landing_batch(landing_dir, "first", envelope("account", {"name": None}))
    return ["--landing", str(landing_dir), "--warehouse", warehouse.folder.root]


def test_load_prints_summary_and_dry_run_writes_nothing(paths, warehouse, capsys):
    assert main(["load", *paths, "--dry-run"]) == 0
    assert "stored_account" in capsys.readouterr().out and warehouse.names() == []
    assert main(["load", *paths, "--backlog", "--null-text", "-"]) == 0
    assert warehouse.read("stored_account").first().name == "-"
    assert main(["load", *paths]) == 0
    assert capsys.readouterr().out.endswith("No batch is pending.\n")


def test_watch_exits_after_processing_available_data(paths, warehouse):
    assert main(["watch", *paths]) == 0
    assert warehouse.read("stored_account").count() == 1


@pytest.mark.parametrize("command", ["load", "watch"])
def test_exits_with_error_when_another_source_has_unfinished_run(
    paths, warehouse, capsys, command
):
    Journal(warehouse).begin("another source", {})
    assert main([command, *paths]) == 1
    assert "unfinished" in capsys.readouterr().err


def test_imported_tables_can_be_repaired(spark, odd_dir, warehouse, tmp_path):
    root = warehouse.folder.root
    report_path = str(tmp_path / "report")
    assert main(["import", "--data-dir", str(odd_dir), "--warehouse", root]) == 0
    assert "crm_messages" not in warehouse.names()
    assert (
        main(["repair", "compact", "--warehouse", root, "--output", report_path]) == 0
    )
    assert (
        spark.read.parquet(report_path).count()
        == warehouse.entity_rows(["sha_key"]).count()
    )


def test_erase_lists_directories_still_containing_erased_rows(
    odd_dir, warehouse, capsys
):
    warehouse_args = ["--warehouse", warehouse.folder.root]
    feed_path = str(odd_dir / "crm_messages.parquet")
    assert main(["import", "--data-dir", str(odd_dir), *warehouse_args]) == 0
    assert main(["erase", "contact", "--feed", feed_path, *warehouse_args]) == 0
    assert (
        f"erasure: {warehouse.folder.path('stored_contact/v0')}"
        in capsys.readouterr().out
    )


def test_load_resumes_from_imported_catalog_tables(
    spark, paths, landing_dir, warehouse, capsys
):
    hash_input = 'account||{"name": "Ada"}'
    audit_columns = "'old-run' AS Process__id, '2025-01-01 00:00:00' AS loaded_on"
    spark.sql("CREATE DATABASE older")
    for table, columns in {
        "account": f"{audit_columns}, 'Ada' AS name, '{sha(hash_input)}' AS sha_key, '{hash_input}' AS sha_key2",
        "done": f"'{landing_dir / 'first'}' AS id, '2025-01-01' AS date_, {audit_columns}",
    }.items():
        spark.sql(f"CREATE TABLE older.{table} USING orc AS SELECT {columns}")

    import_args = [
        "import",
        "--from-database",
        "older",
        "--audit-table",
        "older.done",
        *paths[2:],
    ]
    assert main(import_args) == 1
    assert "no column load_date" in capsys.readouterr().err and warehouse.names() == []
    assert main([*import_args, "--rename", "loaded_on", "load_date"]) == 0

    records = (
        envelope("account", {"name": name}, messageid="new") for name in ("Ada", "Bo")
    )
    write_landing_batch(landing_dir, "second", *records)
    assert main(["load", *paths]) == 0
    accounts_df = warehouse.read("stored_account").select("name", "message__id")
    assert_same_rows(accounts_df, [("Ada", ""), ("Bo", "new")])


@pytest.mark.usefixtures("spark")
def test_runs_job_by_name(odd_dir, capsys):
    assert main(["job", "batch_listing", "--data-dir", str(odd_dir)]) == 0
    assert "/in/blank" in capsys.readouterr().out
