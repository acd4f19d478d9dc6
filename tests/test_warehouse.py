"""Tests for table append, replace and merge operations."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from driftload.errors import QualityError
from driftload.operators.quarantine import Rule
from driftload.operators.routing import require_unique
from driftload.plans.screening import quarantine_by_rules
from driftload.sources.keyed_table import KeyedTable
from driftload.sources.scratch import Scratch, get_checkpoint_dir
from driftload.sources.table_schema import TableSchema
from driftload.sources.warehouse import Sandbox
from tests.support import assert_same_rows


def test_append_matches_columns_by_name_and_is_idempotent_per_part(spark, warehouse):
    warehouse.append("t", spark.sql("SELECT 'a1' AS a, NULL AS b"), "first")
    for _ in range(2):
        warehouse.append("t", spark.sql("SELECT 3 AS c, 'b2' AS b"), "second")
    assert warehouse.read("t").dtypes == [(column, "string") for column in "abc"]
    assert_same_rows(warehouse.read("t"), [("a1", None, ""), ("", "b2", "3")])


def test_publish_rejects_dropped_or_reordered_columns(warehouse):
    warehouse.publish("t", TableSchema(("a", "b")))
    for columns in (("a",), ("b", "a")):
        with pytest.raises(ValueError):
            warehouse.publish("t", TableSchema(columns))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.append("t", spark.sql("SELECT 'old' AS a"), "first")
    failing_df = spark.range(4).selectExpr(
        "IF(id < 3, 'new', raise_error('lost')) AS a"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("t", failing_df)
    with pytest.raises(Exception, match="lost"):
        warehouse.append("t", failing_df, "second")
    assert_same_rows(warehouse.read("t"), [("old",)])
    assert warehouse.superseded() == []


def test_sandbox_does_not_modify_base_warehouse(spark, warehouse):
    warehouse.append("t", spark.sql("SELECT 'old' AS a"), "first")
    sandbox = Sandbox(warehouse)
    sandbox.append("t", spark.sql("SELECT 'new' AS b"), "second")
    assert_same_rows(sandbox.read("t"), [("old", ""), ("", "new")])
    sandbox.replace("t", sandbox.read("t").where("b = 'new'"))
    assert_same_rows(sandbox.read("t"), [("", "new")])
    assert_same_rows(warehouse.read("t"), [("old",)])


def test_merge_defers_rewriting_large_table_until_changes_accumulate(large, tmp_path):
    def get_latest_versions(df):
        return df.groupBy("id").agg(F.max("version").alias("version"))

    def merge(num_rows, version):
        table.merge(large.range(num_rows).withColumn("version", F.lit(version)))

    table = KeyedTable(large, str(tmp_path), get_latest_versions)
    merge(1000, version=1)
    merge(2, version=3)
    merge(5, version=0)
    assert_same_rows(table.read(), [(n, 3 if n < 2 else 1) for n in range(1000)])
    assert table.superseded() == []
    merge(1001, version=2)
    assert_same_rows(table.read(), [(n, 3 if n < 2 else 2) for n in range(1001)])
    assert len(table.superseded()) == 1


def test_rules_route_matching_rows_to_lazily_created_quarantine_table(spark, warehouse):
    df = spark.sql("VALUES (1, NULL), (2, ''), (3, 'x') AS rows(n, `a.b`)")

    def apply_rules(part, *rules):
        return quarantine_by_rules(df, rules, ["n"], warehouse, "side", part)

    valid_df = apply_rules(
        "first", Rule.is_null("absent", "never"), Rule.equals("a.b", "y", "never")
    )
    assert valid_df.count() == 3 and warehouse.names() == []
    valid_df = apply_rules(
        "second", Rule.equals("A.B", "x", "is x"), Rule.is_not_null("a.b", "is set")
    )
    assert_same_rows(valid_df, [(1, None)])
    assert_same_rows(warehouse.read("side"), [("3", "is x"), ("2", "is set")])


def test_require_unique_raises_on_duplicate_index(spark):
    with pytest.raises(QualityError, match="occurs 2 times"):
        require_unique(spark.sql("VALUES 1, 2, 1 AS rows(n)"), "n")


def test_scratch_tables_are_removed_on_context_exit(spark):
    with Scratch(spark, "test") as scratch:
        assert scratch.table(spark.range(3)).count() == 3
    assert (
        not Path(scratch.plain_root).exists()
        and Path(scratch.plain_root).parent.exists()
    )


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
