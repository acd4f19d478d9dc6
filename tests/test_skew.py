"""Tests that skew-safe windows and salted joins match native results and distribute hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from driftload import settings
from driftload.frames import from_records, input_bytes
from driftload.operators import graph, skew
from driftload.sources.scratch import materialize
from tests.bruteforce.instances import components, find_root_and_depth
from tests.support import assert_same_rows, create_large_data_session

ROW_COUNT = 6_000


def make_skewed_df(session):
    """Build a DataFrame where a third of the rows share a hot key and some have a null key."""
    return session.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 500) END AS key",
        "pmod(hash(id), 50) AS time",
        "id",
        "id % 2 AS side",
        "IF(id % 97 < 2, hash(id) % 100, NULL) AS value",
    )


@pytest.mark.parametrize("keys, by", [(["key"], []), (["key"], ["side"]), ([], [])])
def test_scan_matches_native_window_functions(large, keys, by):
    skewed_df = make_skewed_df(large)
    value_col = F.col("value")
    skew_safe_window = skew.SkewSafeWindow(keys, ["time", "id"])
    actual_df = skew_safe_window.scan(
        skew_safe_window.slice(skewed_df),
        by,
        last=skew.last_non_null_before(value_col),
        next=skew.next_value(value_col),
        total=skew.sum_before(value_col),
        count=skew.rows_before(),
        most=skew.max_before(value_col),
        least=skew.min_before(value_col),
    )
    window = Window.partitionBy(*keys, *by).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed_df.select(
        "*",
        F.last(value_col, ignorenulls=True).over(preceding_window),
        F.lead(value_col).over(window),
        F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0)),
        F.count("*").over(preceding_window),
        F.max(value_col).over(preceding_window),
        F.min(value_col).over(preceding_window),
    )
    assert_same_rows(actual_df.drop(skew.SLICE), expected_df.collect())


def test_hot_key_is_split_into_small_slices(large):
    sliced_df = skew.SkewSafeWindow(["key"], ["time", "id"]).slice(
        make_skewed_df(large)
    )
    (max_slice_rows,) = (
        sliced_df.groupBy("key", skew.SLICE).count().agg(F.max("count")).first()
    )
    assert max_slice_rows < ROW_COUNT / 16


def test_sample_candidate_count_stays_bounded_as_input_grows(spark):
    candidate_counts = [
        size / skew.sample_stride(spark.range(size)) for size in (10**9, 10**13)
    ]
    assert max(candidate_counts) < 20_000
    assert skew.sample_stride(spark.createDataFrame([(1,)], "n int")) == 2_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(large, how):
    skewed_df = make_skewed_df(large)
    lookup_df = large.range(300).selectExpr(
        "IF(id < 2, 'hot', string(id)) AS key", "id AS found"
    )
    joined_df = skew.salted_lookup_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())


def test_salting_distributes_hot_key_across_partitions(spark):
    session = create_large_data_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = session.range(9).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    joined_df = skew.salted_lookup_join(
        make_skewed_df(session), lookup_df, ["key"], "id"
    )
    partition_counts_df = (
        joined_df.select("found", F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < ROW_COUNT / 5


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_depends_on_row_size_not_file_size(
    spark, capsys, width, is_broadcast
):
    session = spark.newSession()
    broadcast_threshold = 1 << 20
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.BROADCAST_BYTES.key, broadcast_threshold)
    wide_df = session.range(1000).selectExpr(
        "id AS key", f"repeat('x', {width}) AS found"
    )
    lookup_df = materialize(wide_df, "test")
    assert input_bytes(lookup_df) < broadcast_threshold
    fact_df = session.range(10**9).selectExpr("id", "id % 1000 AS key")
    skew.salted_lookup_join(fact_df, lookup_df, ["key"], "id").explain()
    assert (
        "found#" in capsys.readouterr().out.partition("SortMergeJoin")[2]
    ) != is_broadcast


def make_pairs_df(session, pairs, columns):
    schema = ", ".join(f"{column} string" for column in columns)
    return from_records(session, (dict(zip(columns, pair)) for pair in pairs), schema)


@pytest.mark.parametrize("session", ["spark", "large"])
def test_resolve_roots_handles_long_chains_stars_and_cycles(request, session):
    parents = {"chain0": None, "self": "self", "alone": None}
    parents |= {f"chain{n}": f"chain{n - 1}" for n in range(1, 130)}
    parents |= {f"leaf{n}": "chain7" for n in range(100)}
    parents |= {f"loop{n}": f"loop{(n + 1) % 6}" for n in range(6)}
    parents |= {f"tail{n}": f"tail{n - 1}" if n else "loop3" for n in range(9)}
    edges_df = make_pairs_df(
        request.getfixturevalue(session), parents.items(), ("node", "parent")
    )
    expected = [
        (node, parent, *find_root_and_depth(parents, node))
        for node, parent in parents.items()
    ]
    assert_same_rows(graph.resolve_roots(edges_df), expected)


@pytest.mark.parametrize("session", ["spark", "large"])
def test_connected_components_handles_chains_stars_and_random_edges(request, session):
    rng = random.Random(5)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(150)] + [
        ("alone", "alone")
    ]
    edges += [("hub", f"spoke{n}") for n in range(100)] * 2
    edges += [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(110)]
    labelled_df = graph.connected_components(
        make_pairs_df(request.getfixturevalue(session), edges, "ab")
    )
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = {tuple(sorted(nodes)) for nodes in components(edges).values()}
    assert_same_rows([row.nodes for row in components_df.collect()], expected)
