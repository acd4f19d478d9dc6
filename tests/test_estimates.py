"""Sketches, samples, the key filter and the entity model stay within their stated error bounds."""

import math
from collections import Counter
from functools import partial

import pytest

from driftload.jobs import duplicates, messages, monitoring, schemas
from driftload.operators import sketches
from driftload.operators.entity_model import EntityModel
from driftload.operators.key_filter import KeyFilter
from tests.bruteforce.data import SnapshotData, group_by, sha
from tests.bruteforce.feed import by_key
from tests.support import assert_same_rows, run_concurrently

JOBS = (
    monitoring.approx_key_cardinality,
    monitoring.approx_frequent_values,
    monitoring.approx_payload_sizes,
    schemas.sampled_key_discovery,
    duplicates.stored_key_filter,
    messages.learn_entity_routing,
)


@pytest.fixture(scope="module", params=["sample", "odd rows"])
def case(request, spark, large, data_root, odd_dir):
    return (
        (spark, data_root / "sf0.01") if request.param == "sample" else (large, odd_dir)
    )


@pytest.fixture(scope="module")
def data(case):
    return SnapshotData(case[1])


@pytest.fixture(scope="module")
def rows_of(case):
    def collect(job):
        return job(case[0], str(case[1])).collect()

    futures = run_concurrently({job: partial(collect, job) for job in JOBS})
    return lambda job: futures[job].result()


def value_counts(data):
    return {
        key: Counter(m.texts[key[1]] for m in group)
        for key, group in by_key(data).items()
    }


def test_cardinality_estimates_are_within_ten_percent(data, rows_of):
    exact_counts = value_counts(data)
    rows = rows_of(monitoring.approx_key_cardinality)
    assert_same_rows(
        [row[:3] for row in rows], [(*k, c.total()) for k, c in exact_counts.items()]
    )
    for entity, key, _, estimate in rows:
        distinct = len(exact_counts[entity, key])
        assert estimate >= 1 and abs(estimate - distinct) <= max(2, distinct / 10)


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(data, rows_of):
    exact_counts = value_counts(data)
    estimates = {row[:3]: row[3:] for row in rows_of(monitoring.approx_frequent_values)}
    for (entity, key, text), (total, estimate) in estimates.items():
        count = exact_counts[entity, key][text]
        assert total == exact_counts[entity, key].total()
        assert count >= 0.04 * total and abs(estimate - count) <= 0.01 * total
    for key, counts in exact_counts.items():
        assert all(
            (*key, text) in estimates
            for text, n in counts.items()
            if 20 * n >= counts.total()
        )


def test_rejects_frequency_threshold_within_sketch_error():
    with pytest.raises(ValueError):
        sketches.find_frequent_values(None, share=0.005)


def test_size_quantiles_are_within_rank_error(data, rows_of):
    by_entity = group_by(
        (m for m in data.feed if m.entitydata is not None), lambda m: m.entity
    )
    rows = rows_of(monitoring.approx_payload_sizes)
    assert {row.entity for row in rows} == by_entity.keys() - {None}
    for entity, count, *estimates, max_size in rows:
        sizes = sorted(len(m.entitydata.encode()) for m in by_entity[entity])
        assert (count, max_size) == (len(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count))
            assert sizes[min_rank - 1] <= estimate <= sizes[max_rank - 1]


def test_sampled_keys_exist_and_include_common_keys(data, rows_of):
    exact_counts = {key: len(group) for key, group in by_key(data).items()}
    estimates = {row[:2]: row[2] for row in rows_of(schemas.sampled_key_discovery)}
    assert {
        key for key, count in exact_counts.items() if count >= 200
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key]) <= 15 * math.sqrt(exact_counts[key]) + 50
        )


def test_key_filter_has_no_false_negatives_and_few_false_positives(data, rows_of):
    rows = rows_of(duplicates.stored_key_filter)
    assert_same_rows(
        [row[:3] for row in rows], [(m.msg_seq, m.entity, m.key) for m in data.good]
    )
    incoming_keys = {(row.entity, row.sha_key) for row in rows}
    candidate_keys = {(row.entity, row.sha_key) for row in rows if row.maybe_stored}
    assert incoming_keys & data.by_key.keys() <= candidate_keys
    assert {entity for entity, _ in candidate_keys} <= set(data.entities)
    new_keys = {
        key for key in incoming_keys - data.by_key.keys() if key[0] in data.entities
    }
    assert len(candidate_keys & new_keys) <= 0.02 * len(new_keys) + 5


def test_full_key_filter_has_bounded_size_and_false_positive_rate(spark, tmp_path):
    def generate_keys(start):
        df = spark.range(start, start + 200_000)
        return df.selectExpr(
            "id", "'account' AS entity", "sha2(string(id), 256) AS sha_key"
        )

    key_filter = KeyFilter.build(generate_keys(0), str(tmp_path / "filter"))
    files = (file for file in (tmp_path / "filter").rglob("*") if file.is_file())
    assert sum(file.stat().st_size for file in files) <= 4 * 200_000
    assert key_filter.screen(generate_keys(0), "id").where("NOT maybe_stored").isEmpty()
    assert (
        key_filter.screen(generate_keys(200_000), "id").where("maybe_stored").count()
        <= 0.02 * 200_000
    )


def test_entity_model_is_at_least_as_accurate_as_key_set_lookup(data, rows_of):
    def get_split(m):
        return (
            "unrouted"
            if not m.entity
            else "holdout" if sha(m.entitydata) < "3" else "training"
        )

    by_split = group_by((m for m in data.feed if m.is_object), get_split)
    rows = {row.msg_seq: row for row in rows_of(messages.learn_entity_routing)}
    expected = [
        (m.msg_seq, get_split(m), m.entity)
        for m in by_split["unrouted"] + by_split["holdout"]
    ]
    assert_same_rows([row[:3] for row in rows.values()], expected)
    assert all(0 <= row.confidence <= 1 for row in rows.values())

    by_key_set = group_by(by_split["training"], lambda m: frozenset(m.values))
    baseline = {
        keys: Counter(sorted(m.entity for m in group)).most_common(1)[0][0]
        for keys, group in by_key_set.items()
    }
    baseline_correct = sum(
        baseline.get(frozenset(m.values)) == m.entity for m in by_split["holdout"]
    )
    model_correct = sum(
        rows[m.msg_seq].predicted_entity == m.entity for m in by_split["holdout"]
    )
    assert model_correct >= baseline_correct


def test_entity_model_scores_unseen_key_set_by_individual_keys(spark):
    training_df = spark.createDataFrame(
        [("account", ["id", "revenue"])] * 9 + [("contact", ["firstname", "id"])] * 3,
        "entity string, keys array<string>",
    )
    input_df = spark.createDataFrame(
        [(1, ["firstname", "new"]), (2, [])], "n int, keys array<string>"
    )
    predictions_df = (
        EntityModel.train(training_df)
        .predict(input_df, "n")
        .select("n", "predicted_entity")
    )
    assert_same_rows(predictions_df, [(1, "contact"), (2, "account")])
    untrained_predictions_df = EntityModel.train(training_df.limit(0)).predict(
        input_df, "n"
    )
    assert_same_rows(
        untrained_predictions_df.drop("keys"), [(1, None, None), (2, None, None)]
    )
