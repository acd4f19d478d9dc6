"""Test source mixing targets, exact per-shard quotas and the distribution of quota splits."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from driftload.llm.mixing import Mixer, MixConfig
from driftload.llm.splitting_tree import hypergeometric, split_quotas
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"
SOURCE_WEIGHTS = {
    "hot": 1.0,
    "small": 50.0,
    None: 2.0,
    "": 0.5,
    "odd": 30.0,
    "absent": 9.0,
    "zero": 0.0,
}
RECIPE = MixConfig(block_words=200, min_shards=5)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["small", None, None, None, "", "", "zero", "unweighted"]
    regular_rows = [
        (n, generate_text(rng, rng.randint(1, 150)), rng.choice(sources))
        for n in range(600)
    ]
    return (
        regular_rows
        + [(*row, "odd") for row in make_edge_case_rows()]
        + [(-1, None, "wordless")]
    )


@pytest.fixture(scope="module")
def mixture(spark, rows):
    mixer = Mixer(add_conflicting_columns(table(spark, rows, DOCS)))
    return mixer.mix(table(spark, SOURCE_WEIGHTS.items(), WEIGHTS), RECIPE)


def test_each_source_is_within_half_a_document_of_target(mixture, rows):
    usage = mixture.usage().collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.words(text))
    expected = [
        (doc_id, len(plain.words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert_same_rows([row[:3] for row in usage], expected)
    targets = plain.mixing_targets(sizes, SOURCE_WEIGHTS)
    assert targets["small"] == 3 * sizes["small"] and 0 < targets["hot"] < sizes["hot"]
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1


def test_short_documents_replace_long_document_that_would_exceed_target(spark):
    sizes = [5_000] + [1 + n % 30 for n in range(120)]
    sources = "abcdef"
    rows = [
        (n, "word " * size, source)
        for source in sources
        for n, size in enumerate(sizes)
    ]
    weights_df = table(spark, [(source, 1.0) for source in sources], WEIGHTS)
    config = MixConfig(share=1.2, block_words=200, min_shards=2)
    usage_df = Mixer(table(spark, rows, DOCS)).mix(weights_df, config).usage()
    words_by_source = dict(usage_df.groupBy("source").sum("taken").collect())
    assert words_by_source == pytest.approx(
        dict.fromkeys(sources, 1.2 * sum(sizes)), abs=3
    )


def test_applies_window_group_limit_before_shuffling_by_source(mixture, capsys):
    mixture.usage().explain()
    assert re.search(r"WindowGroupLimit .*Partial", capsys.readouterr().out)


def test_documents_match_usage_and_shards_are_sorted_by_shuffle_key(mixture):
    mixed_rows = mixture.documents().collect()
    usage = mixture.usage().collect()
    expected = [(row.doc_id, row.size, shard) for row in usage for shard in row.shards]
    assert_same_rows(
        [(row.doc_id, len(plain.words(row.text)), row.shard) for row in mixed_rows],
        expected,
    )
    assert all(map(preserves_conflicting_columns, mixed_rows))
    for shard in range(RECIPE.min_shards):
        keys = [row.shuffle_key for row in mixed_rows if row.shard == shard]
        assert keys == sorted(set(keys)) and keys


def test_mix_is_independent_of_row_order_and_partitioning(large, mixture, rows):
    session = large.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    mixer = Mixer(table(session, rows[::-1], DOCS).repartition(7))
    repartitioned_mixture = mixer.mix(
        table(session, SOURCE_WEIGHTS.items(), WEIGHTS), RECIPE
    )
    assert_same_rows(repartitioned_mixture.usage(), mixture.usage().collect())


@pytest.mark.parametrize("shards", [1, 21])
def test_quotas_are_split_exactly_into_disjoint_draws(large, shards):
    quotas = {"a": 40_000, "b": 1, "c": 0, "d": 7_001, "e": 13}
    quotas_df = table(large, quotas.items(), "source string, quota bigint")
    draw_indices = defaultdict(list)
    shard_sizes = Counter()
    for source, _, shard, start, num_draws in split_quotas(
        quotas_df, 47_015, shards, seed=5
    ).collect():
        draw_indices[source] += range(start, start + num_draws)
        shard_sizes[shard] += num_draws
        if source == "d":
            assert abs(num_draws - 7_001 / shards) < 5 * math.sqrt(7_001 / shards)
    assert all(
        sorted(draw_indices[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@pytest.mark.parametrize("urn", [(12, 5, 9), (400, 150, 200), (6, 6, 3), (6, 0, 3)])
def test_draws_follow_hypergeometric_distribution(spark, urn):
    population, successes, num_draws = urn
    sample_col = hypergeometric(
        *(F.lit(value).cast("bigint") for value in urn), F.col("id")
    )
    observed = Counter(dict(spark.range(8000).groupBy(sample_col).count().collect()))
    for outcome in range(num_draws + 1):
        num_combinations = math.comb(successes, outcome) * math.comb(
            population - successes, num_draws - outcome
        )
        expected = 8000 * num_combinations / math.comb(population, num_draws)
        assert abs(observed[outcome] - expected) <= 4.5 * math.sqrt(expected) + (
            expected > 0
        )


def test_empty_input_returns_empty_mix(spark):
    mixture = Mixer(table(spark, [], DOCS)).mix(table(spark, [], WEIGHTS), RECIPE)
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()
