"""Test that the collision rate of fingerprint samples estimates weighted Jaccard similarity."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from driftload.llm.fingerprints import (
    Sampler,
    estimate_similarity,
    weighted_fingerprint,
    with_fingerprint,
)
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

HIGH_PRECISION_SAMPLER = Sampler(samples=2048)


def compute_similarities(spark, pairs, sampler):
    pairs_df = table(spark, pairs, "one string, other string")
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, sampler, "one", "a"), sampler, "other", "b"
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            estimate_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_similarity_approximates_weighted_jaccard_of_word_counts(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 300) for _ in range(12)]
    pairs = [
        (text, text[: 150 * n] + generate_text(rng, 100))
        for n, text in enumerate(texts)
    ]
    pairs += [
        ("a " * 90 + "b " * 10, "A " * 10 + "b " * 90),
        ("x y", "x y " * 4),
        ("x", "y"),
    ]
    word_counts = [[Counter(text.lower().split()) for text in pair] for pair in pairs]
    expected = [plain.weighted_jaccard(*pair) for pair in word_counts]
    actual = compute_similarities(spark, pairs, HIGH_PRECISION_SAMPLER)
    assert actual == pytest.approx(expected, abs=0.045)
    assert sum(actual) == pytest.approx(sum(expected), rel=0.04)


def test_supports_fractional_weights_and_ignores_invalid_weights(spark):
    left = {"a": 0.02, "b": 1.5, "c": 0.3}
    right = {"a": 0.5, "b": 0.75, "d": 0.1}
    invalid_weights = {
        "e": 0.0,
        "f": -1.0,
        "g": None,
        "h": float("nan"),
        "i": float("inf"),
    }
    pairs = [(left, right), (left, left | invalid_weights), (None, {}), (None, left)]
    df = table(spark, pairs, "one map<string,double>, other map<string,double>")
    fingerprints_df = df.select(
        *(
            weighted_fingerprint(F.col(c), HIGH_PRECISION_SAMPLER).alias(c)
            for c in df.columns
        )
    )
    actual = [
        row[0]
        for row in fingerprints_df.select(
            estimate_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]
    expected = plain.weighted_jaccard(Counter(left), Counter(right))
    assert actual == [pytest.approx(expected, abs=0.04), 1.0, 1.0, 0.0]


def test_fingerprint_is_independent_of_row_order_and_partitioning(spark):
    rows = make_edge_case_rows()
    docs = add_conflicting_columns(table(spark, rows), "fingerprint")
    coalesced = with_fingerprint(docs.coalesce(1)).collect()
    repartitioned = with_fingerprint(table(spark, rows[::-1]).repartition(6)).collect()
    assert len(coalesced) == len(rows) and all(
        map(preserves_conflicting_columns, coalesced)
    )
    assert {(r.text, r.fingerprint) for r in coalesced} == {
        (r.text, r.fingerprint) for r in repartitioned
    }
    assert all(
        (row.fingerprint == bytes(256)) == (not plain.words(row.text))
        for row in repartitioned
    )


def test_similarity_is_null_for_null_fingerprints(spark):
    pairs_df = table(spark, [(None, b"abcd"), (b"abcd", None)], "a binary, b binary")
    assert pairs_df.where(
        estimate_similarity(F.col("a"), F.col("b")).isNotNull()
    ).isEmpty()


def test_empty_input_returns_empty_result(spark):
    assert compute_similarities(spark, [], Sampler()) == []
