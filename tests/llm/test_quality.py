"""Test that quality counts match brute force and that learned rules generalize to unseen documents."""

import random

import numpy as np
import pytest

from driftload.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from driftload.llm.quality import (
    BASE_COUNTS,
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng):
    """Generate synthetic low-quality text that passes the base rules."""
    words = generate_text(rng, rng.randint(40, 200)).split()
    noise_format = rng.choice(["{0}###", "{1}!!", "{0}1234", "{0} {0} {0}"])
    return " ".join(noise_format.format(word, word.upper()) for word in words)


def test_counts_match_brute_force_on_repetitive_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", " \n", "é#\t", "<|> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    rows = [
        *enumerate(texts + ["w " * n for n in (7, 8, 9, 19, 20)]),
        *make_edge_case_rows(),
    ]
    evaluated = evaluate_quality(
        add_conflicting_columns(table(spark, rows), "kept"), DecisionList()
    ).collect()
    actual = [
        [row[name] for name in ("doc_id", *BASE_COUNTS, "base_failed")]
        for row in evaluated
    ]
    assert_same_rows(
        actual, [(doc_id, *plain.quality_counts(text)) for doc_id, text in rows]
    )
    assert all(
        row.kept is not row.base_failed and preserves_conflicting_columns(row)
        for row in evaluated
    )


def test_rules_learned_from_noisy_labels_generalize_to_unlabelled_documents(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            (
                generate_text(rng, rng.randint(30, 300))
                if n % 4
                else generate_low_quality_text(rng)
            ),
        )
        for n in range(900)
    ]
    rows.append((901, generate_text(rng, 60_000)))
    labels = [(n, int((n % 4 > 0) != (n % 50 == 1))) for n in range(600)]
    labels += [(3, 0), (None, 0), (700, None), (10**6, 0)]
    docs = table(spark, rows)
    rules = learn_quality_rules(
        docs, table(spark, labels, LABEL_SCHEMA), max_examples=500
    )
    assert rules == learn_quality_rules(
        docs.repartition(5), table(spark, labels, LABEL_SCHEMA), 500
    )

    evaluated = evaluate_quality(docs.where("doc_id >= 600"), rules).collect()
    assert sum(row.kept == (row.doc_id % 4 > 0) for row in evaluated) >= 0.98 * len(
        evaluated
    )
    assert max(evaluated, key=lambda row: row.n_words).kept
    assert {row.rejected_by for row in evaluated} <= {None, *map(str, rules.rules)}
    filtered_df = filter_by_quality(docs.where("doc_id >= 600"), rules)
    assert_same_rows(
        filtered_df, [(row.doc_id, row.text) for row in evaluated if row.kept]
    )


def test_rejected_by_reports_first_matching_rule(spark):
    over_30_words, over_50_words = (
        Rule((Condition("words", True, threshold),)) for threshold in (30, 50)
    )
    docs = table(
        spark, [(size, generate_text(random.Random(3), size)) for size in (25, 40, 60)]
    )
    result_df = evaluate_quality(
        docs, DecisionList((over_50_words, over_30_words))
    ).select("doc_id", "rejected_by")
    assert_same_rows(result_df, [(25, None), (40, "words > 30"), (60, "words > 50")])


def test_sequential_covering_learns_conjunctions_and_prunes_overfit_rules():
    rng = np.random.default_rng(4)
    features = rng.random((6000, 4))
    true_labels = (features[:, 0] > 0.7) & (features[:, 1] <= 0.4) | (
        features[:, 2] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    model = learn_decision_list(
        features[:4000], noisy_labels[:4000], "abcd", min_support=8
    )
    held_out = dict(zip("abcd", features[4000:].T))
    predicted = np.any([rule.holds(held_out) for rule in model.rules], axis=0)
    assert (predicted == true_labels[4000:]).mean() > 0.98
    assert sum(len(rule.conditions) for rule in model.rules) <= 12, str(model)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (2, 1)]])
def test_learns_no_rules_from_too_few_labels(spark, labels):
    docs = table(spark, [(n, generate_text(random.Random(n), 40)) for n in range(5)])
    assert (
        learn_quality_rules(docs, table(spark, labels, LABEL_SCHEMA)) == DecisionList()
    )


def test_empty_input_returns_empty_result(spark):
    docs = table(spark, [])
    result_df = evaluate_quality(
        docs, learn_quality_rules(docs, table(spark, [(1, 0)], LABEL_SCHEMA))
    )
    assert result_df.isEmpty() and "kept" in result_df.columns
