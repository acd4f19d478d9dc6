"""Test that PII patterns match brute force and that skip edges make the tagger accurate on held-out text.

All names, addresses and numbers are synthetic.
"""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftload.llm.personal_data import (
    find_personal_data,
    masked,
    find_pattern_spans,
    train_tagger,
)
from driftload.llm.skip_chain import SkipChain
from driftload.llm.tokens import tokenize
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind string, start int, end int>>"
)


def passage(seed):
    """Generate a text and its labelled name spans.

    The name appears once with a title and twice without. A place name appears equally often.
    """
    rng = random.Random(seed)
    name, place = (
        "".join(rng.choices("bcdklmaeiou", k=7)).capitalize() for _ in range(2)
    )
    mentions = [f"Dr {name}", name, name, f"near {place}", place, place]
    text = ""
    spans = []
    for mention in rng.sample(mentions, len(mentions)):
        text += f"{generate_text(rng, 9)} {generate_text(rng, 3)[:-1]} {mention}"
        if mention.endswith(name):
            spans.append(("name", len(text) - len(name), len(text)))
        text += f" {generate_text(rng, 2).lower()} "
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    invalid_rows = [(None, None), ("x", [None, (None, 0, 1), ("name", None, 1)])]
    return train_tagger(
        table(spark, [*map(passage, range(200)), *invalid_rows], LABELLED_TEXT_SCHEMA),
        150,
    )


def compute_f1_score(tagger):
    texts, true_spans = zip(*map(passage, range(1000, 1100)))
    predicted = {
        (n, *span[:3])
        for n, spans in enumerate(tagger.spans(texts, 0.5))
        for span in spans
    }
    expected = {(n, *span) for n, spans in enumerate(true_spans) for span in spans}
    return 2 * len(predicted & expected) / (len(predicted) + len(expected))


def test_skip_edges_propagate_name_label_to_untitled_mentions(tagger):
    assert compute_f1_score(tagger) > 0.95
    linear_chain_model = replace(tagger.model, skip=np.zeros_like(tagger.model.skip))
    assert compute_f1_score(replace(tagger, model=linear_chain_model)) < 0.8


def test_evidence_propagates_to_similar_tokens_but_not_across_texts(tagger):
    untitled_text = "the of Zumelias in the and ZUMELIA for on"
    with_title, without_title = tagger.spans(
        [f"is to Dr Zumelia and {untitled_text}", untitled_text], 0.5
    )
    assert len(with_title) >= 2 and tagger.spans([untitled_text], 0.5) == [
        without_title
    ]


@pytest.mark.parametrize("introduced_at", [0, 250, 500])
def test_one_titled_mention_propagates_to_hundreds_of_untitled_mentions(
    tagger, introduced_at
):
    rng = random.Random(3)
    mentions = ["Zumelia", "Kobadel"] * 500
    mentions.insert(2 * introduced_at, "Dr Zumelia")
    text = "".join(
        f"{generate_text(rng, 9)} {generate_text(rng, 3)[:-1]} {mention} {generate_text(rng, 2).lower()} "
        for mention in mentions
    )
    with_title, without_title = tagger.spans(
        [text, text.replace("Dr Zumelia", "near Zumelia")], 0.85
    )
    assert [text[span.start : span.end] for span in with_title] == ["Zumelia"] * 501
    assert without_title == [] and tagger.spans([text], 0.85) == [with_title]


def test_belief_propagation_converges_on_long_chains():
    tokens = tokenize(["first" + " next" * 80, "next next"])
    known_features = np.array([0, tokens.features[0, 0]], np.uint64)
    weights = np.array([[0, 0], [0, 5]], "f")
    chain = np.array([[3, -3], [-3, 3]], "f")
    actual = SkipChain(known_features, weights, chain, np.zeros_like(chain)).marginals(
        tokens
    )[1]
    expected = (1 + np.tanh(2.5) * np.tanh(3) ** np.arange(81)) / 2
    assert actual == pytest.approx([*expected, 0.5, 0.5], abs=1e-3)


def test_marginals_are_exact_on_chain_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(1)
    for text, tolerance in (
        ("one two three four five", 1e-4),
        ("Ann two three four Ann", 0.03),
    ):
        tokens = tokenize([text])
        known_features = np.concatenate(
            [np.zeros(1, np.uint64), np.unique(tokens.features)]
        )
        weights, chain, skip = (
            rng.normal(0, 0.5, (n, 2)).astype("f") for n in (len(known_features), 2, 2)
        )
        unary_scores = weights[np.searchsorted(known_features, tokens.features)].sum(
            axis=0
        )
        unnormalized = np.zeros((2, 5))
        for labels in map(np.array, product(range(2), repeat=5)):
            score = (
                unary_scores[range(5), labels].sum()
                + chain[labels[:-1], labels[1:]].sum()
            )
            score += skip[labels[0], labels[4]] * text.startswith("Ann")
            unnormalized[labels, range(5)] += np.exp(score)
        actual = SkipChain(known_features, weights, chain, skip).marginals(tokens)
        assert actual == pytest.approx(
            unnormalized / unnormalized.sum(axis=0), abs=tolerance
        )


def test_pattern_spans_match_brute_force():
    rng = random.Random(2)
    fragments = [
        *"a@@...-+ ()_é٣",
        "1",
        "25",
        "256",
        "007",
        "x.yz",
        "4111 1111 1111 1111",
        "+49 30 ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(22)))
        actual = sorted(
            (span[:3] for span in find_pattern_spans(text)), key=lambda span: span[1]
        )
        assert actual == plain.find_pii_spans(text), text


def test_pattern_matching_takes_linear_time_on_long_runs():
    assert find_pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1") == []


def test_finds_all_pattern_matches_and_adds_names_on_edge_cases(spark, tagger):
    text = "🙂 is to Dr Zumelia on a.b@example.org for 10.0.0.1 and +1 555 010 4477 in"
    rows = [
        (1, text),
        (2, "+4111111111111111, 1.2.3.4@example.org"),
        *make_edge_case_rows(),
    ]
    tagged_df = find_personal_data(
        add_conflicting_columns(table(spark, rows), "spans"), tagger
    )
    actual = tagged_df.withColumn(
        "masked", masked(F.col("text"), F.col("spans"))
    ).collect()
    pattern_spans = [
        (row.doc_id, [span[:3] for span in row.spans if not span.learned])
        for row in actual
    ]
    assert_same_rows(
        pattern_spans, [(doc_id, plain.find_pii_spans(text)) for doc_id, text in rows]
    )
    assert all(
        preserves_conflicting_columns(row) and (row.spans or row.masked == row.text)
        for row in actual
    )
    masked_by_id = {row.doc_id: row.masked for row in actual}
    assert masked_by_id[1] == "🙂 is to Dr [name] on [email] for [ip] and [phone] in"
    assert masked_by_id[2] == "+[card], [email]"


def test_finds_only_pattern_matches_without_training_data(spark):
    untrained_tagger = train_tagger(table(spark, [], LABELLED_TEXT_SCHEMA))
    docs = table(spark, [(1, "Dr Zumelia 10.0.0.1"), (2, None)])
    result_df = find_personal_data(docs, untrained_tagger).select("doc_id", "spans")
    assert_same_rows(result_df, [(1, [("ip", 11, 19, False)]), (2, [])])
    assert find_personal_data(table(spark, []), untrained_tagger).isEmpty()
