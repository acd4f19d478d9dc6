"""Test that candidate offsets are exact and the forest filters false positives in unseen files.

All credentials here are synthetic random strings.
"""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftload.llm.forest import train_forest
from driftload.llm.secret_scan import (
    COMMON_WORDS,
    find_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

FILE_SCHEMA = "doc_id bigint, path string, text string"


def make_synthetic_file(number):
    """Build a file row: a secret for even numbers, else a false positive differing in one feature."""
    rng = random.Random(number)
    path = "src/settings.py"
    name = rng.choice(["api_key", "dbPassword", "TOKEN"])
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
    )
    match number % 8:
        case 1:
            path = "tests/fixtures/settings.py"
        case 3:
            name = rng.choice(["commit", "requestId", "etag"])
        case 5:
            value = "".join(word.capitalize() for word in rng.sample(COMMON_WORDS, 4))
        case 7:
            value = "x" * len(value)
    return (
        number,
        path,
        f'{generate_text(rng, 20)}\n{name} = "{value}"\n{generate_text(rng, 5)}',
    )


@pytest.fixture(scope="module")
def model(spark):
    candidates_df = find_candidates(
        table(spark, map(make_synthetic_file, range(400)), FILE_SCHEMA)
    )
    label_col = F.when(F.col("doc_id") > 5, F.col("doc_id") % 2 == 0)
    return train_secret_model(
        candidates_df.withColumn("is_secret", label_col), max_examples=300
    )


def test_filters_false_positives_in_held_out_files(spark, model):
    findings = scan_secrets(
        table(spark, map(make_synthetic_file, range(1000, 1200)), FILE_SCHEMA), model
    ).collect()
    assert len(findings) == 200
    assert sum(row.is_secret == (row.doc_id % 2 == 0) for row in findings) >= 196


def test_locates_candidates_in_edge_case_rows(large, model):
    values = ["Zx9" * 8, "hunter2!hunter2", "p4ssw0rd99", "QUJD" * 6 + "=="]
    text = "{} 🙂 pw: '{}'\nftp://user:{}@example.org/x short=abc {}".format(*values)
    dense_text = " ".join(f"k=value{number:05}" for number in range(5000))
    rows = [(1, "a", text), (1, "a", text), (None, None, text), (2, "b", dense_text)]
    files_df = add_conflicting_columns(
        table(
            large, rows + [(n, None, t) for n, t in make_edge_case_rows()], FILE_SCHEMA
        ),
        "value",
    )
    spans = [
        (text.index(value), text.index(value) + len(value), value) for value in values
    ]
    expected = [
        (*file_key, *span) for file_key in ((1, "a"), (None, None)) for span in spans
    ]
    expected += [(2, "b", 13 * n + 2, 13 * n + 12, f"value{n:05}") for n in range(5000)]
    assert_same_rows(find_candidates(files_df).drop("before", "after"), expected)
    findings = scan_secrets(files_df, model).collect()
    assert len(findings) == len(expected)
    assert all(len(row.preview) == 6 and 0 <= row.probability <= 1 for row in findings)


def test_detects_value_after_long_key_name(spark, model):
    # The password and the encoded token are synthetic.
    name = "DATABASE_ADMIN_PASSWORD"
    value = "q7Xv2LmP9sTz"
    padded_token = "QUJD" * 6 + "QUI="
    templates = ["{}={}", '{}="{}"', "{}= {}", "{}=={}", "env: {}={}"]
    texts = [template.format(name, value) for template in templates] + [
        f"{padded_token} or {padded_token}= otherwise"
    ]
    files_df = table(
        spark,
        [(n, "src/settings.py", text) for n, text in enumerate(texts)],
        FILE_SCHEMA,
    )
    candidates_df = find_candidates(files_df).where(~F.col("value").startswith(name))
    expected = [(n, value) for n in range(5)] + [
        (5, padded_token),
        (5, f"{padded_token}="),
    ]
    assert_same_rows(candidates_df.select("doc_id", "value"), expected)
    assert not any(
        value in row.text for row in redact_secrets(files_df, model).collect()
    )


def test_context_includes_adjacent_candidates(spark):
    line = "🙂" + "".join(f"=value{number:03}" for number in range(30))
    candidates = find_candidates(
        table(spark, [(1, "a", f"x\n{line}\ny")], FILE_SCHEMA)
    ).collect()
    assert len(candidates) == 30
    for row in candidates:
        assert (row.before, row.after) == (
            line[: row.start - 2][-48:],
            line[row.end - 2 :][:48],
        )


def test_redacts_exactly_the_reported_secrets(spark, model):
    rows = list(map(make_synthetic_file, range(2000, 2040)))
    rows.append(
        (
            1,
            None,
            "Zx9" * 8 + " 🙂 ".join(text for *_, text in rows) + " key=aB3dE5gH7j",
        )
    )
    rows += [rows[0], *((doc_id, "a", text) for doc_id, text in make_edge_case_rows())]
    files_df = add_conflicting_columns(
        table(spark, rows, FILE_SCHEMA), "value", "before"
    )
    secrets = (
        scan_secrets(files_df, model)
        .where("is_secret")
        .orderBy(F.desc("start"))
        .collect()
    )

    def redact_row(doc_id, text):
        for secret in (finding for finding in secrets if finding.doc_id == doc_id):
            text = f"{text[: secret.start]}[secret]{text[secret.end :]}"
        return doc_id, text

    actual = redact_secrets(files_df, model).collect()
    expected = [redact_row(doc_id, text) for doc_id, _, text in rows]
    assert_same_rows([(row.doc_id, row.text) for row in actual], expected)
    assert 35 < len(secrets) < 60 and all(map(preserves_conflicting_columns, actual))


def test_probability_expression_matches_python_tree_traversal(spark):
    features = np.random.default_rng(1).random((900, 2))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.3)
    forest = train_forest(features[:700], labels[:700], trees=9)

    def predict_tree(node, row):
        for _ in range(forest.depth):
            node = forest.nodes[
                node.above if row[node.feature] > node.threshold else node.below
            ]
        return node.share

    test_df = table(spark, features[700:].tolist(), "a double, b double")
    actual = [
        row[0]
        for row in test_df.select(
            forest.probability([F.col("a"), F.col("b")])
        ).collect()
    ]
    expected = [
        np.mean([predict_tree(forest.nodes[r], row) for r in forest.roots])
        for row in features[700:]
    ]
    assert actual == pytest.approx(expected)
    assert ((np.array(actual) > 0.5) == labels[700:]).mean() > 0.93


def test_untrained_model_flags_all_candidates_and_handles_empty_input(spark):
    empty_df = table(spark, [], FILE_SCHEMA)
    untrained_model = train_secret_model(
        find_candidates(empty_df).withColumn("is_secret", F.lit(True))
    )
    assert (
        scan_secrets(
            table(spark, [make_synthetic_file(7)], FILE_SCHEMA), untrained_model
        )
        .first()
        .is_secret
    )
    assert scan_secrets(empty_df, untrained_model).isEmpty()
    assert redact_secrets(empty_df, untrained_model).isEmpty()
