"""Test that winnowing removes exactly the same line runs as a brute-force comparison."""

import random

import pytest

from driftload.llm.line_dedup import Winnowing, remove_repeated_runs
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def run_line_dedup(spark, rows, *winnowing_args):
    docs = add_conflicting_columns(table(spark, rows))
    actual = remove_repeated_runs(docs, Winnowing(*winnowing_args)).collect()
    assert all(map(preserves_conflicting_columns, actual))
    return [(row.doc_id, row.text, row.removed_lines) for row in actual]


@pytest.mark.parametrize("limits", [(3, 50), (5, 12), (1, 1)])
def test_matches_brute_force_on_randomly_repeated_lines(large, limits):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "x",
        " x\r",
        *(generate_text(rng, size, 99) for size in (2, 3, 5, 9, 20, 35, 60)),
    ]
    texts = ("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        run_line_dedup(large, rows, *limits),
        plain.deduplicate_line_runs(rows, *limits, 14),
    )


def test_removes_duplicate_passages_but_keeps_single_short_lines(spark):
    rng = random.Random(2)
    long_line = generate_text(rng, 55, 99)
    short_lines = generate_text(rng, 20, 4)
    unique_lines = [generate_text(rng, 9) for _ in range(4)]
    rows = [
        (
            7,
            f"Menu\n{unique_lines[0]}\n{short_lines}\n\n{unique_lines[1]}\n{long_line}",
        ),
        (3, f"Menu\n{unique_lines[2]}\n{long_line}\n{unique_lines[3]}\n{short_lines}"),
        (None, short_lines),
    ]
    expected = [(7, f"Menu\n{unique_lines[0]}\n{unique_lines[1]}"), rows[1], (None, "")]
    assert_same_rows([row[:2] for row in run_line_dedup(spark, rows)], expected)


def test_keeps_text_only_in_first_of_many_duplicates(large):
    text = generate_text(random.Random(3), 80)
    actual = run_line_dedup(large, [(doc_id, text) for doc_id in range(3000)])
    assert [
        (doc_id, deduped_text) for doc_id, deduped_text, _ in actual if deduped_text
    ] == [(0, text)]
    assert len(actual) == 3000


def test_removes_short_texts_only_when_entire_document_is_duplicate(spark):
    unique_rows = [
        (1, "Home\nAbout\nShop"),
        (2, "Home\nAbout"),
        (3, "Home"),
        (4, "About\nHome"),
    ]
    duplicate_rows = [(5, "Home\nAbout"), (6, " Home\n\nAbout"), (7, "Home")]
    expected = [(*row, []) for row in unique_rows] + [
        (5, "", [0, 1]),
        (6, "", [0, 1, 2]),
        (7, "", [0]),
    ]
    assert_same_rows(run_line_dedup(spark, unique_rows + duplicate_rows), expected)


def test_selects_only_window_minima_as_fingerprints():
    line_info = Winnowing(9, 1000).describe(
        generate_text(random.Random(4), 5000, 5).encode()
    )
    assert 0.15 < len(line_info["selected"]) / len(line_info["hashes"]) < 0.25


def test_empty_input_returns_empty_result(spark):
    assert run_line_dedup(spark, []) == []
