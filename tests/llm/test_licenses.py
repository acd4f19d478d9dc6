"""Test license matching against dense cosine similarity, and inheritance from the nearest directory."""

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from driftload.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from driftload.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

FILE_SCHEMA = "doc_id bigint, path string, text string"
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def format_license_header(notice):
    comment = textwrap.indent(textwrap.fill(" ".join(notice.split()), 68), "# ")
    return f"# Copyright 2021 Example Ltd.\n# All rights reserved.\n#\n{comment}\n\nimport os\n"


def test_detects_rewrapped_headers_and_one_line_notices(spark):
    rng = random.Random(1)
    notices = {
        "MIT": "Available under the MIT licence.",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0",
        "GPL-3.0": "It is licensed under the GNU General Public License version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
        None: "She lost her driving licence under the bridge.",
    }
    texts = [
        (spdx, f"{generate_text(rng, 3000)}\n{n}\n{generate_text(rng, 40)}")
        for spdx, n in notices.items()
    ]
    texts += [
        (spdx, format_license_header(notice))
        for spdx, notice in LONGEST_TEMPLATES.items()
    ]
    files_df = table(
        spark, [(n, f"f{n}", text) for n, (_, text) in enumerate(texts)], FILE_SCHEMA
    )
    result_df = scan_licenses(files_df).select("doc_id", "license")
    assert_same_rows(result_df, [(n, spdx) for n, (spdx, _) in enumerate(texts)])


def test_files_inherit_from_nearest_directory_with_license_file(large):
    cases = [
        ("r/LICENSE", LONGEST_TEMPLATES["MIT"], "MIT", "license_file", "r/LICENSE"),
        ("r/a.py", "x = 1", "MIT", "inherited", "r/LICENSE"),
        ("r/a.py", "x = 1", "MIT", "inherited", "r/LICENSE"),
        ("r/x/y/z/license.py", None, "MIT", "inherited", "r/LICENSE"),
        (
            "r/lib/COPYING.txt",
            LONGEST_TEMPLATES["ISC"],
            "ISC",
            "license_file",
            "r/lib/COPYING.txt",
        ),
        ("r/lib/LICENSE", "", None, "license_file", "r/lib/LICENSE"),
        ("./r/lib//deep/b.py", "", "ISC", "inherited", "r/lib/COPYING.txt"),
        (
            "r/lib/c.py",
            format_license_header(LONGEST_TEMPLATES["MPL-2.0"]),
            "MPL-2.0",
            "header",
            "r/lib/c.py",
        ),
        ("r/library/d.py", "y", "MIT", "inherited", "r/LICENSE"),
        (
            "r/closed/LICENSE.md",
            "Ask us first.",
            None,
            "license_file",
            "r/closed/LICENSE.md",
        ),
        ("r/closed/e.py", "z", None, "inherited", "r/closed/LICENSE.md"),
        ("other/f.py", "z", None, None, None),
        (None, "Released under the MIT License.", "MIT", "header", None),
    ]
    rows = [(1, *row[:2]) for row in cases] + [
        (doc_id, None, text) for doc_id, text in make_edge_case_rows()
    ]
    expected = [(1, row[0], *row[2:]) for row in cases] + [
        (n, *[None] * 4) for n, _ in make_edge_case_rows()
    ]
    files_df = add_conflicting_columns(
        table(large, rows, FILE_SCHEMA), "license", "folder"
    )
    assert_same_rows(scan_licenses(files_df).drop("cosine"), expected)


def test_best_cosine_matches_dense_tfidf_reference(spark):
    rng = random.Random(2)
    word_lists = (rng.choices("abcdefgh", k=rng.randint(2, 30)) for _ in range(50))
    texts = [" ".join(["license", *words]) for words in word_lists]
    templates = [(f"L{i}", text) for i, text in enumerate(texts[:8])]
    term_counts = {
        text: Counter([*text.split(), *pairwise(text.split())]) for text in texts
    }

    def compute_normalized_tfidf(text):
        doc_freq = {
            term: sum(term in term_counts[template] for template in texts[:8])
            for term in term_counts[text]
        }
        vector = {
            term: (1 + math.log(count)) * (1 + math.log(9 / (1 + doc_freq[term])))
            for term, count in term_counts[text].items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    files_df = table(
        spark, [(doc_id, "f", text) for doc_id, text in enumerate(texts)], FILE_SCHEMA
    )
    for row in scan_licenses(files_df, templates, min_cosine=0).collect():
        doc_vector = compute_normalized_tfidf(texts[row.doc_id])
        cosine, best_license = max(
            (
                sum(
                    doc_vector.get(term, 0) * weight
                    for term, weight in compute_normalized_tfidf(text).items()
                ),
                name,
            )
            for name, text in templates
        )
        assert (row.license, row.cosine) == (best_license, pytest.approx(cosine))


def test_every_template_matches_itself(spark):
    file_formats = {"{}/LICENSE": "{}", "{}.py": "import os\n{}\nimport sys"}
    rows = [
        (doc_id, path_format.format(doc_id), text_format.format(text))
        for doc_id, (_, text) in enumerate(TEMPLATES)
        for path_format, text_format in file_formats.items()
    ]
    result_df = scan_licenses(table(spark, rows, FILE_SCHEMA)).select(
        "path", "license", "cosine"
    )
    assert_same_rows(
        result_df, [(path, TEMPLATES[doc_id][0], 1.0) for doc_id, path, _ in rows]
    )


def test_non_english_licenses_are_detected_and_inherited(spark):
    # This license is made up for the test.
    license_text = "Jeder darf dieses Werk nutzen und weitergeben,\n\nsofern er den Urheber dabei nennt."
    filler = generate_text(random.Random(3), 200)
    wrapped = "\n\n".join(
        textwrap.fill(paragraph, 12) for paragraph in license_text.split("\n\n")
    )
    text_with_license = f"{filler}\n{wrapped}\n{filler}"
    rows = [
        (1, "r/LICENSE", license_text),
        (2, "r/a", filler),
        (3, "b", text_with_license),
    ]
    result_df = scan_licenses(
        table(spark, rows, FILE_SCHEMA), [("Frei", license_text)], min_cosine=1
    )
    expected = [
        (1, "Frei", "license_file"),
        (2, "Frei", "inherited"),
        (3, "Frei", "header"),
    ]
    assert_same_rows(result_df.select("doc_id", "license", "origin"), expected)


def test_detects_every_line_meeting_cosine_threshold(spark):
    rng = random.Random(4)
    lines = ["Text is available under CC BY-SA 4.0"]
    for _, text in TEMPLATES * 3:
        sampled_words = [
            word for word in text.split() * rng.randint(1, 3) if rng.random() < 0.8
        ]
        lines.append(
            " ".join(sampled_words + generate_text(rng, rng.randint(1, 12)).split())
        )
    files_df = table(
        spark, [(doc_id, "f", line) for doc_id, line in enumerate(lines)], FILE_SCHEMA
    )
    # Rename the templates because any other match, however weak, overrides ALL_RIGHTS_RESERVED.
    templates = [(name.lower(), text) for name, text in TEMPLATES]
    expected = (
        scan_licenses(files_df, templates, min_cosine=0)
        .where("cosine >= 0.5")
        .collect()
    )
    assert_same_rows(
        scan_licenses(files_df, templates).where("license is not null"), expected
    )
    assert 100 < len(expected) < len(lines) - 50
    assert (0, "cc-by-sa-4.0") in [(row.doc_id, row.license) for row in expected]


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(table(spark, [], FILE_SCHEMA)).collect() == []
