"""Test the built-in jobs against brute-force references on sample data, and test each pipeline stage."""

import base64
import hashlib
import random
import re
import struct
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from driftload.llm import jobs
from driftload.sources.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, run_concurrently

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JOBS = "warc_round_trip quality_rules line_dedup simhash_groups source_mix bpe_round_trip".split()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def given(folder):
    def read_rows(table_name, *columns):
        arrow_table = pq.read_table(folder / f"{table_name}.parquet").select(columns)
        return list(zip(*arrow_table.to_pydict().values()))

    return read_rows


@pytest.fixture(scope="module")
def results(spark, folder):
    jobs_by_name = {name: getattr(jobs, name) for name in JOBS} | {
        "pipeline": corpus_pipeline.run
    }

    def run_job(job):
        return job(spark, str(folder)).collect()

    futures = run_concurrently(
        {name: partial(run_job, job) for name, job in reversed(jobs_by_name.items())}
    )
    return lambda name: futures[name].result()


def token_digests(text):
    ids = plain.load_encoding().encode_ordinary(text or "")
    id_bytes = struct.pack(f"<{len(ids)}I", *ids)
    text_bytes = (text or "").encode()
    return (
        len(ids),
        hashlib.sha256(id_bytes).hexdigest(),
        hashlib.sha256(text_bytes).hexdigest(),
    )


def test_warc_round_trip(results, given):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(given("pages", "page_id", "html")):
        payload = html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
        first_id_by_html.setdefault(html, page_id)
    assert_same_rows(results("warc_round_trip"), expected)


def test_quality_rules(results, given):
    docs = given("documents", "doc_id", "text")
    expected = [(doc_id, *plain.quality_counts(text)) for doc_id, text in docs]
    assert_same_rows([row[:7] for row in results("quality_rules")], expected)
    labels = dict(given("labels", "doc_id", "quality"))
    passing_rows = (row for row in results("quality_rules") if not row.base_failed)
    labelled_rows = [row for row in passing_rows if row.doc_id in labels]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) >= 0.9 * len(
        labelled_rows
    )


def test_line_dedup(results, given):
    expected = plain.deduplicate_line_runs(given("documents", "doc_id", "text"))
    assert_same_rows(results("line_dedup"), [(*row, len(row[2])) for row in expected])


def test_simhash_groups(results, given):
    expected = plain.simhash_groups(given("documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{value:016x}", min_doc_id) for doc_id, value, min_doc_id in expected
    ]
    assert_same_rows(results("simhash_groups"), expected_hex)


def test_source_mix(results, given):
    sizes = Counter()
    for source, text in given("documents", "source", "text"):
        sizes[source] += len(plain.words(text))
    targets = plain.mixing_targets(
        sizes, {s: 1 + n % 3 for n, s in enumerate(sorted(sizes))}
    )
    assert {row.source: row.target for row in results("source_mix")} == pytest.approx(
        targets
    )


def test_bpe_round_trip(results, given):
    expected = [
        (doc_id, *token_digests(text))
        for doc_id, text in given("documents", "doc_id", "text")
    ]
    assert_same_rows(results("bpe_round_trip"), expected)


def test_pipeline_encodes_mix_of_filtered_and_deduplicated_documents(results, given):
    passing_ids = {row.doc_id for row in results("quality_rules") if row.kept}
    filtered_rows = [
        row for row in given("documents", "doc_id", "text") if row[0] in passing_ids
    ]
    texts = dict(row[:2] for row in plain.deduplicate_line_runs(filtered_rows))
    canonical_ids = {
        min_doc_id for *_, min_doc_id in plain.simhash_groups(texts.items())
    }
    copy_counts = Counter(row.doc_id for row in results("pipeline"))
    assert copy_counts.keys() <= canonical_ids and set(copy_counts.values()) <= {
        1,
        2,
        3,
    }
    assert all(
        row[1:4] == token_digests(texts[row.doc_id]) for row in results("pipeline")
    )
    word_counts = {doc_id: len(plain.words(texts[doc_id])) for doc_id in canonical_ids}
    assert sum(map(word_counts.get, copy_counts.elements())) == pytest.approx(
        sum(word_counts.values()), rel=0.1
    )


def test_pipeline_resumes_after_last_completed_stage(spark, folder, tmp_path):
    checkpoint_df = table(
        spark, [(7, "kept by the earlier stages", "en", "a", 26)], DOCUMENT_SCHEMA
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        checkpoint_df.write.parquet(str(tmp_path / name))
    (row,) = corpus_pipeline.run(spark, str(folder), str(tmp_path)).collect()
    assert row[:4] == (7, *token_digests("kept by the earlier stages"))


@pytest.fixture(scope="module")
def stages_on_odd_rows(spark, folder):
    text = generate_text(random.Random(1), 90)
    rows = [
        (*row, None, source, None)
        for row in make_edge_case_rows()
        for source in (None, "a")
    ]
    rows += [(-1, text, "en", "b", len(text)), (-2, text, "en", "b", len(text))]

    def run_stage(stage, rows):
        docs = add_conflicting_columns(
            table(spark, rows, DOCUMENT_SCHEMA), "removed_lines", "shard", "kept"
        )
        return docs.dtypes, materialize(stage(spark, docs, str(folder)), "test")

    cases = {"odd": rows, "empty": []}
    stages = corpus_pipeline.STAGES
    return run_concurrently(
        {(n, c): partial(run_stage, s, cases[c]) for n, s in stages for c in cases}
    )


@pytest.mark.parametrize("case", ["odd", "empty"])
@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_preserves_schema(stages_on_odd_rows, stage, case):
    input_dtypes, result_df = stages_on_odd_rows[stage, case].result()
    rows = result_df.collect()
    assert bool(rows) == (case == "odd")
    if stage != "bpe_encoding":
        assert result_df.dtypes == input_dtypes
        assert all(
            preserves_conflicting_columns(row) and row.shard == "shard" for row in rows
        )
    if stage == "line_dedup":
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


@pytest.mark.parametrize("job", [jobs.quality_rules, jobs.source_mix])
def test_quality_and_mixing_plans_avoid_python_udfs_and_cross_joins(
    spark, folder, capsys, job
):
    job(spark, str(folder)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
