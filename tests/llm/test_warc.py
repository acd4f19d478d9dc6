"""Test that WARC archives round-trip and corruption loses only the affected records.

All pages and corruption here are synthetic.
"""

import gzip
import io
import random
import tracemalloc
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest

from driftload.llm import warc
from driftload.llm.warc_format import (
    Gap,
    Record,
    ScannedExtent,
    salvage,
    recover_records_in_range,
    serialize_record,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_id, block, compress):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{record_id}>",
        "WARC-Date": "2025",
    }
    return serialize_record(headers, block, compress)


def read(data):
    items = list(salvage(io.BytesIO(data)))
    return [i for i in items if isinstance(i, Record)], [
        i for i in items if isinstance(i, Gap)
    ]


def read_in_ranges(data, range_bytes):
    offsets = range(0, len(data), range_bytes)
    items = [
        item
        for offset in offsets
        for item in recover_records_in_range(
            io.BytesIO(data), offset, offset + range_bytes
        )
    ]
    return [
        [item for item in items if isinstance(item, item_type)]
        for item_type in (Record, Gap, ScannedExtent)
    ]


def read_pages_and_gaps(files_df):
    result = warc.read_warc(files_df)
    columns = "page_id", "payload", "record_type", "refers_to"
    return (
        warc.resolve_revisits(result.records).select(*columns).collect(),
        result.gaps.collect(),
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_with_revisits_and_edge_case_rows(large, tmp_path, compress):
    nested = record(0, b"inner", False).decode()
    htmls = [
        *EDGE_CASE_TEXTS[2:],
        nested,
        "\r\n\r\n",
        generate_text(random.Random(1), 200_000),
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls, 100)]
    expected = [(page_id, html.encode(), "response", None) for page_id, _, html in rows]
    rows += [(9, None, "same"), (4, "a\r\nWARC-Type: b", "same"), (None, "u", "same")]
    rows += [
        (6, "u", None),
        (7, "u", ""),
        (7, "u", ""),
        (8, "u", "twice"),
        (8, "u", "twice"),
    ]
    expected += [(9, b"same", "revisit", 4), (4, b"same", "response", None)]
    expected += [(None, b"same", "revisit", 4), (6, b"", "response", None)]
    expected += [(7, b"", "revisit", 6), (8, b"twice", "response", None)] * 2
    output_dir = str(tmp_path / "with space [1]")
    pages_df = add_conflicting_columns(
        table(large, rows, PAGE_SCHEMA), "payload", "page"
    )
    files_df = warc.write_warc(pages_df, output_dir, compress=compress, file_bytes=900)
    actual, gaps = read_pages_and_gaps(warc.list_archives(large, output_dir))
    assert_same_rows(actual, expected)
    assert gaps == [] and sum(file.records for file in files_df.collect()) == len(rows)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, output_dir)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    rows = [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")]
    actual, _ = read_pages_and_gaps(
        warc.write_warc(table(spark, rows, PAGE_SCHEMA), str(tmp_path), 2)
    )
    assert {row.page_id: row.refers_to for row in actual} == {
        1: None,
        2: 1,
        3: None,
        4: None,
    }


def test_skips_corrupt_record_and_reports_gap(spark, tmp_path):
    rows = [(1, "u", "lost"), (2, "u", "kept"), (3, "u", "lost")]
    files_df = warc.write_warc(
        table(spark, rows, PAGE_SCHEMA).coalesce(1), str(tmp_path), compress=False
    )
    (path,) = Path(tmp_path).iterdir()
    data = path.read_bytes()
    path.write_bytes(data.replace(b"lost", b"last"))
    actual, gaps = read_pages_and_gaps(files_df)
    assert_same_rows(
        actual, [(2, b"kept", "response", None), (3, None, "revisit", None)]
    )
    assert_same_rows(
        gaps, [(f"file:{path}", 0, data.index(b"WARC/1.1", 1), "digest mismatch")]
    )


@pytest.mark.parametrize("compress", [True, False])
def test_valid_records_and_gaps_cover_every_byte(compress):
    rng = random.Random(2)
    corruptors = [
        lambda data: data[: rng.randrange(1, len(data) - 4)],
        lambda data: data[rng.randrange(1, len(data)) :],
        lambda data: data[:-9] + bytes([data[-9] ^ 0xFF]) + data[-8:],
        lambda data: b"\x1f\x8b\x08 WARC/1.0\r\n"
        + rng.randbytes(rng.choice([9, 40_000])),
    ]
    for _ in range(150):
        blocks = [
            generate_text(rng, rng.choice([30, 30, 30, 6000])).encode()
            for _ in range(8)
        ]
        corrupt_ids = set(rng.sample(range(8), rng.randrange(5)))
        parts = [record(n, block, compress) for n, block in enumerate(blocks)]
        parts = [
            rng.choice(corruptors)(p) if n in corrupt_ids else p
            for n, p in enumerate(parts)
        ]
        offsets = list(accumulate(map(len, parts), initial=0))
        records, gaps = read(b"".join(parts))
        expected = [
            (offsets[n], block)
            for n, block in enumerate(blocks)
            if n not in corrupt_ids
        ]
        assert [(rec.offset, rec.block) for rec in records] == expected
        gap_start_ids = [n for n in sorted(corrupt_ids) if n - 1 not in corrupt_ids]
        assert [gap.start for gap in gaps] == [offsets[n] for n in gap_start_ids]
        assert sum(gap.end - gap.start for gap in gaps) == sum(
            len(parts[n]) for n in corrupt_ids
        )
        for range_bytes in (offsets[1], 997):
            *actual, extents = read_in_ranges(b"".join(parts), range_bytes)
            assert actual == [records, gaps]
            assert sum(end - start for start, end in extents) == offsets[-1]


def test_split_read_matches_sequential_read(large, tmp_path):
    rng = random.Random(4)
    blocks = [generate_text(rng, 90).encode() for _ in range(6)]
    uncompressed, compressed = (
        [record(*args, compress) for args in enumerate(blocks)] for compress in (0, 1)
    )
    archives = {
        "damaged.warc.gz": b"".join(
            [*compressed[:2], bytes(3000), compressed[2][:-30], *compressed[3:]]
        ),
        "whole.warc.gz": gzip.compress(b"".join(uncompressed)),
        "nested.warc": uncompressed[0]
        + record(9, b"".join(uncompressed[1:5]), False)
        + uncompressed[5],
    }
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
    assert len(read_in_ranges(archives["nested.warc"], 1200)[0]) > 3
    result = warc.read_warc(warc.list_archives(large, str(tmp_path)), range_bytes=1200)
    sequential = [
        (f"file:{tmp_path / name}", *read(data)) for name, data in archives.items()
    ]
    expected = [
        (path, rec.offset, rec.block)
        for path, records, _ in sequential
        for rec in records
    ]
    assert_same_rows(result.records.select("path", "offset", "payload"), expected)
    assert_same_rows(
        result.gaps, [(path, *gap) for path, _, gaps in sequential for gap in gaps]
    )


@pytest.mark.parametrize("stated", [None, 300, 2000])
def test_reads_all_records_when_file_size_is_missing_or_wrong(spark, tmp_path, stated):
    path = tmp_path / "a.warc"
    path.write_bytes(b"".join(record(n, b"%d" % n, False) for n in range(5)))
    files_df = table(
        spark, [(str(path), stated)] * 2 + [(None, 9)], "path string, bytes bigint"
    )
    records_df = warc.read_warc(files_df, range_bytes=250).records
    assert_same_rows(records_df.select("payload"), [(b"%d" % n,) for n in range(5)])


def test_reads_single_member_gzip_archive():
    uncompressed = [record(n, b"block %d" % n, False) for n in range(4)]
    data = gzip.compress(b"".join([*uncompressed[:2], b"rubbish", *uncompressed[2:]]))
    records, gaps = read(data)
    assert [rec.block for rec in records] == [b"block %d" % n for n in range(4)]
    assert gaps == [Gap(0, len(data), "no version line")]
    assert gzip.decompress(record(1, b"block 1", True)) == uncompressed[1]


@pytest.mark.parametrize("length", [b"4", b"6", b"-5", b"9" * 18])
def test_wrong_content_length_does_not_drop_next_record(length):
    corrupt_record = record(1, b"first", False).replace(
        b"Length: 5", b"Length: " + length
    )
    records, gaps = read(corrupt_record + record(2, b"second", False))
    assert [rec.block for rec in records] == [b"second"]
    assert gaps == [Gap(0, len(corrupt_record), "wrong content length")]


def test_large_records_round_trip_at_any_compression_ratio():
    blocks = [
        bytes(5 << 20),
        random.Random(3).randbytes(3 << 20),
        b"ab" * (1 << 19),
        b"last",
    ]
    multi_member = b"".join(record(n, block, True) for n, block in enumerate(blocks))
    for data in (multi_member, gzip.compress(gzip.decompress(multi_member), 1)):
        records, gaps = read(data)
        assert [rec.block for rec in records] == blocks and gaps == []


def make_member_with_overlong_record():
    corrupt_record = record(0, b"first", False).replace(
        b"Length: 5", b"Length: " + b"9" * 12
    )
    return gzip.compress(corrupt_record + record(1, b"x" * 200_000, False) * 200, 1)


def make_zero_padded_truncated_header():
    return (
        record(0, b"first", False)[:40] + bytes(40 << 20) + record(1, b"x", False) * 200
    )


@pytest.mark.parametrize(
    "damaged", [make_member_with_overlong_record, make_zero_padded_truncated_header]
)
def test_corrupt_file_recovery_uses_bounded_memory(damaged):
    file = io.BytesIO(damaged())
    tracemalloc.start()
    try:
        type_counts = Counter(map(type, salvage(file)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert type_counts == {Gap: 1, Record: 200}
    assert peak_bytes < 8 << 20


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert read_pages_and_gaps(
        warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    ) == ([], [])
    assert read(b"") == ([], [])
