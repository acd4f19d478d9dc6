"""Tests for landing folder file discovery, read parallelism and record ordering.

All messages, including the malformed ones, are synthetic.
"""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from driftload.sources.landing import FolderLanding
from tests.bruteforce.data import split
from tests.support import envelope, write_landing_batch, create_large_data_session

MESSAGES = [
    envelope("a", {"n": number, "text": "é" * (number % 40)}) for number in range(900)
]


def collect_ordered_texts(records_df):
    return [row.record_text for row in records_df.orderBy("position").collect()]


def write_file_with_mtime(path, content, offset_seconds):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(content.encode()) if path.suffix == ".gz" else content.encode()
    )
    os.utime(path, (1_743_500_000 + offset_seconds,) * 2)


@pytest.mark.parametrize("as_stream", [False, True])
def test_file_without_line_breaks_is_read_in_parallel(spark, landing_dir, as_stream):
    session = create_large_data_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    single_line = "".join(MESSAGES)
    files = {
        "a+ [1]": "garbage "
        + single_line
        + '{"entitydata":{"entitydata":\r\n'
        + single_line[:-9],
        "b": single_line + '{"entitydata":',
        "c": "\n".join(MESSAGES),
        "d.gz": single_line,
    }
    for offset_seconds, (name, content) in enumerate(files.items()):
        write_file_with_mtime(landing_dir / "batch" / name, content, offset_seconds)
    landing = FolderLanding(session, str(landing_dir))
    if as_stream:
        records_df = landing.records_of_files(
            [f"file:{landing_dir}/batch/{name}" for name in files]
        )
    else:
        records_df = landing.records([f"{landing_dir}/batch"])
    assert collect_ordered_texts(records_df) == [
        text for content in files.values() for text in split(content)
    ]
    partition_ids_df = (
        records_df.where("position.name = 'b'")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > 5


def test_files_are_ordered_by_arrival_then_batch_then_name(landing, landing_dir):
    arrivals = [("old/z", 1), ("new/y", 2), ("old/x", 3), ("new/a", 3), ("new/b", 3)]
    for name, offset_seconds in arrivals:
        write_file_with_mtime(landing_dir / name, name, offset_seconds)
    records_df = landing.records([f"{landing_dir}/old", f"{landing_dir}/new"])
    assert collect_ordered_texts(records_df) == [name for name, _ in arrivals]


def test_reads_hidden_paths_but_skips_hadoop_metadata_and_temp_files(
    landing, landing_dir
):
    included = [
        "0001.json",
        "_0002.json",
        ".0003.gz",
        "_more/0004",
        "_more/.deep/_0005",
    ]
    skipped = ["_SUCCESS", ".0000.json.crc", "_temporary/0/part"]
    for offset_seconds, name in enumerate(included + skipped):
        write_file_with_mtime(landing_dir / "_batch" / name, name, offset_seconds)
    write_landing_batch(landing_dir, "_temporary", "unfinished")
    batches = [row.batch_path for row in landing.batches().collect()]
    assert batches == [f"{landing_dir}/_batch"]
    records_df = landing.records(batches)
    assert collect_ordered_texts(records_df) == included
    assert {row.batch_path for row in records_df.collect()} == set(batches)
