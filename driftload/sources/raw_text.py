"""Read raw files as lines in parallel, even when a large file has no line breaks.

Spark splits text files across tasks at line breaks. The start of each large file is sampled, and
if it has too few line breaks, the file is split on the marker that starts each message instead.
Both strategies produce the same records in the same order. Gzip files are not splittable.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from driftload import settings
from driftload.frames import collect_metadata, from_records, map_in_parallel, is_small
from driftload.functions.columns import replace
from driftload.sources.folder import SCHEME_AND_HOST, Folder, escape_glob

_PROBED_BYTES = 256 << 10


class _LongLineFile(NamedTuple):
    """A large file whose leading bytes contain far more messages than line breaks."""

    uri: str
    file: str
    size: int
    ends_with_marker: bool


def read_lines(
    spark: SparkSession, folder: Folder, entries: Sequence[str], marker: str
) -> DataFrame:
    """Recursively read the given entries of a folder, splitting only at record boundaries.

    Each ``line`` comes with its relative ``file`` path and that file's modification time,
    ``arrived``. Within a file, lines are ordered by block offset (``start``), then ``line_id``.
    A task reads its block sequentially, so a monotonically increasing id is stable across retries
    and needs no shuffle.
    """
    paths = [escape_glob(folder.path(entry)) for entry in entries]
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    long_line_files = (
        []
        if is_small(text_df)
        else _find_long_line_files(spark, folder, paths, marker.encode())
    )
    if not long_line_files:
        return _with_file_metadata(text_df, folder)
    lines_df = text_df.where(
        ~F.col("_metadata.file_path").isin([f.uri for f in long_line_files])
    )
    paths = [escape_glob(folder.path(f.file)) for f in long_line_files]
    chunks_df = _with_file_metadata(spark.read.text(paths, lineSep=marker), folder)
    # Splitting yields no row for a marker at the very end of a truncated file, so add one.
    trailing_rows = (
        {"file": f.file, "millis": folder.modified(f.file), "start": f.size}
        for f in long_line_files
        if f.ends_with_marker
    )
    trailing_df = from_records(
        spark, trailing_rows, "file string, millis bigint, start bigint"
    ).select(F.lit(marker), "file", F.timestamp_millis("millis"), "start", F.lit(0))
    return (
        _with_file_metadata(lines_df, folder)
        .unionByName(_restore_markers(chunks_df, marker))
        .union(trailing_df)
    )


def _find_long_line_files(
    spark: SparkSession, folder: Folder, paths: list[str], marker: bytes
) -> list[_LongLineFile]:
    def probe_file(row: Row) -> _LongLineFile | None:
        uri, path, size = row
        file = folder.relative(path)
        head = folder.read_bytes(file, 0, _PROBED_BYTES)
        if head.count(marker) <= 2 * (head.count(b"\n") + head.count(b"\r")):
            return None
        tail = folder.read_bytes(file, size - len(marker), len(marker))
        return _LongLineFile(uri, file, size, tail == marker)

    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    large_df = files_df.where(
        F.col("_metadata.file_size") > settings.SMALL_INPUT_BYTES.of(spark)
    )
    rows = collect_metadata(
        large_df.select("_metadata.file_path", "path", "length"), "large files"
    )
    return list(filter(None, map_in_parallel(spark, probe_file, rows)))


def _with_file_metadata(text_df: DataFrame, folder: Folder) -> DataFrame:
    # A plus sign in Spark's file URI is literal, so escape it or url_decode turns it into a space.
    encoded_path = F.regexp_replace("_metadata.file_path", SCHEME_AND_HOST, "")
    path = F.url_decode(replace(encoded_path, "+", "%2B"))
    return text_df.select(
        F.col("value").alias("line"),
        F.substr(path, F.lit(len(folder.plain_root) + 2)).alias("file"),
        F.col("_metadata.file_modification_time").alias("arrived"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_id"),
    )


def _restore_markers(df: DataFrame, marker: str) -> DataFrame:
    """Prepend the marker to every chunk except the first in each file, which had none before it.

    The broadcast is safe: it has one row per file, and the metadata row limit caps the file count.
    """
    first_ids_df = (
        df.where("start = 0").groupBy("file").agg(F.min("line_id").alias("first_id"))
    )
    prefix = F.when(F.col("line_id") == F.col("first_id"), "").otherwise(marker)
    joined_df = df.join(F.broadcast(first_ids_df), "file", "left")
    return joined_df.withColumn("line", F.concat(prefix, "line")).drop("first_id")
