"""Write pages to WARC archives with payload deduplication, and read possibly corrupt archives.

Each task streams its own files through Arrow's file systems, so a folder may be on a shared disk,
HDFS or an object store. The scan that recovers from corruption also finds the first record in any
byte range, so a large file can be split across tasks without an index.
"""

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftload.functions.columns import struct_of
from driftload.llm.corpus import sanitize_text, use_small_batches
from driftload.llm.warc_format import (
    Gap,
    Record,
    ScannedExtent,
    recover_records_in_range,
    serialize_record,
    sha1_base32,
)
from driftload.operators.skew import salted_lookup_join
from driftload.sources.folder import SCHEME_AND_HOST, Folder, escape_glob
from driftload.sources.scratch import materialize

# WARC profile for a revisit record whose payload is identical to that of the record it refers to.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PAGE_ID_FIELD = "WARC-Page-ID"

_BUFFER_BYTES = 4 << 20

_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "fields": pa.map_(pa.string(), pa.string()),
        "end": pa.int64(),
        "reason": pa.string(),
    }
)


class WarcReadResult(NamedTuple):
    """Valid records read from WARC archives, and a log of the corrupt byte ranges."""

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the file list.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a ``response`` and the others become ``revisit`` records without a body. Null ids
    sort last and ties are broken by URL; fully duplicate rows produce identical records. Null html
    is written as an empty payload, and a null URL as about:blank.

    Files get their final names only when a task finishes, so a retried task overwrites its own.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{target.root} is not empty")
    page = struct_of(
        no_id=F.isnull("page_id"), page_id=F.col("page_id"), url=sanitize_text("url")
    )
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(page, payload, F.unhex(F.sha2(payload, 256))).toDF(
        "page", "payload", "sha"
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    with_originals = salted_lookup_join(
        hashed_pages, materialize(originals, "warc-originals"), ["sha"], "page"
    )
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(target.root, warc_date, compress, file_bytes)
    use_small_batches(spark)
    written_files = with_originals.select("page", "original", "payload").mapInArrow(
        writer.write, from_arrow_schema(_FILES_SCHEMA)
    )
    return materialize(written_files, "warc-files")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's ``.warc`` and ``.warc.gz`` files as ``(path, bytes)`` rows."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob(folder), "binaryFile")
    return files.select("path", F.col("length").alias("bytes"))


def read_warc(
    files: DataFrame, contents: bool = True, range_bytes: int = 128 << 20
) -> WarcReadResult:
    """Read and materialize the archives in the ``path`` column, tolerating corrupt data.

    Files may be uncompressed, gzipped per record or gzipped whole. A valid record has a version
    line, the mandatory fields, a matching length and digest, and an intact gzip member. Bytes
    between valid records are logged as a gap ``(path, start, end, reason)``. In a multi-record gzip
    member, the gap spans the whole member, but any readable records are still returned.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read, and are null for a
    revisit. If ``contents`` is false, ``payload`` and the header map ``fields`` are omitted.

    If the ``bytes`` column gives a file's size, each task reads about ``range_bytes`` of it.
    Splitting never changes the result: a file is reread unsplit if a range started inside a record
    whose payload is itself an archive. A gzip member is not splittable.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be positive")
    scan_results = _read_ranges(_split_byte_ranges(files, range_bytes), contents)
    offset = F.col("offset")
    end = F.col("end")
    is_gap = F.isnotnull("reason")
    files_to_reread = (
        scan_results.where(end.isNotNull() & ~is_gap)
        .groupBy("path")
        .agg((F.sum(end - offset) > F.max(end)).alias("stretches_overlap"))
        .where("stretches_overlap")
    )
    if not files_to_reread.isEmpty():
        unaffected_results = salted_lookup_join(
            scan_results, files_to_reread, ["path"], "offset", "left_anti"
        )
        scan_results = unaffected_results.unionByName(
            _read_ranges(_split_byte_ranges(files_to_reread, range_bytes), contents)
        )
    records = scan_results.where(end.isNull()).drop("end", "reason")
    return WarcReadResult(
        records.withColumn("page_id", F.col("page_id").try_cast("bigint")),
        scan_results.where(is_gap).select("path", offset.alias("start"), end, "reason"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its original, whose page id becomes ``refers_to``.

    These stay null if the original is missing. Other records only gain a null ``refers_to``.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit)
    original = F.col("original")
    originals = non_revisits.select("record_id", F.struct("page_id", *payload_columns))
    originals = originals.toDF("original_id", "original").dropDuplicates(
        ["original_id"]
    )
    revisits = salted_lookup_join(
        records.where(is_revisit), originals, ["original_id"], "record_id"
    )
    payload_exprs = {name: original[name] for name in payload_columns}
    resolved = revisits.withColumns(
        payload_exprs | {"refers_to": original["page_id"]}
    ).drop("original")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    compress: bool
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = _resolve_filesystem(self.folder)
        file_system.create_dir(folder)
        task = TaskContext.get()
        suffix = ".warc.gz" if self.compress else ".warc"
        records = (
            self._record(**row) for batch in batches for row in batch.to_pylist()
        )
        temp_paths, files = {}, []
        for file_index, first_record in enumerate(records):
            name = f"part-{task.partitionId():05}-{file_index:03}{suffix}"
            temp_paths[name] = f"{folder}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_paths[name], None, _BUFFER_BYTES
            ) as stream:
                for record_count, record in enumerate(
                    chain([first_record], records), 1
                ):
                    stream.write(record)
                    if (size := stream.tell()) >= self.file_bytes:
                        break
            files.append(
                {
                    "path": f"{self.folder}/{name}",
                    "records": record_count,
                    "bytes": size,
                }
            )
        for name, temp_path in temp_paths.items():
            file_system.move(temp_path, f"{folder}/{name}")
        yield pa.RecordBatch.from_pylist(files, _FILES_SCHEMA)

    def _record(self, page: dict, original: dict | None, payload: bytes) -> bytes:
        digest = f"sha1:{sha1_base32(payload)}"
        is_revisit = original not in (None, page)
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(page, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": _target_uri(page),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if not page["no_id"]:
            fields[_PAGE_ID_FIELD] = page["page_id"]
        if is_revisit:
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._record_id(original, digest),
                "WARC-Refers-To-Target-URI": _target_uri(original),
                "WARC-Refers-To-Date": self.date,
            }
        header = _HTTP_HEADER.format(len(payload)).encode()
        return serialize_record(
            fields, header if is_revisit else header + payload, self.compress
        )

    def _record_id(self, page: dict, digest: str) -> str:
        """Build a deterministic id, so a revisit can reference a record written by another task."""
        name = f"{self.date} {page['page_id']} {digest} {page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return (
        re.sub(r"[\x00-\x20\s]", lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    uri_prefix = re.match(SCHEME_AND_HOST, path)[0]
    fs_path = path[len(uri_prefix) :]
    if ":" not in uri_prefix:
        return LocalFileSystem(), path
    if uri_prefix.startswith("file:"):
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri_prefix) + quote(fs_path))


def _split_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into ``(path, start, stop)`` byte ranges.

    The last range of each file has a null ``stop``, so an incorrect size cannot cause data loss.
    """
    declared_size = (
        F.col("bytes").try_cast("bigint") if "bytes" in files.columns else F.lit(0)
    )
    last_offset = (
        F.greatest(F.max(declared_size) - 1, F.lit(0)).cast("bigint").alias("last")
    )
    starts = F.explode(F.sequence(F.lit(0), "last", F.lit(range_bytes)))
    stop = F.col("start") + range_bytes
    ranges = (
        files.dropna(subset="path")
        .groupBy("path")
        .agg(last_offset)
        .withColumn("start", starts)
    )
    return ranges.select(
        "path", "start", F.when(stop <= F.col("last"), stop).alias("stop")
    )


def _read_ranges(ranges: DataFrame, contents: bool) -> DataFrame:
    """Scan byte ranges in parallel, returning one row per record, gap and scanned extent.

    Records have a null ``end``, and gaps have a non-null ``reason``.
    """
    repartitioned = ranges.repartition(max(1, ranges.count()))
    scan_results = repartitioned.mapInArrow(
        partial(_read, contents=contents), from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )
    return materialize(
        scan_results if contents else scan_results.drop("payload", "fields"),
        "warc-records",
    )


def _read(
    batches: Iterator[pa.RecordBatch], contents: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start, stop in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        file_system, fs_path = _resolve_filesystem(path)
        with io.BufferedReader(
            file_system.open_input_file(fs_path), _BUFFER_BYTES
        ) as file:
            for item in recover_records_in_range(file, start, stop):
                rows.append({"path": path} | _item_to_row(item, contents))
                buffered_bytes += 1024 + len(getattr(item, "block", b""))
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCAN_RESULT_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCAN_RESULT_SCHEMA)


def _item_to_row(item: Record | Gap | ScannedExtent, contents: bool) -> dict:
    if isinstance(item, ScannedExtent):
        return {"offset": item.start, "end": item.end}
    if isinstance(item, Gap):
        return {"offset": item.start, "end": item.end, "reason": item.reason}
    row = {
        "offset": item.offset,
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "original_id": item.fields.get("warc-refers-to"),
        "page_id": item.fields.get(_PAGE_ID_FIELD.lower()),
        "url": item.fields.get("warc-target-uri"),
        "fields": item.fields if contents else None,
    }
    if row["record_type"] == "revisit":
        return row
    payload = item.payload
    payload_metadata = {
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
    }
    return row | payload_metadata | {"payload": payload if contents else None}
