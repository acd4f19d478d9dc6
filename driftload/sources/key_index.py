"""An index of stored content keys that lets duplicate checks avoid scanning a large table.

The index consists of a few Parquet tables of ``(hash, sha_key)``, called *segments*, each
partitioned into buckets by hash. A lookup reads hashes only from the buckets its keys map to, and
full keys only from buckets with a hash match. Table parts not yet indexed are scanned directly.

Each segment records the parts it was built from and is valid only while all of them are in the
table. Parts are immutable, so restarts, rollbacks and rewrites need no explicit invalidation.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload import settings
from driftload.frames import input_bytes
from driftload.sources.folder import Folder, escape_glob
from driftload.sources.tables import read_strings

_SEGMENTS_FILE = "_segments.json"
_MAX_BUCKETS = 1 << 16
_MAX_UNINDEXED_PARTS = 64


class _Segment(NamedTuple):
    name: str
    buckets: int
    keys: int
    parts: list[str]


class KeyIndex:
    """An index, stored at ``path``, on the ``sha_key`` column of Parquet files or folders."""

    def __init__(self, spark: SparkSession, path: str, parts: Sequence[str]):
        self._spark, self._parts = spark, set(parts)
        self._folder = Folder(spark, path)
        segments = map(
            _Segment._make, json.loads(self._folder.read_text(_SEGMENTS_FILE) or "[]")
        )
        self._segments = [
            segment for segment in segments if self._parts.issuperset(segment.parts)
        ]

    def catch_up(self) -> None:
        """Build a segment from the unindexed parts once they exceed the size or count threshold.

        Segments up to twice the size of the new one are compacted into it, so the segment count and
        the number of rewrites per key grow only logarithmically with table size.
        """
        parts = self._uncovered()
        keys_df = read_strings(self._spark, parts, ["sha_key"])
        is_large = parts and input_bytes(keys_df) > settings.UNINDEXED_BYTES.of(
            self._spark
        )
        if not is_large and len(parts) <= _MAX_UNINDEXED_PARTS:
            return
        key_count = keys_df.count()
        source_paths = list(parts)
        while self._segments and self._segments[-1].keys <= 2 * key_count:
            last_segment = self._segments.pop()
            key_count = key_count + last_segment.keys
            parts = last_segment.parts + parts
            source_paths.append(self._folder.path(last_segment.name))
        num_buckets = (
            1 << (key_count // settings.KEYS_PER_BUCKET.of(self._spark)).bit_length()
        )
        segment = _Segment(
            uuid.uuid4().hex, min(num_buckets, _MAX_BUCKETS), key_count, parts
        )
        (
            read_strings(self._spark, source_paths, ["sha_key"])
            .withColumn("hash", F.xxhash64("sha_key"))
            .distinct()
            .withColumn("bucket", F.pmod("hash", F.lit(segment.buckets)))
            .repartition("bucket")
            .write.parquet(self._folder.path(segment.name), partitionBy="bucket")
        )
        self._segments.append(segment)
        self._folder.write_text(_SEGMENTS_FILE, json.dumps(self._segments))

    def candidates(self, lookup_df: DataFrame, row_count: int) -> DataFrame:
        """Return all stored keys that match ``lookup_df``, possibly with false positives.

        ``row_count`` is the number of rows in ``lookup_df``.
        """
        bucket_paths = (
            self._buckets_with_hits(lookup_df, row_count) if self._segments else []
        )
        return read_strings(
            self._spark, [*self._uncovered(), *bucket_paths], ["sha_key"]
        )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete segments."""
        active = {segment.name for segment in self._segments}
        return [
            self._folder.path(name)
            for name in self._folder.names()
            if name not in active
        ]

    def _uncovered(self) -> list[str]:
        return sorted(
            self._parts.difference(*(segment.parts for segment in self._segments))
        )

    def _buckets_with_hits(self, lookup_df: DataFrame, row_count: int) -> list[str]:
        """Return the paths of buckets with a hash match. The bucket count bounds both collects."""
        hashes_df = lookup_df.select(F.xxhash64("sha_key").alias("hash")).distinct()
        bucket_ids = (
            hashes_df.select(F.pmod("hash", F.lit(_MAX_BUCKETS))).distinct().collect()
        )
        paths = [
            escape_glob(self._folder.path(f"{segment.name}/{bucket}"))
            for segment in self._segments
            for bucket in {
                f"bucket={row[0] % segment.buckets}" for row in bucket_ids
            }.intersection(self._folder.names(segment.name))
        ]
        if not paths:
            return []
        if row_count <= settings.BROADCAST_KEYS.of(self._spark):
            hashes_df = F.broadcast(hashes_df)
        bucket = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        index_df = self._spark.read.schema("hash bigint").parquet(
            *paths, recursiveFileLookup=True
        )
        hits_df = index_df.select("hash", bucket.alias("bucket")).join(
            hashes_df, "hash", "left_semi"
        )
        return [
            self._folder.path(row.bucket)
            for row in hits_df.select("bucket").distinct().collect()
        ]
