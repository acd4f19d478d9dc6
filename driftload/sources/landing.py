"""Landing areas: batches of raw text files, stored as a folder tree or archived in tables."""

import re
from collections.abc import Sequence
from pathlib import PurePosixPath
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.frames import from_records, repartition_for_parsing
from driftload.functions import records, times
from driftload.functions.columns import string_array
from driftload.names import RECORD_MARKER
from driftload.sources.folder import SCHEME_AND_HOST, Folder, escape_glob, is_hidden
from driftload.sources.raw_text import read_lines
from driftload.sources.scratch import new_scratch_path

# By default, a file stream ignores files over a week older than the latest one, which could skip
# old files that are moved into the landing area.
UNLIMITED_FILE_AGE = "36500d"

# Schema of Spark's binaryFile source.
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Marker files, checksums and working folders from Hadoop, Spark and file managers. These contain
# no messages.
_TOOL_ARTIFACT_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|_(started|committed)_[0-9]+|\.[^/]*\.crc"
    r"|\.(spark|hive)-staging[^/]*|\.snapshot|\.Trash|\.DS_Store)(/|$)"
)


class Landing(Protocol):
    """Interface for reading batches and records from a landing area."""

    def batches(self) -> DataFrame:
        """Return one row per batch folder, with ``batch_path`` and ``modified_at``."""

    def records(self, batch_paths: Sequence[str]) -> DataFrame:
        """Return ``position``, ``batch_path`` and ``record_text`` for the given batches.

        Pass batches oldest first. Positions are unique and sort by file, then by order in the file.
        """


def split_files(files_df: DataFrame, marker: str = RECORD_MARKER) -> DataFrame:
    """Split archived files into one row per record, numbered from 1 within each file."""
    exploded = F.posexplode(records.pieces(F.col("content"), marker)).alias(
        "place", "record_text"
    )
    return files_df.select("file_id", "batch_path", exploded).select(
        "file_id", (F.col("place") + 1).alias("record_no"), "batch_path", "record_text"
    )


def extract_archived_records(
    files_df: DataFrame, marker: str = RECORD_MARKER
) -> DataFrame:
    """Extract the records of archived files, repartitioned for parsing."""
    return split_files(repartition_for_parsing(files_df, "file_id"), marker).select(
        F.struct("file_id", "record_no").alias("position"), "batch_path", "record_text"
    )


class FolderLanding:
    """A landing folder with one subfolder of text files per batch. Large files are read in parallel.

    A batch is identified by its folder path without scheme and host, so the audit stays valid if
    the file system's address changes. Files are ordered by modification time, then batch, then
    name. All files are read except tool artifacts such as marker files and checksums.
    """

    # Sort keys that define the file order.
    file_order = ("arrived", "batch_no", "name")

    def __init__(self, spark: SparkSession, root: str, marker: str = RECORD_MARKER):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.marker = marker
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no landing folder {self.folder.root}")

    def batches(self) -> DataFrame:
        listing = [
            {"batch_path": f"{self.folder.plain_root}/{name}", "millis": millis}
            for name, millis in self.folder.subfolder_times().items()
            if not _TOOL_ARTIFACT_PATTERN.search(name)
        ]
        return from_records(
            self.spark, listing, "batch_path string, millis bigint"
        ).select(
            "batch_path", times.from_epoch_millis(F.col("millis")).alias("modified_at")
        )

    def records(self, batch_paths: Sequence[str]) -> DataFrame:
        batches = [path.rpartition("/")[2] for path in batch_paths]
        entries = (entry for batch in batches for entry in self.folder.walk(batch))
        hidden_paths = [
            entry
            for entry in filter(is_hidden, entries)
            if not _TOOL_ARTIFACT_PATTERN.search(entry)
        ]
        hidden_folders = list(filter(self.folder.is_folder, hidden_paths))
        lines_df = read_lines(
            self.spark, self.folder, batches + hidden_folders, self.marker
        )
        if hidden_files := sorted(set(hidden_paths).difference(hidden_folders)):
            lines_df = lines_df.unionByName(self._lines_of_copies(hidden_files))
        return self._records_in(lines_df, batches)

    def watch(self, max_files: int) -> DataFrame:
        """Stream the ``path`` and ``batch_path`` of new files without opening them.

        As with any Spark file stream, a file with a hidden name is not picked up until it is
        renamed.
        """
        reader = self.spark.readStream.schema(_LISTING_SCHEMA).options(
            maxFilesPerTrigger=max_files,
            recursiveFileLookup=True,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        unqualified_path = F.regexp_replace("path", SCHEME_AND_HOST, "")
        batch_path = F.substring_index(
            unqualified_path, "/", self.folder.plain_root.count("/") + 2
        )
        files_df = reader.load(escape_glob(self.folder.root), "binaryFile")
        return files_df.select("path", batch_path.alias("batch_path"))

    def records_of_files(self, paths: Sequence[str]) -> DataFrame:
        """Like :meth:`records`, but for files reported by :meth:`watch`."""
        files = sorted(map(self.folder.relative, paths))
        batches = sorted({file.partition("/")[0] for file in files})
        return self._records_in(
            read_lines(self.spark, self.folder, files, self.marker), batches
        )

    def _lines_of_copies(self, hidden_files: list[str]) -> DataFrame:
        """Read hidden files through scratch copies, since Spark's readers skip hidden file names."""
        scratch_folder = Folder(
            self.spark, new_scratch_path(self.spark, "hidden-files")
        )
        copy_paths = [
            f"{file}/copy{PurePosixPath(file).suffix}" for file in hidden_files
        ]
        for file, copy_path in zip(hidden_files, copy_paths):
            self.folder.copy(file, scratch_folder, copy_path)
        return read_lines(self.spark, scratch_folder, copy_paths, self.marker)

    def _records_in(self, lines_df: DataFrame, batches: list[str]) -> DataFrame:
        batch = F.substring_index("file", "/", 1)
        exploded = F.posexplode(records.pieces(F.col("line"), self.marker))
        return (
            lines_df.withColumn(
                "batch_no", F.array_position(string_array(batches), batch)
            )
            .withColumn("name", F.substr("file", F.length(batch) + 2))
            .select("*", exploded.alias("place", "record_text"))
            .select(
                F.struct(*self.file_order, "start", "line_id", "place").alias(
                    "position"
                ),
                F.concat(F.lit(f"{self.folder.plain_root}/"), batch).alias(
                    "batch_path"
                ),
                "record_text",
            )
        )


class ArchiveLanding:
    """A landing area archived in two tables to avoid the small files problem."""

    def __init__(
        self, batches: DataFrame, files_df: DataFrame, marker: str = RECORD_MARKER
    ):
        self._batches = batches
        self._files = files_df
        self.marker = marker

    @classmethod
    def of_files(
        cls, files_df: DataFrame, marker: str = RECORD_MARKER
    ) -> "ArchiveLanding":
        """Create an archive from files alone, treating each folder that has a file as a batch."""
        batches = files_df.groupBy("batch_path").agg(
            F.max("modified_at").alias("modified_at")
        )
        return cls(batches, files_df, marker)

    def batches(self) -> DataFrame:
        return self._batches

    def records(self, batch_paths: Sequence[str]) -> DataFrame:
        batch_files_df = self._files.where(F.col("batch_path").isin(*batch_paths))
        return extract_archived_records(batch_files_df, self.marker)
