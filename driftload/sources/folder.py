"""Listing, renaming and small-file I/O on any file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Matches the scheme and authority of a URI.
SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file or folder because of its name prefix."""
    name = path.rpartition("/")[2]
    return name.startswith(".") or name.startswith("_") and "=" not in name


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._jvm = self._gateway.jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        file_system = root.getFileSystem(self._conf)
        self.root = file_system.makeQualified(root).toString().rstrip("/")
        self.plain_root = re.sub(SCHEME_AND_HOST, "", self.root)
        # Use the raw local file system to avoid leaving checksum files next to published files.
        is_local = self.root.startswith("file:")
        self._file_system = file_system.getRawFileSystem() if is_local else file_system

    def path(self, rel_path: str = "") -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.root}/{rel_path}" if rel_path else self.root

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or folder exists."""
        return self._file_system.exists(self._hadoop_path(rel_path))

    def relative(self, path: str) -> str:
        """Convert a full path to a path relative to this folder."""
        return re.sub(SCHEME_AND_HOST, "", path)[len(self.plain_root) + 1 :]

    def is_folder(self, rel_path: str) -> bool:
        """Return whether an entry is a folder."""
        return self._status(rel_path).isDirectory()

    def modified(self, rel_path: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._status(rel_path).getModificationTime()

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        path = self._hadoop_path(rel_path)
        if not self._file_system.exists(path):
            return []
        entries = self._paths(self._file_system.listStatus(path))
        basenames = (entry.rpartition("/")[2] for entry in entries)
        return sorted(name for name in basenames if not is_hidden(name))

    def walk(self, rel_path: str) -> Iterator[str]:
        """Yield all entries under a folder breadth-first, including hidden ones."""
        pattern = escape_glob(self.path(rel_path))
        while statuses := self._file_system.globStatus(
            self._path_class(pattern := f"{pattern}/*")
        ):
            yield from self._paths(statuses)

    def subfolder_times(self) -> dict[str, int]:
        """Map each subfolder, hidden or not, to its modification time in epoch milliseconds."""
        statuses = self._file_system.listStatus(self._hadoop_path(""))
        return {
            name: status.getModificationTime()
            for name, status in zip(self._paths(statuses), statuses)
            if status.isDirectory()
        }

    def make(self, rel_path: str = "") -> None:
        """Create a folder if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(rel_path))

    def copy(self, rel_path: str, target: "Folder", name: str) -> None:
        """Copy a file to an unused name in another folder, preserving its modification time."""
        source_path = self._hadoop_path(rel_path)
        target_path = target._hadoop_path(name)
        self._file_util.copy(
            self._file_system,
            source_path,
            target._file_system,
            target_path,
            False,
            False,
            self._conf,
        )
        target._file_system.setTimes(target_path, self.modified(rel_path), -1)

    def read_bytes(self, rel_path: str, offset: int, size: int) -> bytes:
        """Read up to ``size`` bytes of a file, starting at ``offset``."""
        stream = self._file_system.open(self._hadoop_path(rel_path))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self, rel_path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        path = self._hadoop_path(rel_path)
        if not self._file_system.exists(path):
            return None
        stream = self._file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Write a small file atomically, so readers never see a partial write."""
        temp_path = self._hadoop_path(_temp_file_path(rel_path))
        target = self._hadoop_path(rel_path)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, target):
            self._rename_over(temp_path, target)

    @contextmanager
    def drafting(self, rel_path: str) -> Iterator[str]:
        """Yield a hidden temporary path and rename it to ``rel_path`` if the block succeeds."""
        temp_path = _temp_file_path(rel_path)
        yield self.path(temp_path)
        self.rename(temp_path, rel_path)

    def rename(self, old: str, new: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        target = self._hadoop_path(new)
        if self._file_system.exists(target):
            raise FileExistsError(self.path(new))
        if not self._file_system.rename(self._hadoop_path(old), target):
            raise OSError(f"could not rename {self.path(old)} to {self.path(new)}")

    def _hadoop_path(self, rel_path: str):
        return self._path_class(self.path(rel_path))

    def _status(self, rel_path: str):
        return self._file_system.getFileStatus(self._hadoop_path(rel_path))

    @cached_property
    def _file_util(self):
        return getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")

    @cached_property
    def _array_text(self):
        return getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString

    def _paths(self, statuses) -> list[str]:
        """Return relative paths, fetched as one ``{a,b}`` string to avoid a Py4J call per entry."""
        joined = self._array_text(self._file_util.stat2Paths(statuses))
        return f",{joined[1:-1]}".split(f",{self.root}/")[1:]

    def _rename_over(self, source, target) -> None:
        """Rename with overwrite, for file systems like HDFS whose plain rename cannot overwrite."""
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        file_context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context.getFileContext(target.toUri(), self._conf).rename(
            source, target, options
        )


def _temp_file_path(rel_path: str) -> str:
    parent, separator, _ = rel_path.rpartition("/")
    return f"{parent}{separator}_draft-{uuid.uuid4().hex}"
