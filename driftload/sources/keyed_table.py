"""A Parquet table with one row per key that supports upserts."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftload.frames import input_bytes, is_small
from driftload.sources.folder import Folder, escape_glob

_BASE = "base"
_SCHEMA_FILE = "_schema.json"

# Pending deltas are compacted once they exceed this count or this fraction of the base size.
_MAX_PENDING_DELTAS = 50
_MAX_PENDING_RATIO = 0.2


class KeyedTable:
    """A merge-on-read table whose latest ``v<n>`` folder holds the ``base`` and pending deltas.

    Rewriting a large table for every small increment would cause heavy write amplification. Small
    changes are therefore stored as deltas, merged on read, and compacted into a new base once they
    accumulate. ``reduce_fn`` reduces its input to one row per key. Duplicate input rows must not
    change its result, so that merges are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.reduce = reduce_fn

    def read(self) -> DataFrame:
        """Return the table as of the latest merge."""
        versions = self._versions()
        if not versions:
            raise LookupError(f"nothing has been merged into {self.folder.root} yet")
        df = self._rows(versions[-1])
        return df if self.folder.names(versions[-1]) == [_BASE] else self.reduce(df)

    def merge(self, delta_df: DataFrame) -> None:
        """Atomically upsert ``delta_df`` into the table."""
        versions = self._versions()
        if not versions:
            self.folder.write_text(_SCHEMA_FILE, self.reduce(delta_df).schema.json())
            self._write(delta_df, "v0", _BASE)
        elif self._can_wait(delta_df, versions[-1]):
            self._write(
                delta_df,
                f"{versions[-1]}/changes-{len(self.folder.names(versions[-1]))}",
            )
        else:
            merged_df = self._rows(versions[-1]).unionByName(delta_df)
            self._write(merged_df, f"v{_parse_version_number(versions[-1]) + 1}", _BASE)

    def superseded(self) -> list[str]:
        """Return the paths of versions replaced by later merges, which can be archived."""
        return [self.folder.path(version) for version in self._versions()[:-1]]

    def _can_wait(self, delta_df: DataFrame, version: str) -> bool:
        stored_df = self._rows(version)
        if is_small(stored_df) or len(self.folder.names(version)) > _MAX_PENDING_DELTAS:
            return False
        base_bytes = input_bytes(self._rows(f"{version}/{_BASE}"))
        return input_bytes(stored_df) + input_bytes(delta_df) <= base_bytes * (
            1 + _MAX_PENDING_RATIO
        )

    def _write(self, df: DataFrame, target: str, subfolder: str = "") -> None:
        with self.folder.drafting(target) as temp_path:
            self.reduce(df).write.parquet(f"{temp_path}/{subfolder}")

    def _rows(self, rel_path: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))
        path = escape_glob(self.folder.path(rel_path))
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)

    def _versions(self) -> list[str]:
        return sorted(self.folder.names(), key=_parse_version_number)


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix("v"))
