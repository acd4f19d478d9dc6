"""Scratch directories on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftload.sources.folder import Folder, escape_glob

# Small row groups let the next step split even a modest table into one task per core. A small
# dictionary page makes payloads and hashes fall back to plain encoding early, which cuts write
# time by a third.
_INTERMEDIATE_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 32 << 10,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftload-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/driftload/{prefix}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return _read_back(df.sparkSession, df, path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame to shared storage to truncate its lineage and survive executor loss.

    The table is deleted on application exit, when no DataFrame can reference it any more.
    """
    scratch = Scratch(df.sparkSession, prefix)
    scratch.remove_on_exit()
    return scratch.table(df)


def read_or_compute_table(
    spark: SparkSession, folder: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a persistent table in ``folder``, computing it if no previous attempt completed it."""
    if not folder.exists(name):
        with folder.drafting(name) as staging_path:
            compute().write.options(**_INTERMEDIATE_WRITE_OPTIONS).parquet(staging_path)
    return spark.read.parquet(escape_glob(folder.path(name)))


class Scratch(Folder):
    """A temporary directory for a job's intermediate tables, deleted after its ``with`` block."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_scratch_path(spark, prefix))
        self._spark = spark

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Like :func:`materialize`, for data that is only needed inside the ``with`` block."""
        path = self.path(uuid.uuid4().hex)
        writer = df.write.options(**_INTERMEDIATE_WRITE_OPTIONS)
        writer.parquet(path, partitionBy=list(partition_by) or None)
        # Avoid df.sparkSession: a streaming query's session has adaptive query execution disabled.
        return _read_back(self._spark, df, path)

    def remove_on_exit(self) -> None:
        """Keep the directory until the application exits, as an alternative to a ``with`` block."""
        self.make()
        self._file_system.deleteOnExit(self._hadoop_path(""))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._hadoop_path(""), True)


def _read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(df.schema).parquet(escape_glob(path))
