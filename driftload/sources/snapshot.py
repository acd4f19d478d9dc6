"""A read-only export with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from driftload.frames import repartition_for_parsing
from driftload.sources.folder import Folder, escape_glob
from driftload.sources.landing import ArchiveLanding
from driftload.sources.table_schema import TableSchema
from driftload.sources.tables import ParquetTables

# One row per message delivery from the queue. msg_seq is unique and increases in arrival order.
FEED_SCHEMA = (
    "msg_seq bigint, batch_id bigint, enqueued_at timestamp_ntz, messageid string, "
    "entitylogicalname string, eventtype string, primaryentityid string, "
    "operationcreatedon timestamp_ntz, entitydata string"
)
_BATCHES_SCHEMA = "batch_path string, modified_at timestamp_ntz"
_FILES_SCHEMA = (
    "file_id bigint, batch_path string, modified_at timestamp_ntz, content string"
)
_SUFFIX = ".parquet"


class Snapshot(ParquetTables):
    """An export of the warehouse tables, the queue feed and the landing archive."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schemas: dict[str, TableSchema] = {}

    def names(self) -> list[str]:
        files = self._folder.names()
        return [name.removesuffix(_SUFFIX) for name in files if name.endswith(_SUFFIX)]

    def schema(self, table: str) -> TableSchema | None:
        if table not in self._schemas and self.data_paths(table):
            columns = self.spark.read.parquet(self._pattern(table)).columns
            self._schemas[table] = TableSchema(tuple(columns))
        return self._schemas.get(table)

    def data_paths(self, table: str) -> list[str]:
        name = table + _SUFFIX
        return [self._folder.path(name)] if self._folder.exists(name) else []

    def feed(self, for_parsing: bool = True) -> DataFrame:
        """Read the queue feed, whose envelope fields are already columns.

        If ``for_parsing`` is set, repartition it to use all cores.
        """
        feed_df = self._typed("crm_messages", FEED_SCHEMA)
        return repartition_for_parsing(feed_df, "msg_seq") if for_parsing else feed_df

    def landing_batches(self) -> DataFrame:
        """Read the landing zone listing, one row per batch directory."""
        return self._typed("landing_batches", _BATCHES_SCHEMA)

    def landing_files(self) -> DataFrame:
        """Read the landing zone's raw text files, one row per file."""
        return self._typed("landing_files", _FILES_SCHEMA)

    def landing(self) -> ArchiveLanding:
        """Return the archived landing zone as an ingestion source."""
        return ArchiveLanding(self.landing_batches(), self.landing_files())

    def _typed(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._pattern(table))

    def _pattern(self, table: str) -> str:
        return escape_glob(self._folder.path(table + _SUFFIX))
