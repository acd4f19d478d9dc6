"""Avro tables loaded in place, in the layout that Hive and other readers expect.

::

    schema/<table>/<table>.avsc    the schema, referenced by the table's ``avro.schema.url``
    <table>/*.avro                 the data files

A schema is evolved by replacing its file. Avro fills new fields with defaults when reading old data.
"""

import hashlib
import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.frames import map_in_parallel, union_all
from driftload.names import STAMP_COLUMNS, shorten_name
from driftload.sources.folder import Folder, escape_glob
from driftload.sources.schema_files import SchemaFiles
from driftload.sources.table_schema import COLUMN_PROPERTY, TableSchema
from driftload.sources.tables import read_strings
from driftload.sources.target import LoadTarget

# Spark bundles this data source, but only the spark-avro package registers its short name.
_AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


class AvroWarehouse(LoadTarget):
    """New or existing Avro tables under ``root``. Existing data files are never modified."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stamp_columns: Sequence[str] = STAMP_COLUMNS,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.stamp_columns = tuple(stamp_columns)
        self._schemas = SchemaFiles(self.folder)

    def names(self) -> list[str]:
        return self._schemas.tables()

    def schema(self, table: str) -> TableSchema | None:
        schema = self._schemas.schema(table)
        return schema and schema.stamped_with(self.stamp_columns)

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        if columns is None:
            columns = self.existing_schema(table).columns
        return self._read(table, columns, "*")

    def publish(self, table: str, schema: TableSchema) -> None:
        """Append new fields to the schema, sanitizing invalid names. Old fields are unchanged."""
        current_schema = self.schema(table)
        schema.require_extends(current_schema, table)
        avro_schema = json.loads(self._schemas.text(table) or TableSchema(()).to_avro())
        new_fields = json.loads(schema.to_avro())["fields"][
            len(avro_schema["fields"]) :
        ]
        if new_fields:
            avro_schema["fields"] += map(_sanitize_field_name, new_fields)
            self._schemas.write(table, json.dumps(avro_schema, indent=2))

    def has_part(self, table: str, part: str) -> bool:
        return self.folder.exists(_commit_marker_path(table, part))

    def read_parts(
        self, tables: Iterable[str], parts: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        def read_with_table_name(table: str) -> DataFrame:
            df = self._read(table, columns, f"{{{','.join(parts)}}}.*")
            return df.select(F.lit(table).alias("table_name"), "*")

        empty_df = read_strings(self.spark, [], ["table_name", *columns])
        return union_all(
            [empty_df, *map_in_parallel(self.spark, read_with_table_name, tables)]
        )

    def _write_part(self, table: str, df: DataFrame, part: str) -> None:
        """Stage the files, then move them into the table. A restart can resume the move."""
        marker_path = _commit_marker_path(table, part)
        table_dir = shorten_name(table)
        schema_json = self._schemas.text(table)
        if not self.folder.exists(marker_path):
            field_names = (field["name"] for field in json.loads(schema_json)["fields"])
            with self.folder.drafting(marker_path) as temp_path:
                df.toDF(*field_names).write.save(
                    temp_path, _AVRO_FORMAT, avroSchema=schema_json
                )
        self.folder.make(table_dir)
        for file in self.folder.names(marker_path):
            self.folder.rename(f"{marker_path}/{file}", f"{table_dir}/{part}.{file}")

    def _read(self, table: str, columns: Sequence[str], pattern: str) -> DataFrame:
        """Read with the published schema, pruned to ``columns`` so that Avro skips other fields."""
        schema_json = self._schemas.text(table)
        table_dir = shorten_name(table)
        if schema_json is None or not self.folder.exists(table_dir):
            return read_strings(self.spark, [], columns)
        avro_schema = json.loads(schema_json)
        field_map = dict(
            zip(TableSchema.from_avro(schema_json).columns, avro_schema["fields"])
        )
        default_fields = map(
            _sanitize_field_name,
            json.loads(TableSchema(tuple(columns)).to_avro())["fields"],
        )
        avro_schema["fields"] = list(map(field_map.get, columns, default_fields))
        path = escape_glob(self.folder.path(table_dir))
        reader = self.spark.read.options(
            avroSchema=json.dumps(avro_schema), pathGlobFilter=pattern
        )
        df = reader.load(path, _AVRO_FORMAT)
        return df.toDF(*columns)


def _commit_marker_path(table: str, part: str) -> str:
    return f"_parts/{shorten_name(table)}/{part}"


def _sanitize_field_name(field: dict) -> dict:
    column = field["name"]
    if re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", column):
        return field
    sanitized = re.sub("[^A-Za-z0-9]+", "_", column)
    name = f"c_{sanitized}_{hashlib.sha256(column.encode()).hexdigest()[:12]}"
    return field | {"name": name, COLUMN_PROPERTY: column}
