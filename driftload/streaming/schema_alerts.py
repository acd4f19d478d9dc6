"""Schema drift alerts for entities and columns that are not yet in the warehouse."""

from pyspark.sql import DataFrame

from driftload.operators.drift import detect_schema_additions
from driftload.sources.tables import Tables
from driftload.streaming.feed_job import FeedJob
from driftload.streaming.increments import IncrementTable

_ALERT_KEYS = ["entity", "alert", "column_name"]


class SchemaAlerts(FeedJob):
    """Emits each 'new_table' and 'new_column' alert once, in the first micro-batch to detect it."""

    def __init__(self, stored_tables: Tables, path: str):
        super().__init__(stored_tables.spark, path)
        self.stored = stored_tables
        schema = "entity string, alert string, column_name string, example_seq bigint"
        self.alerts = IncrementTable(self.spark, f"{path}/alerts", schema)

    def apply(self, batch_df: DataFrame, increment_id: str) -> None:
        new_alerts_df = detect_schema_additions(batch_df, self.stored).join(
            self.alerts.read(), _ALERT_KEYS, "left_anti"
        )
        self.alerts.append(new_alerts_df, increment_id)

    def read(self) -> DataFrame:
        return self.alerts.read()
