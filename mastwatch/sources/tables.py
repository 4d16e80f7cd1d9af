"""The platform's six tables, read from a data folder with fixed schemas in batch or streaming mode."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mastwatch.model import ALARM_FIELDS
from mastwatch.sources.feeds import FileSource

KEY_SCHEMA = "datapoint_id int, station_id bigint, alarm_id int"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
RESULT_SCHEMA = f"kind string, {WINDOW_SCHEMA}, {KEY_SCHEMA}, alarm_count bigint"
ALARM_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in ALARM_FIELDS)


@dataclass(frozen=True)
class Table:
    """A table stored as a Parquet file or folder named ``<name>.parquet``."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def feed(self, spark: SparkSession, data_dir: str) -> FileSource:
        return FileSource(spark, f"{data_dir}/{self.name}.parquet", self.schema)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream, with all existing rows in the first micro-batch. Jobs should prefer ``feed``."""
        return self.feed(spark, data_dir).stream()


ALARMS = Table(
    "alarm_records",
    f"seq bigint, exchange string, {ALARM_SCHEMA}, received_at timestamp",
)
ALARM_MESSAGES = Table(
    "alarm_messages",
    "seq bigint, message_id bigint, channel string, received_at timestamp, body string",
)
ALARM_FILES = Table(
    "alarm_files",
    "file_id bigint, file_name string, modified_at timestamp, content string",
)
BINDINGS = Table(
    "channel_bindings", "exchange string, channel string, routing_key string"
)
STORED_RESULTS = Table(
    "stored_results", f"seq bigint, {RESULT_SCHEMA}, stored_at timestamp"
)
RESULT_MESSAGES = Table(
    "result_messages", "seq bigint, received_at timestamp, body string"
)

TABLES = (
    ALARMS,
    ALARM_MESSAGES,
    ALARM_FILES,
    BINDINGS,
    STORED_RESULTS,
    RESULT_MESSAGES,
)
