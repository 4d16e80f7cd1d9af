"""Plans for loading, validating and converting CSV uploads and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs.ingest import count_uploads, decode_log, publish_uploads
from mastwatch.model import ALARM_COLUMNS
from mastwatch.operators.event_time import assign_event_time, get_unassigned_alarms
from mastwatch.operators.versions import deduplicate_messages
from mastwatch.reports.messages import poison_report
from mastwatch.session import materialize, work_folder
from mastwatch.sources import messages, uploads
from mastwatch.sources.files import save_table
from mastwatch.sources.tables import (
    ALARM_FILES,
    ALARM_MESSAGES,
    ALARMS,
    BINDINGS,
    STORED_RESULTS,
)
from mastwatch.streaming.loading import ArchiveJob, UploadLoaderJob


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.extract_table_records(ALARM_FILES.read(spark, data_dir))


def _cells(records: DataFrame) -> DataFrame:
    return uploads.extract_raw_cells(records).select("file_id", *ALARM_COLUMNS)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of every CSV record, mapped to columns by its file's header."""
    return _cells(_read_csv_records(spark, data_dir))


def lenient_typing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every CSV record into a typed alarm table, replacing empty and invalid cells with defaults."""
    alarms_df = uploads.cast_records(_cells(_read_csv_records(spark, data_dir)))
    return save_table(alarms_df, f"{output or work_folder(spark)}/typed-alarms")


def csv_error_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count empty and invalid cells per file and column, and write invalid cells with their text to an error log."""
    defaulted_df = materialize(
        uploads.find_defaulted_cells(_cells(_read_csv_records(spark, data_dir)))
    )
    save_table(
        defaulted_df.filter("text IS NOT NULL"),
        f"{output or work_folder(spark)}/error-log",
    )
    return uploads.error_counts(_read_csv_records(spark, data_dir), defaulted_df)


def csv_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route and publish every CSV record as JSON, and return the messages on all channels."""
    published_df = publish_uploads(
        _read_csv_records(spark, data_dir),
        BINDINGS.read(spark, data_dir),
        output or work_folder(spark),
    )
    return published_df.selectExpr(
        "file_id", "routing_key", "channel", "body AS message"
    )


def csv_to_alarm_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the three counting jobs' complete window counts from historical CSV uploads."""
    return count_uploads(
        _read_csv_records(spark, data_dir),
        BINDINGS.read(spark, data_dir),
        output or work_folder(spark),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each landed file once, tagged with its landing time, and count records per file and day."""
    return UploadLoaderJob(spark, output).run_on(data_dir)


def json_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each message's status and values, writing valid alarms to a typed table and quarantining the rest."""
    decoded_df = decode_log(
        ALARM_MESSAGES.read(spark, data_dir), output or work_folder(spark)
    )
    return decoded_df.select("seq", "status", *ALARM_COLUMNS)


def poison_message_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first message on each channel that would fail a job in strict mode."""
    return poison_report(ALARM_MESSAGES.read(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each typed alarm to the JSON message format used by the input and late channels."""
    return ALARMS.read(spark, data_dir).select(
        "seq", messages.alarm_message().alias("message")
    )


def result_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored count to the result message format for its alarm kind."""
    return STORED_RESULTS.read(spark, data_dir).select(
        "seq", messages.result_message().alias("message")
    )


def event_time_assign(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    on_missing: str = "previous",
) -> DataFrame:
    """Assign event times, forward-filling in arrival order by default, and quarantine alarms left without one."""
    alarms_df = ALARMS.read(spark, data_dir)
    assigned_df = assign_event_time(alarms_df, on_missing)
    save_table(
        get_unassigned_alarms(alarms_df, on_missing),
        f"{output or work_folder(spark)}/untimed",
    )
    return assigned_df.select("seq", "assigned_time", "time_source")


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message log and include each message's delivery count."""
    deduplicated_df = deduplicate_messages(ALARM_MESSAGES.read(spark, data_dir))
    return deduplicated_df.select(
        "seq", "channel", "message_id", "body", "deliveries", "last_received_at"
    )


def message_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream every raw message into the archive and return its contents."""
    return ArchiveJob(spark, output).run_on(data_dir)
