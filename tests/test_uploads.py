"""Tests for CSV upload ingestion. The malformed cells are synthetic test data."""

import time
from datetime import timedelta

from mastwatch.jobs.ingest import count_uploads, publish_uploads
from mastwatch.model import ALARM_COLUMNS
from mastwatch.operators.routing import build_standard_bindings
from mastwatch.plans.ingest import csv_error_report
from mastwatch.sources import files, uploads
from mastwatch.sources.tables import ALARM_FILES
from tests.odd_data import generate_edge_case_rows
from tests.support import assert_rows_equal, at, make_dataframe, to_tuples, write_tables

EXPORT_CSV = """datapoint_id,alarm_id,event_time,value
121,303,2024-02-05 10:01:00 UTC,1
121,901,2024-02-05 10:02:00 UTC,x
115,904,2024-02-05 10:03:00 UTC,3
141,903,soon,4
"""


def parse_uploaded_records(spark, *contents):
    rows = [
        (file_id, "a.csv", at(-file_id), content)
        for file_id, content in enumerate(contents)
    ]
    return uploads.extract_table_records(
        make_dataframe(spark, rows, ALARM_FILES.schema)
    )


def test_cells_are_trimmed_and_unquoted(spark):
    cases = {
        "a b,c": ("a b", "c"),
        " a\t, b ": ("a", "b"),
        "a ,b": ("a", "b"),
        "a, b": ("a", "b"),
        '" a, b " ,c': (" a, b ", "c"),
        '"say ""hi"", then",""': ('say "hi", then', None),
        '"12"V",x"y': ('12"V', 'x"y'),
        '"never closed,b': ('"never closed', "b"),
        '",': ('"', None),
        "short": ("short", None),
        ",,surplus": (None, None),
        '"' + 'long ""' * 50_000 + '",b': ('long "' * 50_000, "b"),
    }
    cells_df = uploads.extract_raw_cells(
        parse_uploaded_records(
            spark, *(f"\r\nvalue,isActive\r\n{line}\r\n" for line in cases)
        )
    )
    expected = [(file_id, *pair, None) for file_id, pair in enumerate(cases.values())]
    assert_rows_equal(
        cells_df.select("file_id", "value", "is_active", "station_id"), expected
    )


def test_invalid_cell_falls_back_to_default_without_affecting_other_columns(spark):
    content = 'station_id,alarm_id,value,valueThreshold,isActive,event_time\n12.5,+7,"1,5",2e1,yes,2024-02-05 10:00:00'
    cells_df = uploads.extract_raw_cells(parse_uploaded_records(spark, content))
    assert_rows_equal(
        uploads.cast_records(cells_df).select(*ALARM_COLUMNS),
        [(0, 0, 7, None, 0.0, 20.0, False)],
    )
    expected_errors = [
        ("station_id", "12.5"),
        ("value", "1,5"),
        ("isActive", "yes"),
        ("event_time", "2024-02-05 10:00:00"),
    ]
    assert_rows_equal(
        uploads.bad_cells(cells_df), [(0, *error) for error in expected_errors]
    )


def test_directory_source_matches_table_source_when_files_are_split_across_tasks(
    spark, odd_dir, tmp_path
):
    for file_id, _, _, content in generate_edge_case_rows()["alarm_files"]:
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = uploads.read_folder_lines(session, str(tmp_path))
    assert lines_df.filter("split_start > 0").count() > 100
    table_cells_df = uploads.extract_raw_cells(
        uploads.extract_table_records(ALARM_FILES.read(spark, odd_dir))
    )
    file_cells_df = uploads.extract_raw_cells(uploads.extract_line_records(lines_df))
    assert_rows_equal(
        file_cells_df.select(*ALARM_COLUMNS),
        to_tuples(table_cells_df.select(*ALARM_COLUMNS)),
    )


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    content = 'station_id,note,value\r\n7,"a\rb",1.5\r\n8,,2\r\r\n'
    (tmp_path / "a.csv").write_bytes(content.encode())
    for records_df in (
        parse_uploaded_records(spark, content),
        uploads.extract_line_records(uploads.read_folder_lines(spark, str(tmp_path))),
    ):
        assert_rows_equal(
            uploads.extract_raw_cells(records_df).select("position", "value"),
            [(1, "1.5"), (2, "2\r")],
        )


def test_hidden_uploads_are_skipped_and_logged(spark, tmp_path, caplog):
    (tmp_path / "more").mkdir()
    for name in ("a.csv", "_b.csv", "more/.c.csv", "_SUCCESS"):
        (tmp_path / name).write_text(EXPORT_CSV)
    assert (
        uploads.extract_line_records(
            uploads.read_folder_lines(spark, str(tmp_path))
        ).count()
        == 4
    )
    assert (
        "_b.csv" in caplog.text
        and "more/.c.csv" in caplog.text
        and "_SUCCESS" not in caplog.text
    )


def test_hidden_uploads_arriving_mid_run_are_logged_once(spark, tmp_path, caplog):
    with uploads.watching_skipped(
        spark, str(tmp_path), every=timedelta(milliseconds=20)
    ):
        (tmp_path / "_while_idle.csv").write_text(EXPORT_CSV)
        deadline = time.monotonic() + 30
        while "_while_idle.csv" not in caplog.text:
            assert time.monotonic() < deadline
            time.sleep(0.02)
        (tmp_path / "_at_the_end.csv").write_text(EXPORT_CSV)
    assert (
        caplog.text.count("_while_idle.csv")
        == caplog.text.count("_at_the_end.csv")
        == 1
    )


def test_error_log_includes_invalid_cells_and_excludes_empty_cells(spark, tmp_path):
    report_df = csv_error_report(
        spark,
        write_tables(tmp_path, alarm_files=[(1, "a", at(0), EXPORT_CSV)]),
        str(tmp_path),
    )
    assert_rows_equal(report_df.groupBy().sum("empty_cells", "bad_cells"), [(12, 2)])
    assert_rows_equal(
        files.read_table(spark, f"{tmp_path}/error-log").select("text"),
        [("x",), ("soon",)],
    )


def test_records_are_published_in_arrival_order_and_once_per_delivery(spark, tmp_path):
    def publish(delivery_id, *contents):
        bindings_df = build_standard_bindings(spark, "alarms")
        return publish_uploads(
            parse_uploaded_records(spark, *contents),
            bindings_df,
            str(tmp_path),
            delivery=delivery_id,
        )

    publish("monday", "datapoint_id\n1", EXPORT_CSV)
    publish("monday", "datapoint_id\n1", EXPORT_CSV)
    published_rows = publish("tuesday", "datapoint_id\n2").orderBy("seq").collect()
    assert [row.routing_key for row in published_rows] == [
        "303",
        "121",
        "115",
        "141",
        "1",
        "2",
    ]
    assert [row.routing_key for row in published_rows if row.channel == "unrouted"] == [
        "115",
        "1",
        "2",
    ]
    assert_rows_equal(
        files.read_appended(spark, f"{tmp_path}/bad-cells", "text string"),
        [("x",), ("soon",)],
    )


def test_count_uploads_quarantines_missing_time_and_unrouted_records(spark, tmp_path):
    counts_df = count_uploads(
        parse_uploaded_records(spark, EXPORT_CSV),
        build_standard_bindings(spark, "alarms"),
        str(tmp_path),
    )
    expected = [("equipment.failed.queue", 1), ("power.grid.voltage.queue", 1)]
    assert_rows_equal(counts_df.select("channel", "alarm_count"), expected)
    assert_rows_equal(
        files.read_table(spark, f"{tmp_path}/untimed").select("value", "reason"),
        [(4.0, "missing_time")],
    )
    assert_rows_equal(
        files.read_table(spark, f"{tmp_path}/unrouted").select("value"), [(3.0,)]
    )
    output_rows = files.read_appended(
        spark, f"{tmp_path}/channels/channel=my.output", "body string"
    ).collect()
    count_fields = [
        '"nrOfTimesEquipmentFailed":1}',
        '"numberOfPowerGridVoltageOutrage":1}',
    ]
    assert sorted(row.body.split(",")[-1] for row in output_rows) == count_fields
