"""Tests for alarm routing and the handling of missing event times."""

import pytest
from pyspark.errors import SparkRuntimeException

from mastwatch.operators.event_time import assign_event_time, get_unassigned_alarms
from mastwatch.operators.routing import route_alarms, build_standard_bindings
from mastwatch.plans.counting import tenant_routing
from mastwatch.plans.routing import routing_plan
from mastwatch.sources import files
from mastwatch.sources.tables import ALARMS
from tests.support import (
    make_alarm,
    assert_rows_equal,
    at,
    make_dataframe,
    write_tables,
)


def test_routes_failures_by_alarm_id_and_other_alarms_by_sensor(spark):
    expected_channels = {
        (114, 303): "equipment.failed.queue",
        (121, 303): "equipment.failed.queue",
        (303, 901): "equipment.failed.queue",
        (121, 901): "power.grid.voltage.queue",
        (141, 903): "total.battery.voltage.queue",
        (115, 904): None,
    }
    alarms_df = make_dataframe(
        spark,
        [
            make_alarm(0, 0, sensor=sensor, code=code)
            for sensor, code in expected_channels
        ],
        ALARMS.schema,
    )
    routed_df = route_alarms(
        alarms_df, build_standard_bindings(spark, "alarms")
    ).select("datapoint_id", "alarm_id", "channel")
    assert_rows_equal(
        routed_df, [(*key, channel) for key, channel in expected_channels.items()]
    )


def test_planned_bindings_route_every_alarm_exactly_once(spark, odd_dir, tmp_path):
    routing_plan(spark, odd_dir, str(tmp_path))
    alarms_df = ALARMS.read(spark, odd_dir).filter("exchange = 'alarms'")
    routed_df = route_alarms(
        alarms_df, files.read_table(spark, f"{tmp_path}/planned-bindings")
    )
    assert (
        routed_df.count()
        == routed_df.filter("channel IS NOT NULL").count()
        == alarms_df.count()
    )


def test_tenants_have_isolated_watermarks_and_output_partitions(spark, tmp_path):
    newer_alarms = [make_alarm(seq, 1000 + seq, exchange="a") for seq in range(6)]
    other_alarms = [make_alarm(10, 0, exchange="a"), make_alarm(11, 0, exchange="b")]
    other_alarms += [
        make_alarm(12, None, exchange="b"),
        make_alarm(13, 0, exchange="c"),
    ]
    data_dir = write_tables(
        tmp_path,
        alarm_records=newer_alarms + other_alarms,
        channel_bindings=[("a", "q", "121"), ("b", "q", "121")],
    )
    counts_df = tenant_routing(spark, data_dir, f"{tmp_path}/out").filter(
        f"window_start = '{at(0)}'"
    )
    assert_rows_equal(
        counts_df.select("exchange", "alarm_count", "too_late_count"),
        [("a", 0, 1), ("b", 1, 0)],
    )

    def read_output(subdir, schema="seq bigint"):
        return spark.read.schema(schema).parquet(f"{tmp_path}/out/{subdir}")

    assert_rows_equal(
        read_output("tenant-results/*/for_exchange=b/for_channel=q"), [(11,)]
    )
    assert_rows_equal(read_output("tenant-late/*/for_exchange=a"), [(10,)])
    assert_rows_equal(
        read_output("tenant-quarantine/*/for_exchange=b", "seq bigint, reason string"),
        [(12, "missing_time")],
    )
    assert_rows_equal(
        read_output("tenant-quarantine/*/for_exchange=c", "seq bigint, reason string"),
        [(13, "unrouted")],
    )


def test_missing_event_time_policies(spark):
    alarms_df = make_dataframe(
        spark,
        [make_alarm(1, None), make_alarm(2, 9), make_alarm(3, 4), make_alarm(4, None)],
        ALARMS.schema,
    )

    def apply_policy(policy):
        missing_time_df = assign_event_time(alarms_df, policy).filter(
            "event_time IS NULL"
        )
        return missing_time_df.select("seq", "assigned_time", "time_source")

    assert_rows_equal(
        apply_policy("previous"), [(1, None, "none"), (4, at(4), "previous")]
    )
    assert_rows_equal(
        get_unassigned_alarms(alarms_df, "previous").select("seq"), [(1,)]
    )
    assert_rows_equal(
        apply_policy("quarantine"), [(1, None, "none"), (4, None, "none")]
    )
    assert_rows_equal(
        get_unassigned_alarms(alarms_df, "quarantine").select("seq"), [(1,), (4,)]
    )
    with pytest.raises(SparkRuntimeException, match="Alarm [14] has no event time"):
        apply_policy("fail").collect()
