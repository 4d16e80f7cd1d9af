"""Skewed keys are distributed across tasks, and plans avoid unnecessary reads and shuffles."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from mastwatch.operators.aggregates import Aggregate
from mastwatch.operators.ordered import split_into_ordered_blocks
from mastwatch.plans.catalog import PLANS
from mastwatch.reports.estimates import find_heavy_hitters
from mastwatch.session import materialize
from mastwatch.sources import uploads
from mastwatch.sources.messages import filter_accepted, decode_alarms
from mastwatch.sources.tables import ALARM_FILES, ALARM_MESSAGES
from tests.support import (
    make_alarm,
    assert_matches_sql_definition,
    make_message,
    write_tables,
)

ROW_COUNT = 300_000


def get_physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_operators(df, name: str) -> int:
    return get_physical_plan(df).split("\n\n")[0].count(name)


@pytest.mark.parametrize(
    "time", ["id * id", "5"], ids=["uneven times", "one repeated time"]
)
def test_skewed_key_is_split_into_small_blocks(spark, time):
    df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", f"{time} AS time", "id AS seq"
    )
    blocks = split_into_ordered_blocks(df, ["key"], ["time", "seq"])
    block_sizes_df = blocks.rows.groupBy("key", "block").count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 20
    assert block_sizes_df.filter("key <> -1").count() == 1000
    hot_key_df = blocks.running([Aggregate("place")]).filter("key = -1")
    assert hot_key_df.filter("place = seq div 3 + 1").count() == ROW_COUNT // 3


@pytest.mark.parametrize(
    "name, folder", [("routed_sink", "routed"), ("message_archive", "archive")]
)
def test_large_write_to_one_destination_is_split_across_tasks(
    spark, tmp_path, name, folder
):
    spark, seqs = spark.newSession(), range(40_000)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    alarms = [make_alarm(seq, 0) for seq in seqs]
    messages = [make_message(seq, 0) for seq in seqs]
    data_dir = write_tables(tmp_path, alarm_records=alarms, alarm_messages=messages)
    assert_matches_sql_definition(
        PLANS[name](spark, data_dir, f"{tmp_path}/out"), name, data_dir
    )
    task_col = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("task")
    task_sizes_df = (
        spark.read.parquet(f"{tmp_path}/out/{folder}")
        .select(task_col)
        .groupBy("task")
        .count()
    )
    assert task_sizes_df.agg(F.max("count")).first()[0] < len(seqs) / 3


def test_small_groups_use_one_shuffle_and_no_join(spark):
    df = spark.range(ROW_COUNT).selectExpr("id % 1000 AS key", "id AS seq")
    numbered_df = split_into_ordered_blocks(df, ["key"], ["seq"]).running(
        [Aggregate("place")]
    )
    assert (
        count_operators(numbered_df, "Exchange"),
        count_operators(numbered_df, "Join"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("json_encode", 0),
        ("window_sum", 1),
        ("window_result", 1),
        ("failure_frequency", 1),
        ("hot_windows", 1),
    ],
)
def test_simple_plans_avoid_python_udfs_sorts_and_extra_shuffles(
    spark, sample_dir, name, shuffles
):
    df = PLANS[name](spark, sample_dir)
    assert (
        count_operators(df, "Exchange"),
        count_operators(df, "Python"),
        count_operators(df, "Sort"),
    ) == (shuffles, 0, 0)


def test_uploads_are_scanned_once_and_not_shuffled(spark, sample_dir):
    ingested_df = PLANS["csv_ingest"](spark, sample_dir)
    assert [
        count_operators(ingested_df, name)
        for name in ("Scan", "Exchange", "Python", "Sort")
    ] == [1, 0, 0, 0]


def test_sequence_numbers_are_assigned_without_sorting(spark, sample_dir):
    numbered_df = uploads.assign_seq(
        uploads.extract_table_records(ALARM_FILES.read(spark, sample_dir)),
        7,
        materialize,
    )
    assert (
        "partitioning" not in get_physical_plan(numbered_df)
        and count_operators(numbered_df, "Sort") == 0
    )
    seqs = [
        row.seq
        for row in numbered_df.orderBy(*uploads.LANDING_ORDER, "position")
        .select("seq")
        .collect()
    ]
    assert seqs == sorted(set(seqs)) and seqs[0] > 7


def test_finds_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    station_expr = f"CASE WHEN id >= {ROW_COUNT - 600} THEN -1 WHEN id % 1001 = 0 THEN -2 ELSE id END AS station_id"
    [heavy_hitter] = find_heavy_hitters(
        spark.range(ROW_COUNT).selectExpr(
            "1 AS datapoint_id", station_expr, "-3 AS alarm_id"
        )
    ).collect()
    assert heavy_hitter == (1, -1, -3, pytest.approx(600, abs=0.00035 * ROW_COUNT))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(PLANS["daily_repeat_failures"](spark, sample_dir))
    assert "EqualTo(alarm_id,303)" in plan
    assert (
        "ReadSchema: struct<station_id:bigint,datapoint_id:int,alarm_id:int,event_time:timestamp>"
        in plan
    )


def test_filter_on_decoded_values_does_not_reparse_json(spark, sample_dir):
    plan = get_physical_plan(
        filter_accepted(decode_alarms(ALARM_MESSAGES.read(spark, sample_dir))).filter(
            "value > 1"
        )
    )
    assert plan.count("from_json(") == 1


def test_bindings_are_broadcast_only_below_size_threshold(spark, sample_dir):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert (
        count_operators(PLANS["route_dispatch"](spark, sample_dir), "BroadcastHashJoin")
        == 1
    )
    assert (
        count_operators(
            PLANS["route_dispatch"](low_threshold_session, sample_dir),
            "BroadcastHashJoin",
        )
        == 0
    )
    assert_matches_sql_definition(
        PLANS["tenant_routing"](low_threshold_session, sample_dir),
        "tenant_routing",
        sample_dir,
    )
