"""Estimate the probability that an alarm escalates to a failure, using an absorbing Markov chain per station."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, when

from mastwatch.functions.times import HOUR, shift_time
from mastwatch.model import EQUIPMENT_FAILED
from mastwatch.operators.ordered import split_into_ordered_blocks

_COUNTS = ("steps", "failed", "moves")
_FAILURE_PROBABILITY_SCHEMA = "station_id bigint, datapoint_id int, step_count bigint, direct_share double, failure_chance double"


def count_transitions(alarms: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Count state transitions between consecutive active alarms, per station and source ``sensor``.

    ``moves`` counts transitions to the ``target`` sensor. The self-transition row also holds the
    sensor's total transitions (``steps``) and its transitions to failure (``failed``). The remaining
    transitions go to the idle state: no further alarm within ``max_gap``.
    """
    event_expr = f"struct(event_time AS time, if(alarm_id = {EQUIPMENT_FAILED}, NULL, datapoint_id) AS sensor) AS this"
    active_alarms = alarms.where("is_active AND event_time IS NOT NULL").selectExpr(
        "station_id", "event_time", "seq", event_expr
    )
    # Each alarm starts a transition and completes the previous alarm's transition. Failures have a null sensor.
    transitions = expr("""stack(2,
        this.sensor, this.sensor, 1, 0, 0,
        source, coalesce(this.sensor, source), 0, int(this.sensor IS NULL), int(this.sensor IS NOT NULL)
    ) AS (sensor, target, steps, failed, moves)""")
    return (
        split_into_ordered_blocks(active_alarms, ["station_id"], ["event_time", "seq"])
        .last_before("this", "last")
        .withColumn(
            "source",
            when(
                col("event_time") <= shift_time("last.time", max_gap),
                col("last.sensor"),
            ),
        )
        .select("station_id", transitions)
        .where("sensor IS NOT NULL")
        .groupBy("station_id", "sensor", "target")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )


def compute_failure_probabilities(
    alarms: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return the transition count, direct failure rate and eventual failure probability per station and sensor.

    Spark aggregates each station to one count per sensor pair, then each task solves a small
    linear system per station. The systems are never singular: a station's last transition enters an
    absorbing state (idle or failure), so an absorbing state is reachable from every sensor.
    """

    def solve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for station_id, sources, targets, steps, failed, moves in batch.itertuples(
                index=False
            ):
                sensors, source_idx = np.unique(sources, return_inverse=True)
                totals = np.bincount(source_idx, steps)
                failures = np.bincount(source_idx, failed)
                coefficients = np.diag(totals)
                coefficients[source_idx, np.searchsorted(sensors, targets)] -= moves
                direct_probs = failures / totals
                failure_probs = np.clip(
                    np.linalg.solve(coefficients, failures), direct_probs, 1.0
                )
                rows += zip(
                    [station_id] * len(sensors),
                    sensors,
                    totals.astype("int64"),
                    direct_probs,
                    failure_probs,
                )
            yield pd.DataFrame(rows)

    fields = ("sensor", "target", *_COUNTS)
    return (
        count_transitions(alarms, max_gap)
        .groupBy("station_id")
        .agg(collect_list(struct(*fields)).alias("counts"))
        .select("station_id", *(f"counts.{name}" for name in fields))
        .mapInPandas(solve_partition, _FAILURE_PROBABILITY_SCHEMA)
    )
