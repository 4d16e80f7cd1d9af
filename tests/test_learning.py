"""Tests validating the models against brute-force results and held-out data."""

from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col

from mastwatch.learning import escalation, forecast, profiles, risk
from mastwatch.plans import learning
from mastwatch.sources import files
from mastwatch.sources.tables import ALARMS
from tests.support import (
    make_alarm,
    assert_matches_sql_definition,
    assert_rows_equal,
    run_reference_sql,
    make_dataframe,
    to_tuples,
)

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "odd", "empty"])


def compute_expected_escalation_probabilities(alarms_df):
    """Compute escalation probabilities by fixed-point iteration on each station's Markov chain."""
    rows = sorted(
        to_tuples(
            alarms_df.select(
                "station_id", "event_time", "seq", "datapoint_id", "alarm_id"
            )
        )
    )
    for station, station_rows in groupby(rows, lambda row: row[0]):
        transitions = defaultdict(list)
        for (_, event_time, _, sensor, code), next_row in pairwise(
            [*station_rows, None]
        ):
            if code != 303:
                is_quiet = next_row is None or next_row[1] - event_time > timedelta(
                    hours=1
                )
                transitions[sensor].append(
                    "quiet"
                    if is_quiet
                    else "failed" if next_row[4] == 303 else next_row[3]
                )
        transition_matrix = np.array(
            [
                [
                    next_states.count(state) / len(next_states)
                    for state in ["failed", *transitions]
                ]
                for next_states in transitions.values()
            ]
        )
        probabilities = np.zeros(len(transitions))
        for _ in range(5000 if transitions else 0):
            probabilities = (
                transition_matrix[:, 0] + transition_matrix[:, 1:] @ probabilities
            )
        for index, (sensor, next_states) in enumerate(transitions.items()):
            yield station, sensor, len(next_states), float(
                transition_matrix[index, 0]
            ), float(probabilities[index])


@parametrize_datasets
def test_escalation_probabilities_match_fixed_point_iteration(data_sets, data):
    session, data_dir = data_sets[data]
    active_df = ALARMS.read(session, data_dir).where(
        "is_active AND event_time IS NOT NULL"
    )
    assert_rows_equal(
        learning.alarm_escalation_chance(session, data_dir),
        compute_expected_escalation_probabilities(active_df),
    )


def test_escalation_counts_gap_of_exactly_one_hour_as_transition(spark):
    rows = [
        make_alarm(1, 0, sensor=1),
        make_alarm(2, 60, sensor=2),
        make_alarm(3, 60, code=303),
    ]
    rows += [make_alarm(4, 70, sensor=2), make_alarm(5, 131, code=303)]
    probabilities_df = escalation.compute_failure_probabilities(
        make_dataframe(spark, rows, ALARMS.schema)
    )
    assert_rows_equal(
        probabilities_df.drop("station_id"), [(1, 1, 0.0, 0.5), (2, 2, 0.5, 0.5)]
    )


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


@parametrize_datasets
def test_risk_model_calibration_holdout_auc_and_persistence(data_sets, data, tmp_path):
    session, data_dir = data_sets[data]
    scored_df = learning.failure_risk_model(session, data_dir, str(tmp_path))
    assert_matches_sql_definition(scored_df.drop("risk"), "station_hours", data_dir)
    saved_model = LogisticRegressionModel.load(
        files.current_path(session, f"{tmp_path}/risk-model")
    )
    assert_rows_equal(
        risk.score(scored_df.drop("risk"), saved_model), to_tuples(scored_df)
    )

    scored_pdf = scored_df.toArrow().to_pandas()
    train_pdf = scored_pdf[~scored_pdf.is_test]
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert (
        scored_pdf.risk.between(0, 1).all()
        and (scored_pdf.groupby(list(risk.COUNT_COLUMNS)).risk.nunique() == 1).all()
    )
    if data != "empty":
        assert train_pdf.risk.mean() == pytest.approx(
            train_pdf.failed_next.mean(), abs=0.005
        )
    if data == "sample":
        baseline_scores = test_pdf[list(risk.COUNT_COLUMNS)].sum(axis=1)
        assert (
            compute_roc_auc(test_pdf.risk, test_pdf.failed_next)
            >= compute_roc_auc(baseline_scores, test_pdf.failed_next) - 0.03
        )


def test_risk_is_near_zero_without_historical_failures(spark):
    station_hours_df = risk.station_hours(
        make_dataframe(spark, [make_alarm(1, 0)], ALARMS.schema)
    )
    assert (
        risk.score(station_hours_df, risk.train(station_hours_df)).first().risk < 0.01
    )


def compute_within_cluster_sse(shares_pdf, labels):
    return (
        ((shares_pdf - shares_pdf.groupby(labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


@parametrize_datasets
def test_clusters_are_stable_and_beat_largest_share_baseline(data_sets, data, tmp_path):
    session, data_dir = data_sets[data]
    clustered_df = learning.station_profile_clusters(session, data_dir, str(tmp_path))
    assert_matches_sql_definition(clustered_df.drop("cluster"), "alarm_mix", data_dir)
    stations_pdf = clustered_df.toArrow().to_pandas()
    assert (
        files.read_table(session, f"{tmp_path}/cluster-centres").count()
        == stations_pdf.cluster.nunique()
    )
    if data == "empty":
        return
    shares_pdf = stations_pdf[list(profiles.SHARE_COLUMNS)]
    centroids_pdf = shares_pdf.groupby(stations_pdf.cluster).mean()
    distances = ((shares_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2).sum(
        axis=2
    )
    assert set(stations_pdf.cluster) == set(range(5))
    assert (
        centroids_pdf.index[distances.argmin(axis=1)] == stations_pdf.cluster
    ).mean() >= 0.99
    assert (
        compute_within_cluster_sse(shares_pdf, stations_pdf.cluster)
        <= compute_within_cluster_sse(shares_pdf, shares_pdf.idxmax(axis=1)) + 1e-12
    )
    repartitioned_df = clustered_df.drop("cluster").repartition(3)
    assert_rows_equal(
        repartitioned_df.withColumn(
            "cluster", profiles.nearest(profiles.fit_centroids(repartitioned_df))
        ),
        to_tuples(clustered_df),
    )


def test_centroid_count_is_capped_at_distinct_station_profiles(spark):
    rows = [
        make_alarm(0, 0, station, sensor)
        for station in (1, 2)
        for sensor in (121, 121, 141)
    ] + [make_alarm(0, 0, 3)]
    assert (
        len(
            profiles.fit_centroids(
                profiles.alarm_mix(make_dataframe(spark, rows, ALARMS.schema))
            )
        )
        == 2
    )


@parametrize_datasets
def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(data_sets, data):
    session, data_dir = data_sets[data]
    forecast_df = learning.alarm_volume_forecast(session, data_dir)
    volumes = sorted(to_tuples(run_reference_sql("hourly_volume", data_dir)))
    assert_rows_equal(
        forecast_df.drop("forecast"),
        [row for row in volumes if row[1] >= learning.HOLDOUT_START],
    )
    history_df = ALARMS.read(session, data_dir).where(
        col("event_time") < learning.HOLDOUT_START
    )
    assert_rows_equal(
        forecast.forecast_week(history_df, learning.HOLDOUT_START).drop("actual"),
        to_tuples(forecast_df.drop("actual")),
    )

    predicted = np.array([row[3] for row in sorted(to_tuples(forecast_df))]).reshape(
        3, 168
    )
    counts = np.array([row[2] for row in volumes]).reshape(3, 4, 168)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if data == "sample":
        assert ((predicted - counts[:, 3]) ** 2).sum() <= 0.8 * (
            (counts[:, 2] - counts[:, 3]) ** 2
        ).sum()
