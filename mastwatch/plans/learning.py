"""Plans for training and applying models on alarm history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.learning import escalation, forecast, limits, profiles, risk
from mastwatch.session import materialize, work_folder
from mastwatch.sources.files import next_version, save_table
from mastwatch.sources.tables import ALARMS, STORED_RESULTS

# Default train/test cutoff: alarms at or after this timestamp are held out for testing.
HOLDOUT_START = datetime(2024, 2, 26, tzinfo=timezone.utc)


def alarm_escalation_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an alarm escalates through further alarms to a failure, per station and sensor."""
    return escalation.compute_failure_probabilities(ALARMS.read(spark, data_dir))


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train and save a model of next-hour failure risk, then score every station-hour."""
    features_df = materialize(risk.station_hours(ALARMS.read(spark, data_dir)))
    features_df = features_df.withColumn("is_test", col("hour_start") >= holdout)
    model = risk.train(features_df.filter("NOT is_test"))
    model_dir = f"{output or work_folder(spark)}/risk-model"
    model.save(f"{model_dir}/{next_version(spark, model_dir)}")
    return risk.score(features_df, model)


def station_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each station's alarm category shares and cluster, and save the centroids."""
    shares_df = materialize(profiles.alarm_mix(ALARMS.read(spark, data_dir)))
    clustered_df = shares_df.withColumn(
        "cluster", profiles.nearest(profiles.fit_centroids(shares_df))
    )
    save_table(
        profiles.compute_cluster_means(clustered_df),
        f"{output or work_folder(spark)}/cluster-centres",
    )
    return clustered_df


def alarm_volume_forecast(
    spark: SparkSession, data_dir: str, holdout: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the forecast and actual hourly volume of each counting job for the holdout week."""
    return forecast.forecast_week(ALARMS.read(spark, data_dir), holdout)


def learned_alert_limits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn alert limits from stored results, save them as a table and return new windows that exceed them."""
    limits_df = limits.learn_limits(STORED_RESULTS.read(spark, data_dir))
    saved_limits_df = save_table(
        limits_df, f"{output or work_folder(spark)}/alert-limits"
    )
    return limits.find_windows_over_limit(ALARMS.read(spark, data_dir), saved_limits_df)
