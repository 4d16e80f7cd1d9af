"""Predict the risk of a station's equipment failing in the next hour from the current hour's alarms."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, lit, log1p

from mastwatch.functions.alarms import grid_breach_side, is_failure
from mastwatch.functions.times import HOUR, floor_time, shift_time
from mastwatch.model import BATTERY_SENSOR

COUNT_COLUMNS = ("low_count", "high_count", "battery_count", "failures")


def station_hours(alarms: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and a next-hour failure label for each station and hour with an alarm."""
    hour = floor_time("event_time", HOUR)
    counts = (
        alarms.filter("event_time IS NOT NULL")
        .groupBy("station_id", hour.alias("hour_start"))
        .agg(
            count_if(grid_breach_side() == "low").alias("low_count"),
            count_if(grid_breach_side() == "high").alias("high_count"),
            count_if((col("datapoint_id") == BATTERY_SENSOR) & ~is_failure()).alias(
                "battery_count"
            ),
            count_if(is_failure()).alias("failures"),
        )
    )
    pre_failure_hours = (
        alarms.filter(is_failure())
        .select("station_id", shift_time(hour, -HOUR).alias("hour_start"))
        .distinct()
    )
    labels = pre_failure_hours.withColumn("failed_next", lit(True))
    return counts.join(labels, ["station_id", "hour_start"], "left").fillna(
        False, "failed_next"
    )


def _build_features() -> Column:
    """Build a vector of the counts and their total, log-scaled because very high counts add little signal."""
    return array_to_vector(
        array(
            *(
                log1p(expr(count_expr))
                for count_expr in (*COUNT_COLUMNS, " + ".join(COUNT_COLUMNS))
            )
        )
    )


def train(station_hours: DataFrame, max_iter: int = 1000) -> LogisticRegressionModel:
    """Fit a logistic regression, aggregating rows with identical counts and label into one weighted example."""
    examples = station_hours.groupBy(
        *COUNT_COLUMNS, expr("double(failed_next) AS label")
    ).agg(count("*").alias("weight"))
    # A low-weight example of each class keeps the fit defined when the training data has one class or is empty.
    pseudo_examples = station_hours.sparkSession.range(
        0, 2, numPartitions=1
    ).selectExpr(*("0L" for _ in COUNT_COLUMNS), "double(id)", "1e-3")
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=max_iter, tol=1e-5
    )
    model = estimator.fit(
        examples.union(pseudo_examples).withColumn("features", _build_features())
    )
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"The risk model has not converged after {max_iter} passes")
    return model


def score(station_hours: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``risk``, the predicted probability of a failure in the next hour."""
    predictions = model.transform(
        station_hours.withColumn("features", _build_features())
    )
    return predictions.select(
        *station_hours.columns, vector_to_array(col("probability"))[1].alias("risk")
    )
