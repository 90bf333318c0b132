"""Model queries: train on the reported trips and evaluate on held-out trips."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from spokeflow.models import duration, forecast, unusual_days, usage_clusters
from spokeflow.operators.stations import daily_departures
from spokeflow.paths import write_metadata_file
from spokeflow.plans import inputs
from spokeflow.schemas import STATION_NAMES
from spokeflow.scratch import materialize, create_scratch_folder


def trip_duration_model(
    spark: SparkSession, data_dir: str, start: date = date(2024, 7, 1)
) -> DataFrame:
    """Train and save a model on trips before ``start``, then predict durations for the remaining trips."""
    trips = inputs.load_trips(spark, data_dir).select(
        "departure", *STATION_NAMES, "distance", "duration", "temperature"
    )
    is_train = to_date("departure") < start
    model_dir = create_scratch_folder(spark, "duration-model")
    duration.DurationModel.train(trips.filter(is_train)).save(model_dir)
    predictions_df, error_metrics = duration.evaluate(
        duration.DurationModel.load(spark, model_dir), trips.filter(~is_train)
    )
    write_metadata_file(spark, f"{model_dir}/errors.json", json.dumps(error_metrics))
    return predictions_df.drop("temperature")


def station_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 9, 2)
) -> DataFrame:
    """Return forecast and actual departures per station for the two weeks from ``start``."""
    daily_df = materialize(daily_departures(inputs.load_trips(spark, data_dir)))
    comparison_df = forecast.with_actuals(
        forecast.forecast_departures(daily_df, start),
        daily_df.filter(col("date") >= start),
    )
    error_metrics = forecast.evaluate(comparison_df, daily_df, start)
    write_metadata_file(
        spark,
        f"{create_scratch_folder(spark, 'forecast')}/errors.json",
        json.dumps(error_metrics),
    )
    return comparison_df


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by hourly usage and save the cluster profiles."""
    clusters = usage_clusters.cluster_stations(
        usage_clusters.hourly_departure_shares(inputs.load_trips(spark, data_dir))
    )
    clusters.profiles.write.parquet(
        f"{create_scratch_folder(spark, 'clusters')}/profiles"
    )
    return clusters.stations


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with anomalous station flow, which may indicate an event, an outage or data loss."""
    return unusual_days.detect_station_anomalies(inputs.load_trips(spark, data_dir))
