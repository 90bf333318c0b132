"""Predict trip duration from features that do not depend on the end time.

The model regresses log pace (seconds per metre) on distance, start time and temperature, then fits
one effect per departure and return station on the residuals. It targets typical trips, so outliers
such as bikes parked for hours and faulty odometer readings are excluded from training.
"""

import json
import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    percentile,
    rint,
    when,
)

from spokeflow.frames import create_empty_df
from spokeflow.functions.numbers import is_positive
from spokeflow.functions.times import is_weekend
from spokeflow.models.linear import INTERCEPT, fit_linear, predict_linear
from spokeflow.operators.daily import plausible_temperature
from spokeflow.paths import read_metadata_file, write_metadata_file
from spokeflow.schemas import STATION_NAMES
from spokeflow.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

MAX_RIDE_METRES = 100_000
# Defaults for a site with no trip history.
TYPICAL_SECONDS_PER_METRE = 0.3
TYPICAL_DURATION_SECONDS = 720.0
# A trip is typical if its pace is within this factor of the median pace.
PACE_FACTOR = 2.0
# Shrinkage prior: a station effect estimated from this many trips gets half weight.
STATION_PRIOR_TRIPS = 30
_PACE_BIN_WIDTH = 0.1
_MAX_MEDIAN_SECONDS = 86_400
_EFFECTS_SCHEMA = "role STRING, station_name STRING, effect DOUBLE"


@dataclass(frozen=True)
class DurationModel:
    """Trip duration model with pace coefficients, station effects and a fallback median duration."""

    coefficients: dict[str, float]
    median_duration: float
    station_effects: DataFrame

    @classmethod
    def train(cls, trips: DataFrame) -> "DurationModel":
        """Fit on cleaned trips in two passes. The regression runs on trips aggregated by feature bin."""
        # Use decimals so the sum does not depend on row order.
        log_pace = (ln("duration") - ln("distance")).cast("decimal(8, 4)")
        training_df = _with_binned_features(filter_measured_trips(trips)).withColumn(
            "log_pace", log_pace
        )
        training_df = training_df.withColumn(
            "pace_band", floor(col("log_pace").cast("double") / _PACE_BIN_WIDTH)
        )
        histogram = materialize(_build_histogram(training_df))
        median_pace_bin, median_duration = histogram.agg(
            *[percentile(name, 0.5, col("trips")) for name in ("pace_band", "seconds")]
        ).first()
        is_inlier = F.abs(
            col("pace_band") - lit(median_pace_bin)
        ) * _PACE_BIN_WIDTH < math.log(PACE_FACTOR)
        sum_exprs = [F.sum(name).alias(name) for name in ("trips", "log_pace")]
        bins_df, bin_count = materialize_with_count(
            histogram.filter(is_inlier).groupBy(*_binned_features()).agg(*sum_exprs)
        )
        if not bin_count:
            log.warning("no typical trips to train on; assuming a usual city pace")
            default_coefficients = dict.fromkeys(_regression_terms(), 0.0) | {
                INTERCEPT: math.log(TYPICAL_SECONDS_PER_METRE)
            }
            return cls(
                default_coefficients,
                TYPICAL_DURATION_SECONDS,
                create_empty_df(trips.sparkSession, _EFFECTS_SCHEMA),
            )

        terms = _regression_terms()
        coefficients = fit_linear(
            bins_df, terms, col("log_pace").cast("double") / col("trips"), col("trips")
        )
        residual = col("log_pace") - predict_linear(coefficients, terms)
        return cls(
            coefficients,
            median_duration,
            _fit_station_effects(training_df.filter(is_inlier), residual),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        """Load a model written by :meth:`save`."""
        effects = spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{path}/station_effects")
        return cls(
            **json.loads(read_metadata_file(spark, f"{path}/model.json")),
            station_effects=effects,
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory for later scoring."""
        self.station_effects.write.parquet(f"{path}/station_effects")
        params = {
            "coefficients": self.coefficients,
            "median_duration": self.median_duration,
        }
        write_metadata_file(
            self.station_effects.sparkSession,
            f"{path}/model.json",
            json.dumps(params, indent=2),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_duration`` in seconds. An unknown station or temperature has no effect."""
        features_df = _with_binned_features(trips)
        log_pace = predict_linear(self.coefficients, _regression_terms())
        for role in STATION_NAMES:
            effects = self.station_effects.filter(col("role") == role).drop("role")
            features_df = features_df.join(
                effects.toDF(role, f"{role}_effect"), role, "left"
            )
            log_pace += coalesce(f"{role}_effect", lit(0.0))
        distance = col("distance")
        has_valid_distance = is_positive(distance) & (distance <= MAX_RIDE_METRES)
        seconds = when(has_valid_distance, distance * exp(log_pace)).otherwise(
            self.median_duration
        )
        return features_df.select(
            *trips.columns, greatest(seconds, lit(1.0)).alias("predicted_duration")
        )


def filter_measured_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a finite, positive distance and duration."""
    return trips.filter(is_positive(col("distance")) & is_positive(col("duration")))


def evaluate(
    model: DurationModel, trips: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Return predictions for held-out trips and the mean absolute error of ``model`` and ``baseline``.

    The baseline always predicts the median training duration.
    """
    predictions, metrics = materialize_with_metrics(
        model.predict(filter_measured_trips(trips)),
        model=avg(F.abs(col("duration") - col("predicted_duration"))),
        baseline=avg(F.abs(col("duration") - model.median_duration)),
    )
    log.info("mean absolute error in seconds: %s", metrics)
    return predictions, metrics


def _binned_features() -> dict[str, Column]:
    """Return the feature expressions, binned to bound their combined cardinality."""
    metres = least(greatest("distance", lit(20.0)), lit(MAX_RIDE_METRES))
    return {
        "log_distance": rint(ln(metres) * 4) / 4,
        "hour": F.hour("departure"),
        "is_weekend": is_weekend(col("departure")),
        "warmth": rint(plausible_temperature() / 3) * 0.3,
        "is_loop": coalesce(col("departure_name") == col("return_name"), lit(False)),
    }


def _with_binned_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(_binned_features())


def _build_histogram(training_df: DataFrame) -> DataFrame:
    """Aggregate trips by feature and pace bin, and separately by duration. The output size is bounded."""
    bin_cols = [*_binned_features(), "pace_band"]
    seconds = ceil(least("duration", lit(_MAX_MEDIAN_SECONDS)))
    return (
        training_df.withColumn("seconds", seconds)
        .groupingSets([bin_cols, ["seconds"]], *bin_cols, "seconds")
        .agg(count("*").alias("trips"), F.sum("log_pace").alias("log_pace"))
    )


def _regression_terms() -> dict[str, Column]:
    terms = {
        "log_distance": "log_distance",
        # Below about a kilometre, unlocking and docking overhead matters more as trips get shorter.
        "shortness": "pow(greatest(7 - log_distance, 0), 2)",
        "is_loop": "is_loop",
        "is_weekend": "is_weekend",
        "no_temperature": "warmth IS NULL",
        "warmth": "coalesce(warmth, 0)",
        "heat": "greatest(warmth - 1.5, 0)",
        **{
            f"weekday_hour_{hour}": f"NOT is_weekend AND hour = {hour}"
            for hour in range(5, 21)
        },
        **{
            f"weekend_from_{hour}": f"is_weekend AND hour >= {hour}"
            for hour in range(7, 22, 3)
        },
    }
    return {name: expr(term) for name, term in terms.items()}


def _fit_station_effects(trips: DataFrame, residual: Column) -> DataFrame:
    """Fit departure station effects as shrunken mean residuals, then return station effects on the remainder."""
    routes = materialize(
        trips.groupBy(*STATION_NAMES).agg(
            count("*").alias("trips"),
            F.sum(residual.cast("decimal(8, 4)")).alias("residual"),
        )
    )

    def estimate_effects(df: DataFrame, role: str) -> DataFrame:
        shrunken_mean = F.sum("residual").cast("double") / (
            F.sum("trips") + STATION_PRIOR_TRIPS
        )
        return df.dropna(subset=role).groupBy(role).agg(shrunken_mean.alias("effect"))

    departure_effects = estimate_effects(routes, "departure_name")
    explained = (col("trips") * coalesce("effect", lit(0.0))).cast("decimal(18, 4)")
    residuals_df = routes.join(departure_effects, "departure_name", "left").withColumn(
        "residual", col("residual") - explained
    )
    return_effects = estimate_effects(residuals_df, "return_name")
    all_effects = departure_effects.select(lit("departure_name"), "*").union(
        return_effects.select(lit("return_name"), "*")
    )
    return all_effects.toDF("role", "station_name", "effect")
