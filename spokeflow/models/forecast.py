"""Forecast daily departures per station.

A single station has too few trips to estimate seasonality, so a weekly and annual seasonal index is
computed from the whole network. Each station's forecast scales that index by its recent level,
its weekday or weekend factor, and the probability that it is still open.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expm1,
    get,
    greatest,
    least,
    lit,
    nth_value,
    pmod,
    sequence,
    sqrt,
    when,
)

from spokeflow.functions.times import is_weekend
from spokeflow.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

RECENT_DAYS = 56
HALF_LIFE_DAYS = 21
# Shrinkage prior: a weekday or weekend factor estimated from this many trips gets half weight.
DAY_TYPE_PRIOR_TRIPS = 20
# Prior odds that a recently active station has closed.
CLOSURE_ODDS = 0.02
# Cap daily counts at this multiple of a busy day. Higher counts indicate an event or redelivered trips.
SPIKE_FACTOR = 3
# The network-wide forecast is clamped to within this factor of last week's level.
MAX_NETWORK_SWING = 2.5
_YEAR_DAYS = 364
_SEASON_DAYS = 35
_SEASON_PRIOR_TRIPS = 100


def forecast_departures(
    daily_df: DataFrame, start_date: date, horizon: int = 14
) -> DataFrame:
    """Return a ``forecast`` per recently active station and date from ``start_date``, using only earlier data.

    ``daily_df`` must have ``station_name``, ``date`` and ``departures`` columns.
    """
    if not 0 < horizon <= _YEAR_DAYS - _SEASON_DAYS:
        raise ValueError(f"can't forecast {horizon} days from last year's season")
    # Day 0 is the first day of the lookback window.
    day = datediff("date", lit(start_date)) + RECENT_DAYS
    history = daily_df.filter(col("date") < start_date).withColumn("day", day)
    totals = _network_daily_totals(history)
    seasonal_index = _network_seasonal_index(totals, horizon)

    dates = sequence(lit(start_date), date_add(lit(start_date), horizon - 1))
    level = when(is_weekend(col("date")), col("weekend_level")).otherwise(
        col("weekday_level")
    )
    forecasts, metrics = materialize_with_metrics(
        _estimate_station_levels(history, start_date, seasonal_index[:RECENT_DAYS])
        .withColumn("date", explode(dates))
        .select(
            "station_name",
            "date",
            (level * _array_lookup(seasonal_index, day)).alias("forecast"),
        ),
        trips=_deterministic_sum(col("forecast")),
    )
    if not metrics["trips"]:
        return forecasts
    last_week_ratio = totals[-7:].mean() * horizon / metrics["trips"]
    correction = np.clip(
        1, last_week_ratio / MAX_NETWORK_SWING, last_week_ratio * MAX_NETWORK_SWING
    )
    return forecasts.withColumn("forecast", col("forecast") * float(correction))


def with_actuals(forecasts: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join ``actual`` departures to the forecasts by station and date, defaulting to 0."""
    return forecasts.join(daily_df, ["station_name", "date"], "left").select(
        "station_name",
        "date",
        coalesce("departures", lit(0)).alias("actual"),
        "forecast",
    )


def evaluate(
    comparison_df: DataFrame, daily_df: DataFrame, start_date: date
) -> dict[str, float]:
    """Return the mean per-station RMSE of the ``model`` and two baselines.

    ``last_week`` repeats each station's week before ``start_date``, and ``overall_mean`` predicts
    that week's overall mean for every station and day.
    """
    days_ahead = datediff("date", lit(start_date))
    weekday = pmod(days_ahead, lit(7)).alias("weekday")
    last_week = daily_df.filter(days_ahead.between(-7, -1)).select(
        "station_name", weekday, "departures"
    )
    joined_df = (
        comparison_df.select("*", weekday)
        .join(last_week, ["station_name", "weekday"], "left")
        .fillna(0)
    )
    predictions = {
        "model": col("forecast"),
        "last_week": col("departures"),
        "overall_mean": joined_df.agg(avg("departures")).scalar(),
    }
    station_rmse = joined_df.groupBy("station_name").agg(
        *[
            sqrt(avg((prediction - col("actual")) ** 2)).alias(name)
            for name, prediction in predictions.items()
        ]
    )
    metrics = (
        station_rmse.agg(*[avg(name).alias(name) for name in predictions])
        .first()
        .asDict()
    )
    log.info("root mean squared error in departures per day: %s", metrics)
    return metrics


def _network_daily_totals(history: DataFrame) -> np.ndarray:
    """Collect network-wide daily departures, back to the seasonal window a year before the lookback window."""
    earliest_day = -_YEAR_DAYS - _SEASON_DAYS // 2
    totals_by_day = dict(
        history.filter(col("day") >= earliest_day)
        .groupBy("day")
        .sum("departures")
        .collect()
    )
    return np.array(
        [totals_by_day.get(day, 0) for day in range(earliest_day, RECENT_DAYS)], float
    )


def _network_seasonal_index(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Return the seasonal index for each day of the lookback window and forecast horizon."""
    totals = np.minimum(totals, SPIKE_FACTOR * (np.sort(totals)[-3] + 1))
    weekday_totals = (
        totals[-_YEAR_DAYS:].reshape(-1, 7).sum(axis=0) + DAY_TYPE_PRIOR_TRIPS
    )
    weekday_index = (weekday_totals / weekday_totals.mean())[
        np.arange(-RECENT_DAYS, horizon) % 7
    ]
    if not totals[:7].any():
        return weekday_index
    rolling_totals = (
        np.convolve(totals, np.ones(_SEASON_DAYS), "valid")[: len(weekday_index)]
        + _SEASON_PRIOR_TRIPS
    )
    return weekday_index * np.clip(
        rolling_totals / rolling_totals[RECENT_DAYS - 1], 0.5, 2.0
    )


def _estimate_station_levels(
    history: DataFrame, start_date: date, seasonal_index: np.ndarray
) -> DataFrame:
    """Estimate seasonally adjusted weekday and weekend departure levels for each recently active station."""
    days = np.arange(RECENT_DAYS)
    weights = 0.5 ** (days[::-1] / HALF_LIFE_DAYS)
    exposure = weights * seasonal_index
    weekend_share = (
        exposure[(start_date.weekday() + days - RECENT_DAYS) % 7 >= 5].sum()
        / exposure.sum()
    )

    trips = col("weekday_trips") + col("weekend_trips")
    # Measure a new station from its first active day, with a minimum window of two weeks.
    window_start = least(greatest("first_day", lit(0)), lit(RECENT_DAYS - 14))
    level = trips / _array_lookup(_suffix_sums(exposure), window_start)
    missed_trips = level * _array_lookup(
        _suffix_sums(seasonal_index), col("last_day") + 1
    )
    open_probability = 1 / (1 + CLOSURE_ODDS * expm1(missed_trips))

    def estimate_level(day_type: str, expected_share: float) -> Column:
        day_type_factor = (col(f"{day_type}_trips") + DAY_TYPE_PRIOR_TRIPS) / (
            trips * expected_share + DAY_TYPE_PRIOR_TRIPS
        )
        return (level * open_probability * day_type_factor).alias(f"{day_type}_level")

    levels = estimate_level("weekday", 1 - weekend_share), estimate_level(
        "weekend", weekend_share
    )
    return _aggregate_recent_trips(history, weights).select("station_name", *levels)


def _aggregate_recent_trips(history: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each recently active station's first and last day and weighted trip totals, with spikes capped."""
    on_weekend = is_weekend(col("date"))
    recent_departures = when(col("day") >= 0, col("departures"))
    rank_window = Window.partitionBy("station_name").orderBy(recent_departures.desc())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    busy_day_count = (
        coalesce(nth_value(recent_departures, 3).over(unbounded_window), lit(0)) + 1
    )
    weighted_trips = least("departures", SPIKE_FACTOR * busy_day_count) * _array_lookup(
        weights, col("day")
    )
    return (
        history.withColumn("trips", weighted_trips)
        .groupBy("station_name")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            _deterministic_sum(when(~on_weekend, col("trips"))).alias("weekday_trips"),
            _deterministic_sum(when(on_weekend, col("trips"))).alias("weekend_trips"),
        )
        .filter(col("last_day") >= 0)
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so the result does not depend on row order. Return 0 if there are no values."""
    return coalesce(F.sum(values.cast("decimal(24, 6)")).cast("double"), lit(0.0))


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    """Return the sum of ``values[i:]`` for each ``i`` from 0 to ``len(values)`` inclusive."""
    return np.append(np.cumsum(values[::-1])[::-1], 0.0)


def _array_lookup(values: np.ndarray, index: Column) -> Column:
    return get(lit(values), index)
