"""Detect anomalies in daily station flow.

A regression on network-wide daily trips estimates the effects of season, weekday and temperature.
Each station is then scored independently against this baseline, using at most one row per date.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    ln,
    month,
    to_date,
    unix_date,
    weekday,
    year,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.frames import create_empty_df
from spokeflow.models.linear import fit_linear, predict_linear
from spokeflow.models.station_days import SCHEMA, detect_anomalous_days
from spokeflow.operators.daily import plausible_temperature
from spokeflow.operators.trips import to_station_events

# Assume network-wide data loss when daily trips fall below this fraction of the baseline.
DATA_LOSS_RATIO = 0.25
# (max dates, gap in days): leading or trailing dates isolated by a larger gap are attributed to unset clocks.
_OUTLIER_DATE_RULES = ((1, 7), (7, 366))
_REFERENCE_TEMPERATURE = 10.0


def detect_station_anomalies(trips: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return station days whose departures plus returns are at least ``threshold`` deviations from ``expected``.

    Every day from a station's first event to the network's last day is scored. A run of zero-count days
    is scored jointly, regardless of length. Returns are counted by return date. ``suggests`` is ``event``
    for a spike, ``lost_data`` for a drop shared by the whole network, and ``outage`` for any other drop.
    """
    spark = trips.sparkSession
    schema = from_arrow_schema(SCHEMA)
    daily_totals = _collect_daily_totals(trips)
    if not len(daily_totals):
        return create_empty_df(spark, schema.toDDL())

    baseline = (
        _estimate_daily_baseline(
            spark.createDataFrame(_build_service_calendar(daily_totals)).coalesce(1)
        )
        .toArrow()
        .sort_by("day")
    )
    calendar = {name: baseline[name].to_numpy() for name in baseline.column_names}
    return (
        to_station_events(trips)
        .groupBy("station_name", unix_date(to_date("moved_at")).alias("day"))
        .agg(
            count_if("departs").alias("departures"),
            count_if(~col("departs")).alias("returns"),
        )
        .where(col("day").between(*calendar["day"][[0, -1]].tolist()))
        .groupBy("station_name")
        .applyInArrow(
            lambda station_counts: detect_anomalous_days(
                station_counts, calendar, threshold
            ),
            schema,
        )
    )


def _collect_daily_totals(trips: DataFrame) -> pa.Table:
    """Collect trip counts and mean temperatures, one row per departure date regardless of data volume."""
    # Use decimals so the sum does not depend on row order.
    temperature = avg(plausible_temperature().cast("decimal(8, 4)")).cast("double")
    grouped_by_day = trips.groupBy(unix_date(to_date("departure")).alias("day"))
    return (
        grouped_by_day.agg(count("*").alias("trips"), temperature.alias("temperature"))
        .toArrow()
        .sort_by("day")
    )


def _build_service_calendar(daily_totals: pa.Table) -> pa.Table:
    """Trim outlier dates and build a ``date`` spine with ``trips`` and ``warmth`` (in tens of degrees)."""
    daily_totals = daily_totals.slice(
        _count_leading_outliers(daily_totals["day"].to_numpy())
    )
    daily_totals = daily_totals.slice(
        0,
        len(daily_totals)
        - _count_leading_outliers(-daily_totals["day"].to_numpy()[::-1]),
    )
    days = daily_totals["day"].to_numpy()
    with_temperature = daily_totals.drop_null()
    date_spine = np.arange(days[0], days[-1] + 1, dtype=np.int32)
    readings = (
        (with_temperature["day"], with_temperature["temperature"])
        if len(with_temperature)
        else ([0], [_REFERENCE_TEMPERATURE])
    )
    trip_counts = np.bincount(days - days[0], daily_totals["trips"].to_numpy()).astype(
        np.int64
    )
    scaled_temperature = np.interp(date_spine, *readings) / 10
    return pa.table(
        {
            "date": pa.array(date_spine).cast(pa.date32()),
            "trips": trip_counts,
            "warmth": scaled_temperature,
        }
    )


def _count_leading_outliers(days: np.ndarray) -> int:
    """Count the outliers at the start of ascending ``days``. They never outnumber the remaining days."""
    outlier_count = 0
    for index, gap in enumerate(np.diff(days)[: (len(days) - 1) // 2], 1):
        if any(
            index - outlier_count <= max_dates and gap > gap_threshold
            for max_dates, gap_threshold in _OUTLIER_DATE_RULES
        ):
            outlier_count = index
    return outlier_count


def _estimate_daily_baseline(calendar_df: DataFrame) -> DataFrame:
    """Return each service day's baseline trip count and the features used for per-station adjustments."""
    terms, trips = _terms(), col("trips")
    baseline_trips = exp(
        predict_linear(fit_linear(calendar_df, terms, ln(trips + 0.5), trips), terms)
    )
    return calendar_df.select(
        unix_date("date").alias("day"),
        baseline_trips.alias("normal_trips"),
        (trips < DATA_LOSS_RATIO * baseline_trips).alias("is_lost"),
        (year("date") * 12 + month("date")).alias("month"),
        weekday("date").alias("weekday"),
        floor("warmth").alias("warmth_band"),
    )


def _terms() -> dict[str, Column]:
    year_angle = f"{2 * math.pi / 365.25}D * unix_date(date)"
    terms = {
        "years": "unix_date(date) / 365.25D - 50",
        "warmth": "warmth",
        "warmth_squared": "warmth * warmth",
        **{
            f"{trig_fn}_{harmonic}": f"{trig_fn}({harmonic} * {year_angle})"
            for trig_fn in ("sin", "cos")
            for harmonic in (1, 2)
        },
        **{f"weekday_{day}": f"weekday(date) = {day}" for day in range(1, 7)},
    }
    return {name: expr(term) for name, term in terms.items()}
