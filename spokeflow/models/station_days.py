"""Executor-side anomaly detection on a single station's daily counts."""

import numpy as np
import pyarrow as pa

from spokeflow.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SCHEMA = pa.schema(
    [
        ("station_name", pa.string()),
        ("date", pa.date32()),
        ("departures", pa.int64()),
        ("returns", pa.int64()),
        ("expected", pa.float64()),
        ("score", pa.float64()),
        ("suggests", pa.string()),
    ]
)

# Shrinkage prior: a station adjustment estimated from this many events gets half weight.
_PRIOR_EVENTS = 50
_MIN_DISPERSION = 0.01
# A zero-count run flags all its days, so it must exceed the single-day threshold by this many deviations.
_ZERO_RUN_MARGIN = 1.0


def detect_anomalous_days(
    daily_counts: pa.Table, calendar: dict[str, np.ndarray], threshold: float
) -> pa.Table:
    """Return days at least ``threshold`` deviations from the expected count, from the station's first event on.

    ``calendar`` must list every network service day in order, and ``daily_counts`` may only contain those days.
    """
    day_offsets = daily_counts["day"].to_numpy() - calendar["day"][0]
    station_calendar = {
        name: values[day_offsets.min() :] for name, values in calendar.items()
    }
    departures, returns = (
        np.bincount(
            day_offsets - day_offsets.min(),
            daily_counts[count_col].to_numpy(),
            len(station_calendar["day"]),
        )
        for count_col in ("departures", "returns")
    )
    observed = departures + returns
    fit_mask = (
        ~station_calendar["is_lost"]
        if observed[~station_calendar["is_lost"]].any()
        else np.ones(len(observed), bool)
    )
    # Detect long zero-count runs against the unadjusted baseline, or the monthly adjustment would mask them.
    baseline_residuals = _deviance_residual(
        observed,
        _scale_to_station(observed, station_calendar, fit_mask),
        _MIN_DISPERSION,
    )
    fit_mask &= _score_zero_runs(baseline_residuals, observed) < 2 * threshold
    expected = _expected_counts(observed, station_calendar, fit_mask)
    scores = _deviance_residual(
        observed, expected, _estimate_dispersion(observed[fit_mask], expected[fit_mask])
    )
    zero_run_scores = _score_zero_runs(scores, observed)
    scores = np.where(
        zero_run_scores >= threshold + _ZERO_RUN_MARGIN, -zero_run_scores, scores
    )
    likely_causes = np.select(
        [scores > 0, station_calendar["is_lost"]], ["event", "lost_data"], "outage"
    )

    anomaly_indices = np.flatnonzero(np.abs(scores) >= threshold)
    station_names = [daily_counts["station_name"][0].as_py()] * len(anomaly_indices)
    columns = (
        station_calendar["day"],
        departures,
        returns,
        expected,
        scores,
        likely_causes,
    )
    return pa.table(
        [station_names, *[values[anomaly_indices] for values in columns]], SCHEMA.names
    ).cast(SCHEMA)


def _scale_to_station(
    observed: np.ndarray, calendar: dict[str, np.ndarray], fit_mask: np.ndarray
) -> np.ndarray:
    return (
        calendar["normal_trips"]
        * observed[fit_mask].sum()
        / calendar["normal_trips"][fit_mask].sum()
    )


def _expected_counts(
    observed: np.ndarray, calendar: dict[str, np.ndarray], fit_mask: np.ndarray
) -> np.ndarray:
    """Scale the network baseline to the station and adjust it for month, weekday and temperature.

    Adjustments are leave-one-out, so an anomalous day cannot mask itself. A new station has too
    little history for a meaningful adjustment and is compared with the network pattern.
    """
    expected = _scale_to_station(observed, calendar, fit_mask)
    for feature in ("month", "weekday", "warmth_band"):
        group_ids = calendar[feature] - calendar[feature].min()
        peer_observed, peer_expected = (
            np.bincount(group_ids, counts)[group_ids] - counts
            for counts in (observed * fit_mask, expected * fit_mask)
        )
        expected = (
            expected * (peer_observed + _PRIOR_EVENTS) / (peer_expected + _PRIOR_EVENTS)
        )
    return expected


def _estimate_dispersion(observed: np.ndarray, expected: np.ndarray) -> float:
    """Estimate overdispersion, capping each day's contribution so that anomalies do not inflate it."""
    excess_variance = (
        np.minimum((observed - expected) ** 2, 9 * expected + expected**2 / 4)
        - expected
    )
    return max((excess_variance / expected).sum() / expected.sum(), _MIN_DISPERSION)


def _score_zero_runs(scores: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Score consecutive zero-count days jointly, since one day cannot reveal an outage at a low-volume station."""
    run_ids = np.cumsum(observed > 0)
    is_zero = observed == 0
    return np.sqrt(np.bincount(run_ids, scores**2 * is_zero))[run_ids] * is_zero


def _deviance_residual(
    observed: np.ndarray, expected: np.ndarray, dispersion: float
) -> np.ndarray:
    """Return negative binomial deviance residuals, which are on the scale of standard deviations."""
    size = 1 / dispersion
    observed_term = observed * np.log(np.maximum(observed, 1) / expected)
    deviance = 2 * (
        observed_term
        - (observed + size) * np.log((observed + size) / (expected + size))
    )
    return np.sign(observed - expected) * np.sqrt(np.maximum(deviance, 0))
