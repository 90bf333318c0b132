import random
import re
from contextlib import suppress
from datetime import date, datetime
from urllib.parse import quote_plus

import pytest

from spokeflow.functions import keys, numbers, times
from spokeflow.functions.names import metric_type
from tests.builders import evaluate_column_function


def assert_maps(spark, function, cases: dict, input_type: str = "STRING") -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, list(cases), input_type),
            )
        )
        == cases
    )


def test_parse_time_preserves_wall_clock_time_of_iso_timestamps(spark):
    cases = {
        "2024-06-01": datetime(2024, 6, 1),
        "2024-06-01 08:30:05": datetime(2024, 6, 1, 8, 30, 5),
        "2024-06-01T08:30:05": datetime(2024, 6, 1, 8, 30, 5),
        "2024-06-01T08:30:05.25Z": datetime(2024, 6, 1, 8, 30, 5, 250_000),
        "2024-06-30T23:59:59.999999-11:00": datetime(2024, 6, 30, 23, 59, 59, 999_999),
        "2024-06-01 00:00:00+23:00": datetime(2024, 6, 1),
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
    }
    assert_maps(spark, times.parse_time, cases)


def test_parse_time_returns_null_for_invalid_input(spark):
    texts = [
        *(
            None,
            "",
            "junk",
            "now",
            "2024",
            "2024-06",
            "2024-6-1",
            "2024-06-01Z",
            "2024-06-01 08:30",
        ),
        *(
            " 2024-06-01",
            "2024-06-01\n",
            "2024-06-01 08:30:05 ",
            "2024-06-01 08:30:05 UTC",
            "٢٠٢٤-06-01",
        ),
        *(
            "2023-02-29",
            "2024-13-01 00:00:00",
            "0000-01-01 00:00:00",
            "2024-06-01 24:00:00",
        ),
        *("2024-06-01 08:30:60", "2024-06-01 08:30:05.", "2024-06-01 08:30:05.1234567"),
        *(
            "2024-06-01 08:30:5Z",
            "2024-06-01 08:30:5.",
            "2024-06-01 8:30:05 ",
            "+2024-6-01 08:30:05",
        ),
    ]
    assert_maps(spark, times.parse_time, dict.fromkeys(texts))


def test_parse_time_matches_reference_parser_on_fuzzed_timestamps(spark):
    rng, texts = random.Random(0), set()
    for _ in range(30_000):
        chars = list(rng.choice(["2024-01-01 01:01:01", "0001-10-10T10:10:10"]))
        for position in rng.sample(range(19), rng.randint(1, 3)):
            chars[position] = rng.choice("019 \t:-+.TZ")
        texts.add("".join(chars))

    def reference_parse_time(text: str) -> datetime | None:
        with suppress(ValueError):
            if re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text):
                return datetime(*map(int, re.findall(r"\d+", text)))
        return None

    assert_maps(
        spark, times.parse_time, {text: reference_parse_time(text) for text in texts}
    )


def test_parse_time_with_format_is_strict_and_returns_null_for_invalid_input(spark):
    invalid_values = [
        "1.3.2024 08:00",
        "31.02.2024 08:00",
        "01.03.2024 24:00",
        "01.03.2024 08:00:00",
    ]
    out_of_range_years = [
        "01.03.0000 08:00",
        "01.03.-2024 08:00",
        "01.03.+999999999 08:00",
    ]
    cases = {"31.03.2024 02:30": datetime(2024, 3, 31, 2, 30)} | dict.fromkeys(
        invalid_values + out_of_range_years
    )
    assert_maps(
        spark,
        lambda text: times.parse_time_with_format(text, "dd.MM.yyyy HH:mm"),
        cases,
    )


def test_parses_dates(spark):
    cases = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(
        ["2019-02-29", "2020-2-1", "2020-02-01 x"]
    )
    assert_maps(spark, times.parse_date, cases)


def test_date_parts_are_unaffected_by_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    assert_maps(
        spark,
        times.hour_start,
        {dst_gap_time: datetime(2024, 3, 31, 2)},
        "TIMESTAMP_NTZ",
    )
    assert_maps(
        spark,
        times.iso_weekday,
        {dst_gap_time: 7, datetime(2024, 4, 1): 1},
        "TIMESTAMP_NTZ",
    )
    assert_maps(
        spark,
        times.month_period,
        {dst_gap_time: "2024-03", datetime(7, 1, 1): "0007-01"},
        "TIMESTAMP_NTZ",
    )


def test_parses_integers(spark):
    invalid_values = [None, "", "3.0", "nan", "+1", " 1", "1\n", "1e3", "9" * 16]
    assert_maps(
        spark,
        numbers.whole_number,
        {"007": 7, "-12": -12, "9" * 15: 10**15 - 1} | dict.fromkeys(invalid_values),
    )


def test_parses_decimal_numbers(spark):
    invalid_values = [
        None,
        "n/a",
        "NaN",
        "Infinity",
        ".5",
        "1.",
        "+1",
        "1d",
        "0x10",
        "1e",
    ]
    assert_maps(
        spark,
        numbers.decimal_number,
        {"7": 7.0, "-1.5": -1.5, "2.5E-1": 0.25} | dict.fromkeys(invalid_values),
    )


def test_rejects_non_finite_values(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 0.0, -1.0, 1e300]
    assert evaluate_column_function(spark, numbers.finite, values, "DOUBLE") == [
        None
    ] * 4 + [0.0, -1.0, 1e300]
    assert evaluate_column_function(spark, numbers.is_positive, values, "DOUBLE") == [
        False
    ] * 6 + [True]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (keys.base_name, {"a/b/c.csv": "c.csv", "c.csv": "c.csv", "a/": ""}),
        (keys.raw_key, {"2024-05.csv": "raw/2024-05.csv"}),
        (keys.metrics_key, {"2024-05.csv": "metrics/metrics_2024-05.csv"}),
        (
            keys.period_from_metrics_key,
            {"metrics/x/metrics_metrics_2024-05.csv.bak": "2024-05.bak"},
        ),
        (keys.period_from_raw_key, {"raw/metrics_2024-05.csv": "metrics_2024-05"}),
        (
            keys.is_metrics_key,
            {"metrics/done": True, "Metrics/a.csv": False, "metrics_old/a.csv": False},
        ),
        (
            keys.is_listed,
            {"_a.csv": True, ".a.csv": False, "x/a.csv": False, "a.CSV": False},
        ),
        (
            metric_type,
            {
                "A": "STATION_STATS_A",
                "": "STATION_STATS_",
                None: "STATION_STATS_unknown",
            },
        ),
    ],
)
def test_naming_rules(spark, function, cases):
    assert_maps(spark, function, cases)


def test_keys_round_trip_through_url_encoding(spark):
    encoded_keys = {
        key: quote_plus(key, safe="/*")
        for key in ["m/rättad a+b.csv", "m/50%2F*", "m/🚲", "m/\ufffd"]
    }
    assert_maps(spark, keys.encode_key, encoded_keys)
    assert_maps(
        spark,
        keys.decode_key,
        {encoded_key: key for key, encoded_key in encoded_keys.items()},
    )
    assert_maps(
        spark, keys.decode_key, dict.fromkeys([None, "%zz", "%4", "%+1", "%FF", "%C3"])
    )
