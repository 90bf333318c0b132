"""Tests for the physical plan properties that determine query performance on large inputs."""

import re

import pytest

from spokeflow.operators.routes import monthly_route_sketches
from spokeflow.plans import inputs
from spokeflow.plans.catalog import all_queries


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        all_queries()[name](spark, small_data).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("station_flow_monthly", 1),
        ("route_flow_monthly", 1),
        ("cross_month_returns", 1),
        ("distinct_months", 1),
        ("approx_trip_quantiles", 1),
        ("approx_frequent_routes", 1),
        ("speed_temperature_fit", 1),
        ("top_stations_monthly", 2),
        ("station_flow_trends", 2),
        ("station_hourly_profile", 2),
        ("station_idle_gaps", 2),
        ("daily_moving_averages", 2),
        ("trip_quality_profile", 2),
        ("station_flow_without_repeats", 2),
        ("station_daily_stock_swing", 3),
        ("parse_notifications", 0),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["csv_scan_inferred", "validate_month_files", "metrics_balance_audit"]
)
def test_packed_files_are_parsed_in_single_scan_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Python|Arrow", plan)


def test_station_flow_prunes_columns_and_parses_once(plan_of):
    plan = plan_of("station_flow_monthly", "formatted")
    assert (
        "ReadSchema: struct<departure:string,departure_name:string,return_name:string>"
        in plan
    )
    assert plan.count("regexp_extract") == 1


def test_route_sketches_prune_columns(spark, small_data, capsys):
    monthly_route_sketches(inputs.load_trips(spark, small_data)).explain("formatted")
    assert (
        "ReadSchema: struct<departure:string,departure_name:string,return_name:string>"
        in capsys.readouterr().out
    )


def test_period_filter_is_applied_before_parsing(spark, small_data, capsys):
    inputs.load_trips(spark, small_data).filter("period = '2024-06'").explain()
    plan = capsys.readouterr().out
    assert plan.index("regexp_extract") < plan.index("2024-06")


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_stations_monthly")


def test_packed_store_listing_does_not_read_content(plan_of):
    plan = plan_of("first_csv_under_prefix", "formatted")
    assert "ReadSchema: struct<bucket:string,object_key:string>" in plan
    assert "StringStartsWith(object_key,raw)" in plan


def test_lookup_filters_objects_before_shuffling_content(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    store = inputs.open_object_store(session, small_data)
    keys_df = session.range(3).selectExpr(
        "string(id) AS bucket", "'metrics/' || id AS object_key"
    )
    plan = (
        store.lookup(keys_df, "metrics/")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    above_scan, _, scan = plan.partition("FileScan")
    assert "StringStartsWith(object_key,metrics/)" in scan
    assert above_scan.rindex("Exchange") < above_scan.rindex("BroadcastHashJoin")
