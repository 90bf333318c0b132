import csv

import pytest

from spokeflow import cli
from spokeflow.jobs.end_to_end import STAGES, Workspace, run_all_stages
from tests.builders import DROP_FOLDER, write_files
from tests.compare import assert_rows_equal

EXPECTED_MAY_METRICS = [
    ("2020-05", "Market", "3", "2"),
    ("2020-05", "Törö", "0", "1"),
    ("2020-05", 'Yard "A", east', "1", "0"),
    ("2020-05", "Hill", "0", "1"),
    ("2020-05", "unknown", "1", "1"),
]
EXPECTED_JUNE_METRICS = [("2020-06", "Törö", "2", "0"), ("2020-06", "Market", "0", "2")]


def read_exported_rows(path: str) -> list[list[str]]:
    with open(path, encoding="utf-8-sig", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["period", "station_name", "departure_count", "return_count"]
    return rows


def test_run_resumes_after_any_stage_and_restarts_on_new_input(spark, tmp_path):
    source = write_files(tmp_path / "in", DROP_FOLDER)
    workspace = Workspace(str(tmp_path / "work"))
    for stage in STAGES:
        assert run_all_stages(
            spark, source, workspace, stop_after=stage
        ).stages_run == (stage,)

    report = run_all_stages(spark, source, workspace)
    assert (
        report.rows_loaded,
        report.files_skipped,
        report.months,
        report.rows_exported,
    ) == (9, 2, 2, 7)
    assert report.stages_run == ()
    assert_rows_equal(
        read_exported_rows(workspace.export),
        EXPECTED_MAY_METRICS + EXPECTED_JUNE_METRICS,
    )

    write_files(tmp_path / "in", {"b (copy).csv": DROP_FOLDER["b.csv"]})
    assert run_all_stages(spark, source, workspace).stages_run == STAGES
    assert_rows_equal(
        read_exported_rows(workspace.export),
        [
            *EXPECTED_MAY_METRICS,
            ("2020-06", "Törö", "4", "0"),
            ("2020-06", "Market", "0", "4"),
        ],
    )


def test_publishes_months_ingested_by_stopped_run_without_their_source_files(
    spark, tmp_path
):
    workspace = Workspace(str(tmp_path / "work"))
    run_all_stages(
        spark,
        write_files(tmp_path / "may", {"a.csv": DROP_FOLDER["a.csv"]}),
        workspace,
        "ingest",
    )
    run_all_stages(
        spark,
        write_files(tmp_path / "june", {"b.csv": DROP_FOLDER["b.csv"]}),
        workspace,
    )
    assert_rows_equal(
        read_exported_rows(workspace.export),
        EXPECTED_MAY_METRICS + EXPECTED_JUNE_METRICS,
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("options", [[], ["--layout", "single-csv"]])
def test_cli_commands_run_pipeline_from_ingest_to_export(tmp_path, options):
    months_dir, store_dir, queue_dir, table_dir = (
        str(tmp_path / name) for name in ("months", "store", "queue", "table")
    )
    cli.main(
        ["ingest", write_files(tmp_path / "in", DROP_FOLDER), months_dir, *options]
    )
    cli.main(["publish", months_dir, store_dir, queue_dir, "--bucket", "city"])
    cli.main(
        [
            "load",
            queue_dir,
            store_dir,
            table_dir,
            f"{tmp_path}/dead",
            f"{tmp_path}/checkpoint",
        ]
    )
    cli.main(["export", table_dir, f"{tmp_path}/bi.csv", "--include-period"])
    assert_rows_equal(
        read_exported_rows(f"{tmp_path}/bi.csv"),
        EXPECTED_MAY_METRICS + EXPECTED_JUNE_METRICS,
    )


@pytest.mark.usefixtures("spark")
def test_cli_exports_daily_series_from_ingested_months(tmp_path):
    content = "departure,distance,speed\n2020-05-01,100,-1\n01.05.2020,300,9\n"
    source = write_files(tmp_path / "in", {"x.csv": content})
    months_dir = f"{tmp_path}/months"
    cli.main(
        [
            "ingest",
            source,
            months_dir,
            "--formats",
            "dd.MM.yyyy",
            "--null-values",
            "NA",
            "-1",
        ]
    )
    cli.main(["export-daily", months_dir, f"{tmp_path}/daily.csv", "--from-months"])
    assert (tmp_path / "daily.csv").read_text().splitlines()[1:] == [
        "2020-05-01,200.0,,9.0,"
    ]


def test_cli_writes_query_result_to_parquet(spark, small_data, tmp_path):
    cli.main(["query", "run_counts", small_data, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).first().rows_loaded > 0


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert f"spokeflow {command}" in capsys.readouterr().out
