"""Command-line interface: ``python -m spokeflow <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.jobs import (
    compact,
    end_to_end,
    export,
    ingest,
    load,
    publish,
    repair,
    restore,
)
from spokeflow.operators.gaps import fill_gaps
from spokeflow.operators.trips import clean_trips, cast_numeric_columns
from spokeflow.plans.catalog import all_queries
from spokeflow.session import get_session
from spokeflow.sources.json_lines import read_put_log
from spokeflow.sources.month_tables import read_month_csv, write_months
from spokeflow.streaming import files, loader, trips


def _run_all(
    spark: SparkSession, source: str, workspace: str, stop_after: str = "export"
) -> end_to_end.RunReport:
    """Run all stages from the drop folder to the BI export, resuming where a previous run stopped."""
    return end_to_end.run_all_stages(
        spark, source, end_to_end.Workspace(workspace), stop_after
    )


def _apply_puts(spark: SparkSession, put_log: str, table: str, quarantine: str) -> int:
    """Apply put requests from a directory of JSON Lines files to the keyed table."""
    return load.apply_puts(read_put_log(spark, put_log), table, quarantine)


def _export_daily(
    spark: SparkSession, source: str, output: str, from_months: bool = False
) -> None:
    """Export the dashboard's daily time series from a raw trips table or ingested monthly CSV files."""
    if from_months:
        cleaned_df = cast_numeric_columns(
            read_month_csv(spark, source, schemas.TRIP_COLUMNS)
        )
    else:
        cleaned_df = clean_trips(
            spark.read.schema(schemas.TRIPS_SCHEMA).parquet(source)
        )
    export.export_daily_series(cleaned_df, output)


def _fill_gaps(spark: SparkSession, source: str, output: str) -> list[str]:
    """Impute missing names and temperatures in a raw trips table and write it partitioned by month."""
    return write_months(fill_gaps(clean_trips(spark.read.parquet(source))), output)


def _query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory; show the first rows or write Parquet to a new path."""
    result_df = all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


COMMANDS: dict[str, Callable] = {
    "run-all": _run_all,
    "ingest": ingest.ingest_trips,
    "land": publish.load_raw_zone,
    "publish": publish.publish_station_metrics,
    "load": loader.start_loader,
    "load-direct": load.load_period_direct,
    "backfill": load.backfill_metrics,
    "apply-puts": _apply_puts,
    "replay": load.replay_metrics,
    "recount": repair.recount_metrics,
    "repair": repair.repair_by_reload,
    "fill-gaps": _fill_gaps,
    "compact": compact.compact_months,
    "restore-table": restore.restore_table,
    "restore-store": restore.restore_store,
    "export": export.export_station_metrics,
    "export-daily": _export_daily,
    "route": loader.start_router,
    "triage": loader.start_triage,
    "watch-exports": files.start_trip_ingest,
    "watch-metrics": files.start_metrics_watch,
    "live-flow": trips.start_station_flow,
    "live-daily": trips.start_daily_averages,
    "live-hourly": trips.start_hourly_flow,
    "query": _query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    choices = {
        "name": sorted(all_queries()),
        "layout": ingest.LAYOUTS,
        "stop_after": end_to_end.STAGES,
    }
    parser = argparse.ArgumentParser(prog="spokeflow")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, choices.get(parameter.name))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    result = COMMANDS[options.pop("command")](get_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(result)


def _add_argument(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    choices: Collection[str] | None,
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, choices=choices)
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        nargs = "+" if isinstance(default, tuple) else None
        arg_type = int if isinstance(default, int) else str
        parser.add_argument(
            option, default=default, choices=choices, nargs=nargs, type=arg_type
        )
