"""Ingest raw trip exports from a drop folder into cleaned monthly partitions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from spokeflow.operators import trip_files
from spokeflow.operators.trips import clean_trips
from spokeflow.paths import require_outputs_outside_source
from spokeflow.schemas import INGESTED_COLUMNS
from spokeflow.scratch import scratch_scope
from spokeflow.sources.csv_files import get_skipped_files
from spokeflow.sources.files import listing_fingerprint, open_folder
from spokeflow.sources.month_tables import (
    write_month_csv,
    write_month_files,
    write_months,
)
from spokeflow.sources.tables import append_batch

log = logging.getLogger(__name__)

LAYOUTS = {
    "csv": write_month_csv,
    "parquet": write_months,
    "single-csv": write_month_files,
}
SKIPPED_FILES = "_skipped_files"
_MAX_LOGGED_FILES = 1_000


@dataclass(frozen=True)
class IngestReport:
    """Summary of what an ingest read and wrote. ``columns`` lists the output columns, in order."""

    files: int
    files_skipped: int
    rows_loaded: int
    months: Sequence[str] = ()
    columns: Sequence[str] = INGESTED_COLUMNS


def ingest_trips(
    spark: SparkSession,
    source: str,
    output: str,
    formats: Sequence[str] = (),
    layout: str = "csv",
    null_values: Sequence[str] = (),
    multi_line: bool = False,
) -> IngestReport:
    """Read the CSV files in a drop folder and overwrite the months they contain under ``output``.

    All values are preserved as strings. Non-standard columns are stored by name in the JSON
    object ``extra``, so the output schema is fixed regardless of the input columns. Rows
    whose departure is neither ISO nor in one of the ``formats`` are dropped. Unreadable files are
    skipped entirely and listed in ``<output>/_skipped_files``. The ``layout`` is a folder per month
    with ``csv`` or ``parquet`` part files, or ``single-csv``, one file ``yyyy-MM.csv`` per month.
    Only empty fields are null, unless ``null_values`` lists additional markers such as ``NA``.
    ``multi_line`` allows line breaks inside quoted fields, but each file is then read by a single task.

    Nothing is written if no readable file has a departure column. A file with two columns that
    differ only in case raises ``ValueError``, because one of them would be lost.
    """
    require_outputs_outside_source(spark, source, output)
    with scratch_scope(spark):
        files, stats = trip_files.materialize_exports(
            open_folder(spark, source, deep=False),
            multi_line,
            files=count("*"),
            skipped=count("problem"),
            rows=zeroifnull(F.sum("data_rows")),
            with_departure=count_if(trip_files.has_departure_column()),
            ambiguous=F.min(when(trip_files.has_duplicate_column(), col("file_path"))),
            fingerprint=listing_fingerprint(),
        )
        if stats["ambiguous"]:
            raise ValueError(
                f"{stats['ambiguous']} has two columns that differ at most in case"
            )

        report = IngestReport(stats["files"], stats["skipped"], stats["rows"])
        if not stats["with_departure"]:
            log.warning(
                "no readable file in %s has a departure column: %s", source, report
            )
            for file_path, problem in get_skipped_files(files).take(_MAX_LOGGED_FILES):
                log.warning("skipped %s: %s", file_path, problem)
            return report
        if report.files_skipped:
            append_batch(
                get_skipped_files(files),
                f"{output}/{SKIPPED_FILES}",
                stats["fingerprint"],
            )
            log.warning(
                "skipped %d unreadable files; see %s/%s",
                report.files_skipped,
                output,
                SKIPPED_FILES,
            )

        raw_trips = trip_files.read_trips_with_extra(files, null_values=null_values)
        trips = clean_trips(trip_files.with_extra_as_json(raw_trips), formats)
        return replace(
            report,
            months=LAYOUTS[layout](trips.select(*report.columns, "period"), output),
        )
