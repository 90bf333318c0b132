"""Run the full pipeline, from a drop folder to the BI export, resuming after an interruption."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from spokeflow.functions.keys import RAW_ZONE, is_listed
from spokeflow.jobs.export import export_station_metrics
from spokeflow.jobs.ingest import ingest_trips
from spokeflow.jobs.publish import Site, publish_months
from spokeflow.paths import (
    read_metadata_file,
    require_outputs_outside_source,
    write_metadata_file,
)
from spokeflow.schemas import TRIP_COLUMNS
from spokeflow.scratch import scratch_scope
from spokeflow.sources.files import listing_fingerprint, open_folder
from spokeflow.sources.month_tables import read_month_csv
from spokeflow.streaming.loader import start_loader

log = logging.getLogger(__name__)

STAGES = ("ingest", "publish", "load", "export")


@dataclass(frozen=True)
class Workspace:
    """Storage locations for one site, under a single root folder."""

    root: str
    bucket: str = "trips"

    @property
    def site(self) -> Site:
        """The bucket and notification queue that metrics are published to."""
        return Site(f"{self.root}/store", self.bucket, f"{self.root}/queue")

    @property
    def raw_zone(self) -> str:
        """Path to the monthly trip data."""
        return f"{self.site.store_root}/{self.bucket}/{RAW_ZONE}"

    @property
    def table(self) -> str:
        """Path to the keyed table."""
        return f"{self.root}/table"

    @property
    def export(self) -> str:
        """Path to the BI export file."""
        return f"{self.root}/station_metrics.csv"

    def load_announced(self, spark: SparkSession) -> None:
        """Run the loader from its last checkpoint until the queue is drained."""
        start_loader(
            spark,
            self.site.queue,
            self.site.store_root,
            self.table,
            dead_letters=f"{self.root}/dead_letters",
            checkpoint=f"{self.root}/loader_checkpoint",
            multi_line=self.site.has_line_breaks(spark),
        ).awaitTermination()


@dataclass(frozen=True)
class RunReport:
    """Run statistics, and the stages that this call executed rather than skipped as already complete."""

    rows_loaded: int
    files_skipped: int
    months: int
    rows_exported: int
    stages_run: tuple[str, ...]


def run_all_stages(
    spark: SparkSession, source: str, workspace: Workspace, stop_after: str = STAGES[-1]
) -> RunReport:
    """Ingest the drop folder, publish and load its monthly metrics, and export the table with its period column.

    Progress is checkpointed in the workspace after each stage. Later calls skip completed stages as long
    as the drop folder is unchanged, and rerun any stage that was interrupted.
    """
    require_outputs_outside_source(spark, source, workspace.root)
    progress_path = f"{workspace.root}/progress.json"
    progress = _Progress.resume(
        read_metadata_file(spark, progress_path), _fingerprint_source(spark, source)
    )
    pending_stages = STAGES[progress.stages_done : STAGES.index(stop_after) + 1]
    for stage in pending_stages:
        _run_stage(spark, stage, source, workspace, progress)
        progress.stages_done += 1
        write_metadata_file(spark, progress_path, json.dumps(asdict(progress)))

    report = RunReport(
        progress.rows_loaded,
        progress.files_skipped,
        progress.months,
        progress.rows_exported,
        pending_stages,
    )
    log.info("%s", report)
    return report


@dataclass
class _Progress:
    """Pipeline progress and run statistics for one fingerprint of the drop folder."""

    fingerprint: str
    unpublished_months: list[str]
    stages_done: int = 0
    rows_loaded: int = 0
    files_skipped: int = 0
    months: int = 0
    rows_exported: int = 0

    @classmethod
    def resume(cls, progress_json: str | None, fingerprint: str) -> "_Progress":
        """Restore saved progress. If the input has changed, start over but carry forward the unpublished months."""
        try:
            saved = cls(**json.loads(progress_json or ""))
        except json.JSONDecodeError:
            return cls(fingerprint, [])
        return (
            saved
            if saved.fingerprint == fingerprint
            else cls(fingerprint, saved.unpublished_months)
        )


def _run_stage(
    spark: SparkSession,
    stage: str,
    source: str,
    workspace: Workspace,
    progress: _Progress,
) -> None:
    if stage == "ingest":
        ingest_report = ingest_trips(spark, source, workspace.raw_zone)
        progress.rows_loaded, progress.files_skipped = (
            ingest_report.rows_loaded,
            ingest_report.files_skipped,
        )
        progress.months = len(ingest_report.months)
        progress.unpublished_months = sorted(
            {*progress.unpublished_months, *ingest_report.months}
        )
    elif stage == "publish" and progress.unpublished_months:
        trips = read_month_csv(spark, workspace.raw_zone, TRIP_COLUMNS)
        publish_months(
            trips.filter(col("period").isin(progress.unpublished_months)),
            workspace.site,
        )
        progress.unpublished_months = []
    elif stage == "load":
        workspace.load_announced(spark)
    elif stage == "export":
        export_report = export_station_metrics(
            spark, workspace.table, workspace.export, include_period=True
        )
        progress.rows_exported = export_report.rows


def _fingerprint_source(spark: SparkSession, source: str) -> str:
    with scratch_scope(spark):
        listing = open_folder(spark, source, deep=False).filter(
            is_listed(col("file_path"))
        )
        return listing.agg(listing_fingerprint()).first()[0]
