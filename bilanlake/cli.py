"""Land, load and publish company snapshots, and run reports on them."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from bilanlake.audit.loads import assess_snapshots, overview, reconcile
from bilanlake.functions.instants import resolve_batch_instant
from bilanlake.ingest.catalog import group_by_batch, filter_loadable_files
from bilanlake.ingest.landing import UnknownSource, land_sources, build_landing_report
from bilanlake.ingest.loading import bootstrap_warehouse, load_batch, build_load_report
from bilanlake.ingest.refresh import refresh
from bilanlake.jobs import Catalogue, describe, find_jobs, find_reports
from bilanlake.maintenance.retention import apply_retention, reclaim
from bilanlake.maintenance.sharing import SharedTables
from bilanlake.plans.publishing import (
    COMPANIES_VIEW,
    MART_VIEW,
    STATEMENTS_VIEW,
    attach_published_views,
    publish,
)
from bilanlake.plans.snapshots import UnknownSnapshot
from bilanlake.schemas import SNAPSHOT, SOURCES
from bilanlake.session import open_session
from bilanlake.settings import Settings, read_settings
from bilanlake.sources.landing_zone import LandingZone
from bilanlake.sources.location import Location
from bilanlake.sources.warehouse import Warehouse
from bilanlake.streaming.ingest import IngestIncomplete, ingest_new_batches

log = logging.getLogger(__name__)


class CommandFailed(RuntimeError):
    """Raised when a command reports a failure."""


class Commands:
    """CLI subcommands, one per method. Each method's docstring is used as its help text."""

    def __init__(self, options: Namespace):
        self.options = options

    def refresh(self) -> None:
        """Land a batch, load it and publish the views."""
        report = refresh(
            self._zone,
            self._warehouse,
            self._settings.sources,
            batch=self.options.at,
            only=self.options.source,
            snapshot=self.options.snapshot,
            skip_landing=self.options.skip_landing,
            skip_load=self.options.skip_load,
            to_parquet=self._settings.land_as_parquet,
            shared=self._shared if self._settings.share_tables else None,
        )
        rejected_by_source = {
            landing.source: landing.lines_rejected for landing in report.landings
        }
        for load in report.load.sources if report.load else ():
            rejected_count = rejected_by_source.get(load.source, 0)
            print(
                f"{load.source}: {load.rows_loaded} rows loaded, {rejected_count} lines rejected"
            )
        for stage, status in report.stages.items():
            print(f"{stage}: {status}")
        if not report.succeeded:
            raise CommandFailed("Nothing was published")

    def land(self) -> None:
        """Land the active sources as a new batch."""
        landings = land_sources(
            self._zone,
            self._settings.sources,
            resolve_batch_instant(self.options.at),
            only=self.options.source,
            to_parquet=self._settings.land_as_parquet,
        )
        build_landing_report(self._zone, landings).show(len(landings), truncate=False)
        if not landings or not all(landing.succeeded for landing in landings):
            raise CommandFailed("The batch is incomplete")

    def load(self) -> None:
        """Load a landed batch into the history, by default the newest."""
        result = load_batch(
            self._zone,
            self._warehouse,
            batch_id=self.options.batch,
            date=self.options.date,
            only=self.options.source,
        )
        build_load_report(self._warehouse, result).show(
            len(result.sources) + 1, truncate=False
        )
        if not result.succeeded:
            raise CommandFailed("The load is incomplete")

    def ingest(self) -> None:
        """Load every snapshot that has landed since the last ingest."""
        ingest_new_batches(self._zone, self._warehouse)

    def adopt(self) -> None:
        """Bootstrap the warehouse from a data folder's history tables, without copying them."""
        bootstrap_warehouse(self._warehouse, self.options.data_dir)

    def publish(self) -> None:
        """Pin the views to a snapshot, by default the latest."""
        sharing_enabled = self._settings.share_tables
        if sharing_enabled:
            self._shared.update_histories()
        publication = publish(
            self._warehouse,
            self.options.snapshot,
            strict=self.options.strict,
            all_history=self.options.all_history,
            store=self._shared.store_views if sharing_enabled else None,
        )
        print(f"published: {publication.snapshot or 'all history'}")

    def batches(self) -> None:
        """List the landed batches, newest first."""
        files_df = filter_loadable_files(self._zone.scan(self.options.month))
        self._deliver(group_by_batch(files_df).orderBy("recency"))

    def snapshots(self) -> None:
        """List the loaded snapshots, newest first, and flag load anomalies."""
        self._deliver(
            assess_snapshots(self._histories()).orderBy(desc(SNAPSHOT), "source")
        )

    def overview(self) -> None:
        """Count landed files, history rows and mart rows."""
        self._deliver(overview(self._zone.scan(), *self._histories().values()))

    def reconcile(self) -> None:
        """Compare the landed batches with the loaded ones."""
        batches_df = reconcile(self._zone.scan(), self._histories())
        self._deliver(batches_df.orderBy(desc("batch_id"), "source"))

    def sql(self) -> None:
        """Query the published views and the history tables."""
        attach_published_views(self._warehouse)
        naming = self._settings.naming
        for source, history_df in self._histories().items():
            view_name = naming.history_table.format(source=source)
            naming.stored(history_df).createOrReplaceTempView(view_name)
        self._deliver(self._spark.sql(self.options.query))

    def export(self) -> None:
        """Export the history tables and published views to stable paths for external tools."""
        attach_published_views(self._warehouse, self._shared.store_views)
        self._shared.update_histories()
        for source in SOURCES:
            print(f"{source}: {self._shared.history(source).uri}")
        for view in (STATEMENTS_VIEW, COMPANIES_VIEW, MART_VIEW):
            print(f"{view}: {self._shared.published(view).uri}")

    def retain(self) -> None:
        """Apply the retention policy to each history table and store the result."""
        keep_all = self._settings.keep_all_versions
        for source, history_df in self._histories().items():
            table = apply_retention(
                self._warehouse, source, history_df, keep_all=keep_all
            )
            print(f"{source}: {table.current_folder().uri}")

    def reclaim(self) -> None:
        """Prune the live history tables by retention policy and list the folders safe to delete."""
        reclaimed = reclaim(self._warehouse, keep_all=self._settings.keep_all_versions)
        self._deliver(reclaimed.counts.orderBy("table_name", SNAPSHOT))
        for folder in reclaimed.leftovers:
            print(f"superseded: {folder}")

    def reports(self) -> None:
        """List the reports on the published mart."""
        print(describe(find_reports()))

    def report(self) -> None:
        """Run a report on the published mart."""
        report = self._named(find_reports())
        attach_published_views(self._warehouse)
        self._deliver(report(self._spark.table(MART_VIEW)))

    def jobs(self) -> None:
        """List the jobs that run on a data folder."""
        print(describe(find_jobs()))

    def run(self) -> None:
        """Run a job on a data folder."""
        job = self._named(find_jobs())
        options = self.options
        optional_args = {
            "work_dir": options.work_dir,
            "batch": options.at,
            "requested": options.snapshot,
        }
        provided_args = {
            name: value for name, value in optional_args.items() if value is not None
        }
        job_params = inspect.signature(job).parameters.keys()
        if unsupported_args := provided_args.keys() - job_params:
            raise CommandFailed(
                f"{options.name} takes no {' or '.join(sorted(unsupported_args))}"
            )
        all_defaults = {"batch": resolve_batch_instant(), "requested": None}
        defaults = {
            name: value for name, value in all_defaults.items() if name in job_params
        }
        self._deliver(job(self._spark, options.data_dir, **defaults | provided_args))

    def _named(self, registry: Catalogue) -> Callable[..., DataFrame]:
        if self.options.name not in registry:
            raise CommandFailed(
                f"{self.options.name!r} is none of: {', '.join(registry)}"
            )
        return registry[self.options.name]

    def _deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=False)

    def _histories(self) -> dict[str, DataFrame]:
        return {source: self._warehouse.history(source).read() for source in SOURCES}

    @cached_property
    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or open_session()

    @cached_property
    def _settings(self) -> Settings:
        return read_settings(self.options.settings)

    @cached_property
    def _zone(self) -> LandingZone:
        root = self._settings.landing
        return LandingZone(Location(self._spark, root), self._settings.raw_folder)

    @cached_property
    def _warehouse(self) -> Warehouse:
        root = self._settings.warehouse
        return Warehouse(Location(self._spark, root), self._settings.naming)

    @cached_property
    def _shared(self) -> SharedTables:
        return SharedTables(self._warehouse, self._settings.export_columns)


ARGUMENTS = {
    "name": {"help": "a name from the list of reports or of jobs"},
    "data_dir": {"help": "a folder of <table>.parquet files or folders"},
    "query": {"help": "Spark SQL"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the batch's ISO 8601 instant; default now",
    },
    "--source": {"help": "only this source"},
    "--snapshot": {
        "help": "the ISO 8601 instant to pin the views to; UTC unless it has a zone"
    },
    "--skip-landing": {
        "action": "store_true",
        "help": "load the newest landed batch instead",
    },
    "--skip-load": {"action": "store_true", "help": "publish the history as it is"},
    "--batch": {"help": "a batch id, yyyy-MM-dd_HH-mm-ss"},
    "--date": {"help": "the newest batch of this day or month"},
    "--month": {"help": "only the folder of this month, yyyy-MM"},
    "--strict": {
        "action": "store_true",
        "help": "fail rather than fall back to the latest",
    },
    "--all-history": {
        "action": "store_true",
        "help": "show every record's newest valid version",
    },
    "--work-dir": {
        "help": "where the job keeps its tables; default a new shared folder"
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print otherwise"},
}

_RESULT = ("--output", "--rows")
COMMANDS: dict[Callable[[Commands], None], Sequence[str]] = {
    Commands.refresh: (
        "--at",
        "--source",
        "--snapshot",
        "--skip-landing",
        "--skip-load",
    ),
    Commands.land: ("--at", "--source"),
    Commands.load: ("--batch", "--date", "--source"),
    Commands.ingest: (),
    Commands.adopt: ("data_dir",),
    Commands.publish: ("--snapshot", "--strict", "--all-history"),
    Commands.batches: ("--month", *_RESULT),
    Commands.snapshots: _RESULT,
    Commands.overview: _RESULT,
    Commands.reconcile: _RESULT,
    Commands.sql: ("query", *_RESULT),
    Commands.export: (),
    Commands.retain: (),
    Commands.reclaim: _RESULT,
    Commands.reports: (),
    Commands.report: ("name", *_RESULT),
    Commands.jobs: (),
    Commands.run: ("name", "data_dir", "--work-dir", "--at", "--snapshot", *_RESULT),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only if it fully succeeded."""
    parser = argparse.ArgumentParser(prog="bilanlake", description=__doc__)
    parser.add_argument(
        "--settings", default="bilanlake.toml", help="default: %(default)s"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(Commands(options))
    except (
        CommandFailed,
        IngestIncomplete,
        UnknownSnapshot,
        UnknownSource,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
