"""Command-line interface with one subcommand per job. Results go to stdout and logs to stderr."""

import argparse
import csv
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.functions.numbers import grouped_digits
from larder.operators import dashboard, search, store_checks, synthetic
from larder.plans import backlog, backup, curation, reports, serving
from larder.plans.refresh import purge_stores, refresh_stores
from larder.queries.catalog import QUERIES
from larder.schema import DATASET_CONTAINER, DATASET_FILE
from larder.session import build_session
from larder.sources import exports
from larder.sources.csv_archive import (
    archive_from_landing,
    archive_from_paths,
    archive_from_tables,
)
from larder.sources.csv_dataset import CsvDataset
from larder.sources.landing import LandingZone, build_source_uri
from larder.sources.stores import Stores
from larder.sources.tables import read_table_stream, read_table
from larder.streaming.arrivals import UploadWatcher, make_zone_snapshot_reader
from larder.streaming.file_drops import FileWatcher
from larder.streaming.recipes import (
    CsvIngest,
    DietAverages,
    OutlierAlerts,
    ProteinLeaderboard,
)
from larder.streaming.requests import RecipeViews, SearchTraffic
from larder.streaming.running import await_all
from larder.workspace import temporary_stashes

log = logging.getLogger(__name__)

# Job name -> (job class, streaming source table, optional reader for its static data).
_STREAMING_JOBS = {
    "diet-averages": (DietAverages, "recipe_rows", None),
    "protein-board": (ProteinLeaderboard, "recipe_rows", None),
    "search-traffic": (SearchTraffic, "search_requests", None),
    "recipe-views": (
        RecipeViews,
        "lookup_requests",
        lambda *args: Stores(*args).recipes,
    ),
    "outlier-alerts": (
        OutlierAlerts,
        "upload_rows",
        partial(read_table, name="recipe_rows"),
    ),
    "csv-ingest": (
        CsvIngest,
        "csv_lines",
        lambda *args: archive_from_tables(*args).files,
    ),
}


def _print_rows(title: str, df: DataFrame) -> None:
    """Print all rows as untruncated TSV, fetching one partition at a time to the driver."""
    print(title)
    print(*df.columns, sep="\t")
    csv.writer(sys.stdout, delimiter="\t", lineterminator="\n").writerows(
        df.toLocalIterator()
    )
    print()


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Impute missing values with means, summarize each diet, and export the enriched recipes."""
    report = reports.run_analysis(spark, args.input, args.output, args.id_column)
    _print_rows("Size and gaps", report.profile)
    _print_rows("Diets", report.diets)
    _print_rows("Most protein-rich recipes", report.top_protein)
    _print_rows("Ratios of the first recipes", report.ratio_preview)


def _run_trimmed_report(spark: SparkSession, args: Namespace) -> None:
    """Drop incomplete recipes and outliers, then rank diets and cuisines."""
    report = reports.run_trimmed_report(spark, args.input, args.output, args.id_column)
    _print_rows("Loaded", report.loaded)
    _print_rows("Cleaning stages", report.audit)
    _print_rows("Diets and cuisines", report.sections.orderBy("section", "place"))


def _save_raw_report(spark: SparkSession, args: Namespace) -> None:
    """Save per-diet means of the raw landed dataset as a single JSON document."""
    zone = LandingZone(spark, args.landing)
    report_df = reports.run_raw_report(
        zone, args.container, args.file, args.output, args.run_time
    )
    print(*exports.iter_json_rows(report_df))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Upload a dataset, refresh the stores from the landing zone, or both."""
    if not (args.upload or args.run or args.dry_run):
        raise ValueError("give --upload, --run or --dry-run")
    if (args.run or args.dry_run) and not args.stores:
        raise ValueError("--run and --dry-run need --stores")
    zone = LandingZone(spark, args.landing)
    location = (args.container, args.file)
    if args.upload:
        raw_df = CsvDataset(spark, args.upload).load()
        event = zone.publish(raw_df, *location, args.run_time, order_by="row_position")
        log.info(
            "Landed %s as upload %d of %s", args.upload, event.upload_id, event.source
        )
    if args.dry_run:
        raw_df = CsvDataset(spark, zone.locate(*location)).load()
        stored_df = Stores(spark, args.stores).recipes.read()
        _print_rows(
            "A refresh would do this", store_checks.preview_refresh(raw_df, stored_df)
        )
    if args.run:
        stores = Stores(spark, args.stores)
        source = build_source_uri(*location)
        dataset_path = zone.locate(*location)
        result = refresh_stores(
            spark, dataset_path, stores, args.run_time, source, args.diets_only
        )
        print(json.dumps(result._asdict()))


def _watch_uploads(spark: SparkSession, args: Namespace) -> None:
    """Refresh both stores on each upload to the landing zone."""
    zone = LandingZone(spark, args.landing)
    stores = Stores(spark, args.stores)
    state_dir = f"{args.stores}/watcher"
    snapshot_reader = make_zone_snapshot_reader(zone)
    watcher = UploadWatcher(
        spark, snapshot_reader, state_dir, stores, args.container, args.file
    )
    watcher.start(zone.notice_stream(), args.interval).awaitTermination()


def _watch_file(spark: SparkSession, args: Namespace) -> None:
    """Refresh both stores whenever a plain file is created or overwritten in the landing zone."""
    zone = LandingZone(spark, args.landing)
    stores = Stores(spark, args.stores)
    watcher = FileWatcher(
        zone, f"{args.stores}/watcher", stores, args.container, args.file
    )
    if args.seconds:
        watcher.run(args.seconds)
    elif result := watcher.poll():
        print(json.dumps(result._asdict()))


def _process_backlog(spark: SparkSession, args: Namespace) -> None:
    """Refresh both stores from CSV files in order, rejecting invalid files individually."""
    pending = [
        backlog.PendingFile(path, path, not args.single_lines) for path in args.paths
    ]
    stores = Stores(spark, args.stores)
    state_dir = f"{args.stores}/watcher"
    _print_rows(
        "Outcomes",
        backlog.process_backlog(spark, pending, stores, state_dir, args.run_time),
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export both stores as JSON documents."""
    print(
        json.dumps(backup.export_stores(spark, Stores(spark, args.stores), args.output))
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Upsert exported documents into the stores."""
    print(
        json.dumps(backup.restore_stores(spark, args.input, Stores(spark, args.stores)))
    )


def _list_superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the stores no longer use, for a retention job to delete."""
    for store in Stores(spark, args.stores).by_name().values():
        for path in store.table.superseded_paths():
            print(path)


def _correct_diets(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of a dataset with misspelled diet labels corrected."""
    raw_df = CsvDataset(spark, args.input).load()
    _print_rows(
        "Labels",
        curation.write_corrected_diets(raw_df, args.output, "row_position").sort(
            "label"
        ),
    )


def _run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a folder."""
    job_cls, source_table, read_static = _STREAMING_JOBS[args.job]
    option = "stores" if job_cls is RecipeViews else "tables"
    if read_static and not getattr(args, option):
        raise ValueError(f"{args.job} needs --{option}")
    job = job_cls(
        read_static(spark, getattr(args, option)) if read_static else spark, args.output
    )
    await_all(
        job.start(read_table_stream(spark, args.input, source_table), args.interval)
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Print one page of matching recipes, with pagination totals, as JSON."""
    request = search.SearchParams.parse(
        args.q, args.diet_type, args.page, args.page_size
    )
    recipes = Stores(spark, args.stores).recipes.read(request.diet_type or None)
    print(serving.search_json(recipes, request))


def _show_recipe(spark: SparkSession, args: Namespace) -> None:
    """Print one recipe document as JSON."""
    print(serving.recipe_json(Stores(spark, args.stores).recipes.read(), args.id))


def _run_batch_lookups(spark: SparkSession, args: Namespace) -> None:
    """Resolve lookup requests from a Parquet table with request_id and recipe_id columns."""
    recipes = Stores(spark, args.stores).recipes.read()
    search.resolve_lookups(spark.read.parquet(args.input), recipes).write.parquet(
        args.output
    )


def _list_diets(spark: SparkSession, args: Namespace) -> None:
    """Print the stored diet documents as a JSON list."""
    print(serving.diets_json(Stores(spark, args.stores).diets.read(), args.selection))


def _show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the summary metrics and the diet table."""
    diets = Stores(spark, args.stores).diets.read()
    overview = dashboard.overview(diets)
    _print_rows(
        "Overview",
        overview.withColumn("total_recipes", grouped_digits("total_recipes")),
    )
    table = dashboard.with_bar_widths(dashboard.select_diets(diets, args.selection))
    _print_rows("Diets", table.orderBy("id"))


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the diet documents against the recipe documents."""
    stores = Stores(spark, args.stores)
    _print_rows(
        "Agreement by diet",
        store_checks.reconcile(stores.diets.read(), stores.recipes.read()),
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete stale documents that the latest refresh did not write."""
    _print_rows("Kept and deleted", purge_stores(Stores(spark, args.stores)))


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files with differing headers into one cleaned table."""
    if args.landing:
        locations = [tuple(name.split("/", 1)) for name in args.files]
        archive = archive_from_landing(LandingZone(spark, args.landing), locations)
    else:
        archive = archive_from_paths(spark, args.files)
    _print_rows(
        "Diets", curation.consolidate_archive(archive, args.output).orderBy("diet_type")
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a seeded synthetic dataset as CSV to a new path."""
    recipes = synthetic.generate_recipes(spark, args.rows_per_diet, args.seed)
    exports.write_recipes_csv(recipes.drop("sample_id"), args.output, replace=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    result = QUERIES[args.name].run(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_rows(args.name, result)


# Shared argparse definitions, keyed by the argument names used in ``_COMMANDS``.
_ARGUMENTS = {
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to write to"},
    "files": {
        "nargs": "+",
        "help": "paths, or CONTAINER/FILE names with --from-landing",
    },
    "paths": {"nargs": "+", "help": "plain CSV files, oldest first"},
    "--single-lines": {
        "action": "store_true",
        "help": "take a line break in a cell for an error",
    },
    "--seconds": {
        "type": float,
        "help": "keep watching at this interval; default: look once",
    },
    "id": {"help": "recipe id, like keto-7"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(_STREAMING_JOBS)},
    "--tables": {"help": "folder of Parquet tables, for the jobs that consult one"},
    "data_dir": {"help": "folder of Parquet tables"},
    "--output": {
        "help": "write the result as Parquet to this new path instead of showing it"
    },
    "--id-column": {
        "help": "header of a column of unique integer ids, instead of positions"
    },
    "--landing": {"required": True, "help": "root folder of the landing zone"},
    "--from-landing": {"dest": "landing", "help": "root folder of the landing zone"},
    "--container": {"default": DATASET_CONTAINER, "help": "default: %(default)s"},
    "--file": {"default": DATASET_FILE, "help": "default: %(default)s"},
    "stores": {"help": "root folder of the stores"},
    "--stores": {"help": "root folder of the stores"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run; default: now",
    },
    "--upload": {"metavar": "CSV", "help": "land this dataset"},
    "--run": {
        "action": "store_true",
        "help": "refresh the stores from the landed dataset",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "show what a refresh would do to the recipes",
    },
    "--diets-only": {"action": "store_true", "help": "leave the recipe store alone"},
    "--interval": {
        "help": "keep watching, like '1 minute'; default: catch up and stop"
    },
    "--q": {"help": "text that the name contains"},
    "--diet-type": {"help": "only this diet"},
    "--page": {"help": "default: 1"},
    "--page-size": {
        "help": f"1 to {search.MAX_PAGE_SIZE}; default: {search.DEFAULT_PAGE_SIZE}"
    },
    "--selection": {
        "default": dashboard.SHOW_ALL,
        "help": "a diet; default: %(default)s",
    },
    "--seed": {
        "type": int,
        "default": synthetic.DEFAULT_SEED,
        "help": "default: %(default)s",
    },
    "--rows-per-diet": {"type": int, "default": synthetic.MIN_ROWS_PER_DIET},
}

_LANDING_ARGUMENTS = "--landing --container --file"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "analyze": (_analyze, "input output --id-column"),
    "trimmed-report": (_run_trimmed_report, "input output --id-column"),
    "raw-report": (_save_raw_report, f"output {_LANDING_ARGUMENTS} --run-time"),
    "refresh": (
        _refresh,
        f"{_LANDING_ARGUMENTS} --stores --upload --run --dry-run --diets-only --run-time",
    ),
    "watch": (_watch_uploads, f"stores {_LANDING_ARGUMENTS} --interval"),
    "watch-file": (_watch_file, f"stores {_LANDING_ARGUMENTS} --seconds"),
    "backlog": (_process_backlog, "stores paths --single-lines --run-time"),
    "follow": (_run_streaming_job, "job input output --tables --stores --interval"),
    "search": (_search, "stores --q --diet-type --page --page-size"),
    "recipe": (_show_recipe, "stores id"),
    "lookups": (_run_batch_lookups, "stores input output"),
    "diets": (_list_diets, "stores --selection"),
    "dashboard": (_show_dashboard, "stores --selection"),
    "reconcile": (_reconcile, "stores"),
    "purge": (_purge, "stores"),
    "superseded": (_list_superseded_folders, "stores"),
    "export": (_export, "stores output"),
    "restore": (_restore, "stores input"),
    "correct-diets": (_correct_diets, "input output"),
    "consolidate": (_consolidate, "files output --from-landing"),
    "generate": (_generate, "output --seed --rows-per-diet"),
    "query": (_run_query, "name data_dir --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Recipe analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Invalid input is reported without a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with temporary_stashes(spark):
            args.handler(spark, args)
    except (FileExistsError, FileNotFoundError, LookupError, ValueError) as error:
        print(f"larder: {error}", file=sys.stderr)
        return 1
    return 0
