"""Command-line interface: ``episurv list``, ``episurv run JOB`` and ``episurv stream TABLE``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

import yaml
from pyspark.sql import DataFrame

from episurv import streaming
from episurv.jobs import (
    archive,
    coverage,
    dashboard,
    exports,
    growth,
    ingest,
    lineages,
    merge,
    timeliness,
    validation,
    wastewater,
)
from episurv.operators.guards import DataQualityError
from episurv.plans.selection import NO_FILTER, Selection, Sites
from episurv.session import build_session
from episurv.settings import DEFAULT_SETTINGS, Settings
from episurv.sources.publication import OverlappingRunError

JOB_MODULES = (
    ingest,
    exports,
    validation,
    merge,
    archive,
    coverage,
    lineages,
    wastewater,
    growth,
    timeliness,
    dashboard,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and inspect.signature(job).parameters.keys() & {"input_dir", "input_file"}
}
LIVE_TABLES = {
    table_cls.table.name: table_cls
    for table_cls in streaming.LiveTable.__subclasses__()
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input",
        required=True,
        help="folder of the raw tables, or the file of a job that takes one",
    )
    common.add_argument(
        "--settings", help="YAML file of the settings that differ from the defaults"
    )
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day from which cases and snapshots are aged",
    )
    common.add_argument("--master", help="Spark master, if not given by spark-submit")

    parser = argparse.ArgumentParser(
        prog="episurv", description="Pathogen surveillance analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and live tables").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", parents=[common], help="run a job")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--output", help="folder for the tables and reports that the job publishes"
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new Parquet folder, not the screen",
    )
    run_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="job parameter",
    )
    filters = run_parser.add_argument_group(
        "filters", "these replace the job's default selection"
    )
    filters.add_argument("--region")
    filters.add_argument("--site", help="for the wastewater, mpox and hepatitis jobs")
    filters.add_argument("--window-days", type=int)
    filters.add_argument("--provider")
    filters.add_argument("--sequencer")
    filters.add_argument("--zip", action="append", default=[], help="may be repeated")
    filters.add_argument("--all", action="store_true", help="apply no filter")

    stream_parser = subparsers.add_parser(
        "stream", parents=[common], help="keep a live table current"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "--output", required=True, help="folder for the table and the stream's state"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="take at most this many files of a table at once",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="split the state this many ways; fixed by the first run",
    )
    return parser


def _load_settings(options: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_yaml(options.settings) if options.settings else DEFAULT_SETTINGS
    )
    return replace(settings, as_of=options.as_of or settings.as_of)


def _list(_options: argparse.Namespace) -> None:
    for title, entries in (("Jobs", JOBS), ("Live tables", LIVE_TABLES)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:32}{inspect.getdoc(entry).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    signature = inspect.signature(job)
    job_kwargs = {name: yaml.safe_load(value) for name, value in options.set}
    selection = Selection(
        options.region,
        options.window_days,
        options.provider,
        options.sequencer,
        tuple(options.zip),
    )
    if "sites" in signature.parameters or options.site is not None:
        job_kwargs["sites"], selection = Sites(options.region, options.site), replace(
            selection, region=None
        )
    if selection != NO_FILTER or (options.all and "sites" not in job_kwargs):
        job_kwargs["selection"] = selection
    if options.output:
        job_kwargs["output_dir"] = options.output
    if "settings" in signature.parameters:
        job_kwargs["settings"] = _load_settings(options)
    elif options.as_of:
        raise SystemExit(f"{options.job}: does not depend on an as-of day")
    try:
        signature.bind(None, options.input, **job_kwargs)
    except TypeError as error:
        raise SystemExit(f"{options.job}: {error}") from error

    result = job(build_session(options.master), options.input, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _stream(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    table_cls = LIVE_TABLES[options.table]
    stream_kwargs = {
        "files_per_batch": options.files_per_batch,
        "state_partitions": options.state_partitions,
    }
    live_table = table_cls(
        spark, options.input, options.output, _load_settings(options), **stream_kwargs
    )
    live_table.start(options.every).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("episurv").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataQualityError, FileNotFoundError, OverlappingRunError) as error:
        raise SystemExit(f"episurv: {error}") from error
