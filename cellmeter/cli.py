"""Command-line interface for running a configured job or a query over a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cellmeter import catalog
from cellmeter.schemas import MissingColumnsError
from cellmeter.session import build_session
from cellmeter.settings import SettingsError, assignments, load_settings, parse_value
from cellmeter.sources.store import Store
from cellmeter.usage.reports import BadRequestError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cellmeter").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (SettingsError, MissingColumnsError, BadRequestError) as error:
        raise SystemExit(f"cellmeter: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellmeter", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    key_value_kwargs = {"action": "append", "default": [], "metavar": "KEY=VALUE"}

    subparsers.add_parser("list", help="describe all jobs and queries").set_defaults(
        action=_list_catalog
    )

    run_parser = subparsers.add_parser("run", help="run a batch or streaming job")
    run_parser.add_argument("name", choices=catalog.jobs(), metavar="JOB")
    run_parser.add_argument(
        "--config", type=Path, help="TOML file with a section named after the job"
    )
    run_parser.add_argument(
        "--set", **key_value_kwargs, help="override one of the job's settings"
    )
    run_parser.set_defaults(action=_run_job)

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of input tables"
    )
    query_parser.add_argument("name", choices=catalog.queries(), metavar="QUERY")
    query_parser.add_argument(
        "data_dir", help="folder holding <table>.parquet for each input table"
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for the result; without it, show its start"
    )
    query_parser.add_argument(
        "--set", **key_value_kwargs, help="give one of the query's parameters"
    )
    query_parser.set_defaults(action=_run_query)

    obsolete_parser = subparsers.add_parser(
        "obsolete", help="list the paths that a job's tables no longer need"
    )
    obsolete_parser.add_argument(
        "output_path", help="output folder of a stopped streaming or merging job"
    )
    obsolete_parser.add_argument(
        "--keep-versions", type=int, default=100, help="versions to leave readable"
    )
    obsolete_parser.set_defaults(action=_list_obsolete_paths, name="obsolete")

    for subparser in (run_parser, query_parser, obsolete_parser):
        subparser.add_argument(
            "--conf", **key_value_kwargs, help="override a Spark setting"
        )
    return parser


def _list_catalog(_options: argparse.Namespace) -> None:
    for title, entries in (("Jobs", catalog.jobs()), ("Queries", catalog.queries())):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:34}{entry.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = catalog.jobs()[options.name]
    settings = load_settings(job.Settings, options.config, options.name, options.set)
    result = job.run(_get_session(options), settings)
    if getattr(job, "SHOWS_RESULT", False):
        for line in result.toJSON().toLocalIterator():
            print(line)


def _run_query(options: argparse.Namespace) -> None:
    query = catalog.queries()[options.name]
    parameters = _parse_query_parameters(query, options.set)
    result = query(_get_session(options), options.data_dir, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list_obsolete_paths(options: argparse.Namespace) -> None:
    for path in Store(
        _get_session(options), options.output_path, max(1, options.keep_versions)
    ).obsolete_paths():
        print(path)


def _get_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.name, assignments(options.conf))


def _parse_query_parameters(query: Callable, items: Sequence[str]) -> dict:
    """Parse ``KEY=VALUE`` items into query parameters.

    Parameters annotated as ``str`` remain strings even if they look numeric, as MSISDNs do.
    """
    declared = inspect.signature(query).parameters
    provided = assignments(items)
    if unknown := sorted(set(provided) - set(declared)):
        raise SettingsError(f"unknown parameters: {', '.join(unknown)}")
    return {
        name: text if declared[name].annotation is str else parse_value(text)
        for name, text in provided.items()
    }
