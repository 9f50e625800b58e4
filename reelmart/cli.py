"""Run a movie catalogue warehouse job, or predict genres from image files."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from reelmart.jobs import JOBS
from reelmart.models.poster_classifier import predict_files
from reelmart.sources.covers import CoverSource, LiveSite
from reelmart.sources.csv_files import read_csv, write_csv
from reelmart.storage.warehouse import Warehouse


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)


def live_site(name: str) -> LiveSite:
    """Create a live cover source from a ``module:name`` function that looks up the cover URL for a short ID."""
    return LiveSite(pkgutil.resolve_name(name))


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: instant,
    CoverSource: live_site,
}


def _add_job_command(subparsers, job: Callable) -> None:
    """Add a subcommand named after the job, with an option for each keyword-only parameter."""
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        job.__name__,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(job=job)
    command.add_argument("data_dir", help="folder of the raw tables")
    parameters = inspect.signature(job).parameters
    type_hints = get_type_hints(job)
    if "output" in parameters:
        command.add_argument("output", help="folder of the warehouse")
        command.add_argument(
            "--database", help="catalog database to register the tables in"
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            arg_type = (get_args(type_hints[name]) or [type_hints[name]])[0]
            nargs = "*" if get_origin(type_hints[name]) is Sequence else None
            kwargs = (
                {"action": "store_true"}
                if arg_type is bool
                else {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type), "nargs": nargs}
            )
            option = "--" + name.replace("_", "-")
            command.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        _add_job_command(subparsers, job)
    predict = subparsers.add_parser(
        "predict", help=inspect.getdoc(predict_files).splitlines()[0]
    )
    predict.set_defaults(job=predict_files)
    predict.add_argument("images", help="an image file or a folder of them")
    predict.add_argument(
        "--model", required=True, help="folder of a saved poster classifier"
    )
    for command in subparsers.choices.values():
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        command.add_argument(
            "--csv", action="store_true", help="save as header CSV instead of Parquet"
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and save or print its result."""
    arguments = vars(_build_parser().parse_args(argv))
    job, save_path, as_csv, rows_to_show = (
        arguments.pop(name) for name in ("job", "save", "csv", "show")
    )
    spark = (
        SparkSession.builder.appName(f"reelmart {job.__name__}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    if "output" in arguments:
        arguments["output"] = Warehouse(
            spark, arguments["output"], arguments.pop("database")
        )
    result = job(spark, **arguments)
    if save_path and as_csv:
        write_csv(result, save_path)
        result = read_csv(spark, save_path, result.schema)
    elif save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
