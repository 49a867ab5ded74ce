"""Command-line interface: one subcommand per query, load and stream, with its parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tenantry.catalog import LOADS, QUERIES, STREAMS
from tenantry.growth.editions import Edition
from tenantry.session import build_session
from tenantry.sources.tables import Table

_ARG_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Edition: Edition.from_json,
}

_OPTION_HELP = {
    "source": "folder of <table>.parquet, or catalog:<database>",
    "output": "folder in which the job keeps its tables",
    "delivery": "delivered file or folder",
    "arrivals": "folder with one subfolder of arriving Parquet files per table",
    "files_per_batch": "most files that one batch takes",
    "line_breaks": "quoted cells may hold line breaks",
    "view": "catalog view to point at the new table",
    "views": "three catalog views to point at the overrides, the company history and the alerts",
    "tidy_domains": "reduce hand-typed addresses to bare domains before looking them up",
    "excluded_regions": "regions that get no rows; name none to show all",
    "joint_ventures": "count sales at joint ventures and unknown locations too",
    "zone": "time zone in which the window of company-wide sales ends",
    "window_months": "months of company-wide sales",
    "filler_region": "region that gets empty rows for the filler months",
    "filler_months": "first days of the months to fill",
    "editions": 'one JSON object per edition, such as {"name": "board", "window_months": 24}',
    "old_run_at": "time of the run to compare with",
    "run_date": "last day to report",
    "desks": "desks lost within seven days that raise an alert",
    "first_run": "first day to replay",
    "last_run": "last day to replay",
    "until": "merge only what was loaded before this time",
    "stops": "arrival times at which to end one stage and begin the next",
    "model_path": "new folder in which to save the model",
    "run_at": "run time in ISO 8601, UTC unless it names an offset (default: now)",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose subcommands mirror the job signatures in :mod:`tenantry.catalog`."""
    parser = argparse.ArgumentParser(
        prog="tenantry", description="Growth metrics and company enrichment on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, target in {**QUERIES, **LOADS, **STREAMS}.items():
        description = inspect.getdoc(target).replace("%", "%%").replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_parameters(subparser, target)
        if name in STREAMS:
            subparser.add_argument(
                "--every",
                help='keep running, such as "1 minute" (default: stop once caught up)',
            )
        subparser.add_argument(
            "--save", help="also store the result as the table at this path"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name == "spark":
            continue
        option = f"--{name.replace('_', '-')}"
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if arg_type is bool:
            parser.add_argument(
                option, action="store_true", help=_OPTION_HELP.get(name)
            )
            continue
        parser.add_argument(
            option,
            type=_ARG_CONVERTERS[arg_type],
            nargs="*" if get_origin(parameter.annotation) is Sequence else None,
            required=parameter.default is parameter.empty or name == "output",
            default=datetime.now(UTC) if name == "run_at" else argparse.SUPPRESS,
            help=_OPTION_HELP.get(name),
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    result = _run_job(name, **options)
    if save_path:
        table = Table(result.sparkSession, save_path)
        table.replace(result)
        result = table.read()
    if num_rows:
        result.show(num_rows, truncate=40)


def _run_job(name: str, every: str | None = None, **options: object) -> DataFrame:
    spark = build_session(f"tenantry {name}")
    if name not in STREAMS:
        return {**QUERIES, **LOADS}[name](spark, **options)
    job = STREAMS[name](spark, **options)
    job.start(every).awaitTermination()
    return job.result()
