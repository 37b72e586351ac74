"""Run the jobs of a retail lakehouse. Scheduling them is left to whatever scheduler you have."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse import catalog, commands
from tillhouse.config import Deployment
from tillhouse.declarations import ConfigError
from tillhouse.functions.times import to_naive_utc
from tillhouse.plans.runs.warehouse import WAREHOUSE_LOADS
from tillhouse.reports.publishing import REPORTS
from tillhouse.session import get_session


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    command = options.pop("command")
    try:
        if "config" in options:
            spark = get_session(f"tillhouse {command.__name__}")
            options["site"] = Deployment.from_file(spark, options.pop("config"))
        result = command(**options)
    except ConfigError as error:
        parser.error(str(error))
    if result is not None:
        result.show(truncate=40)


def queries() -> None:
    """List the ready-made queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, function in catalog.get_package_queries(package).items():
            print(f"  {name:33}{_summary(function)}")


def query(name: str, data_dir: str, out: str | None) -> DataFrame | None:
    """Run a ready-made query on a folder of NAME.parquet tables."""
    rows = catalog.get_all_queries()[name](get_session(f"tillhouse {name}"), data_dir)
    return rows.write.parquet(out) if out else rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> argparse.ArgumentParser:
        summary = _summary(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_job(command: Callable, **source: object) -> argparse.ArgumentParser:
        subparser = add(command)
        subparser.add_argument("config", help="the deployment's TOML file")
        if "source" in inspect.signature(command).parameters:
            subparser.add_argument(
                "source", help="a source that the file names", **source
            )
        return subparser

    add_job(commands.nightly)
    add_job(commands.ingest)
    run = add_job(commands.run)
    load = add_job(commands.load)
    for job in (run, load):
        job.add_argument(
            "--lookback",
            type=_days,
            default=timedelta(0),
            metavar="DAYS",
            help="also read this far before the watermark, for rows that landed late",
        )
    load.add_argument(
        "--until", type=_time, metavar="TIME", help="stop at this stamp (ISO, UTC)"
    )
    for command in (
        commands.preview,
        commands.backfill,
        commands.unstamped,
        commands.release,
    ):
        add_job(command)
    add_job(commands.warehouse, choices=WAREHOUSE_LOADS)
    erase = add_job(commands.erase)
    erase.add_argument(
        "cutoff", type=date.fromisoformat, help="activity from this day on counts"
    )
    for command in (commands.gold, commands.health, commands.backlog):
        add_job(command)

    publish = add_job(commands.publish)
    publish.add_argument(
        "start", type=date.fromisoformat, help="the period's first day"
    )
    publish.add_argument("end", type=date.fromisoformat, help="the day after its last")
    publish.add_argument("--only", nargs="+", choices=REPORTS, metavar="REPORT")

    stream = add_job(commands.stream)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )

    add(queries)
    one_query = add(query)
    one_query.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    one_query.add_argument("data_dir")
    one_query.add_argument(
        "--out", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    return parser


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))
