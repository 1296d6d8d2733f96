"""The command line: ``python -m tillhouse <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.jobs import Job, discover_jobs, get_job_options
from tillhouse.maintenance.partitions import build_partition_inventory
from tillhouse.modelling.dimensions import deduplicate_catalogue
from tillhouse.modelling.star import read_star
from tillhouse.plans.csv_loads import (
    CSV_POLICY,
    load_csv_files,
    rebuild_from_csv,
    ingest_csv_inputs,
)
from tillhouse.plans.daily import DailyRun
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.metrics import ALERT_THRESHOLD
from tillhouse.session import build_session
from tillhouse.sources.inputs import read_inputs
from tillhouse.storage.staging import stage

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, by default that of the process."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if args.command is None:
        for name, job in discover_jobs().items():
            print(
                f"{name}: {job.__doc__.splitlines()[0]}",
                *(f"[{option}]" for option in get_job_options(job)),
            )
    else:
        args.command(build_session(), args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new orders of a folder of CSV files, and show revenue by category."""
    load_csv_files(spark, args.input_dir, args.warehouse_dir).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the facts from a folder of CSV files, and show their partitions."""
    warehouse = rebuild_from_csv(spark, args.input_dir, args.warehouse_dir)
    build_partition_inventory(warehouse.facts.table).drop("layer").orderBy(
        "year", "month"
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from the stored_* tables of a data folder."""
    Warehouse(spark, args.warehouse_dir).adopt(read_star(spark, args.data_dir))


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do the scheduled run, with quality metrics and customer history, on the new orders of a folder."""
    run = DailyRun(
        Warehouse(spark, args.warehouse_dir), args.date, args.threshold, args.retries
    )
    if args.csv:
        replace(run, policy=CSV_POLICY).run(
            *ingest_csv_inputs(run.warehouse, args.input_dir)
        )
    else:
        orders, products = read_inputs(
            spark, args.input_dir, "raw_orders", "raw_products"
        )
        run.run(orders, stage(deduplicate_catalogue(products)))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder, and show or save its result."""
    job = discover_jobs()[args.job]
    result = job(spark, args.data_dir, **_parse_job_arguments(job, args.arguments))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs as keyword arguments, each value of the type of its default."""
    defaults, arguments = get_job_options(job), {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in defaults or not value:
            raise SystemExit(
                f"cannot use {assignment!r}; {job.__name__} takes: {', '.join(defaults) or 'nothing'}"
            )
        arguments[name] = (
            value if defaults[name] is None else type(defaults[name])(value)
        )
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on PySpark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, argparse.Namespace], None], *folders: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(folder)
        return options

    add(_load, "input_dir", "warehouse_dir")
    add(_rebuild, "input_dir", "warehouse_dir")
    add(_adopt, "data_dir", "warehouse_dir")
    daily = add(_daily, "input_dir", "warehouse_dir")
    daily.add_argument(
        "--csv",
        action="store_true",
        help="read CSV files instead of the raw_* Parquet feeds",
    )
    daily.add_argument(
        "--retries",
        type=int,
        default=DailyRun.retries,
        help="further attempts at a failed stage",
    )
    daily.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="the run date; default today",
    )
    daily.add_argument(
        "--threshold",
        type=float,
        default=ALERT_THRESHOLD,
        help="alert above this rejection rate",
    )
    run = add(_run)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name that the jobs command lists",
    )
    run.add_argument("data_dir")
    run.add_argument(
        "arguments",
        nargs="*",
        metavar="NAME=VALUE",
        help="an option of the job, such as output_dir",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    return parser
