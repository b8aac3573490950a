"""Build and query a procurement warehouse."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import AnalysisException

from tallyard.errors import data_errors
from tallyard.functions.parsing import STANDARD_FORMATS, Formats
from tallyard.plans.cleaning import CleaningRules
from tallyard.plans.controls import refresh_totals
from tallyard.plans.refresh import refresh, resume
from tallyard.registry import JOB_PACKAGES, get_all_jobs, get_package_jobs
from tallyard.session import build_session
from tallyard.storage.warehouse import Warehouse
from tallyard.synthetic.dataset import Sizes, check_dataset, write_dataset
from tallyard.synthetic.scenario import DEFAULT_SCENARIO, Scenario

# The options of `run`, each handed to the job's parameter of the same name.
JOB_CLI_OPTIONS = {
    "out_dir": (
        str,
        "where the job stores its tables; without it they last only as long as the run",
    ),
    "since": (date.fromisoformat, "the first day reported"),
    "as_of": (date.fromisoformat, "the last day reported"),
    "cutoff": (
        date.fromisoformat,
        "a model learns from what precedes this day and predicts from it on",
    ),
    "approval_limit": (int, "the order value from which approval is needed"),
    "every": (
        str,
        "keep a stream running, with a batch per interval such as '1 minute'",
    ),
}


def _generate(args: Namespace) -> None:
    """Write five related synthetic CSV extracts."""
    spark = build_session()
    sizes = Sizes(**{name: getattr(args, name) for name in asdict(Sizes())})
    write_dataset(
        spark, args.extracts, sizes, Scenario(args.seed, args.as_of, args.months)
    )
    check_dataset(spark, args.extracts).show()


def _refresh(args: Namespace) -> None:
    """Rebuild staging, the cleaned layer and the marts from a folder of CSV extracts."""
    warehouse = Warehouse(build_session(), args.warehouse)
    formats = Formats(
        **{name: getattr(args, name) for name in asdict(STANDARD_FORMATS)}
    )
    rules = CleaningRules(
        multiply_lines=not args.count_lines_once,
        fill_defaults=args.fill_defaults,
        formats=formats,
    )
    refresh(
        warehouse, args.extracts, args.delimiter, args.encoding, rules, args.stop_after
    )
    refresh_totals(warehouse).orderBy("layer", "table_name").show(truncate=False)


def _resume(args: Namespace) -> None:
    """Finish the latest refresh from its first unfinished step."""
    warehouse = Warehouse(build_session(), args.warehouse)
    resume(warehouse)
    refresh_totals(warehouse).orderBy("layer", "table_name").show(truncate=False)


def _sql(args: Namespace) -> None:
    """Query a warehouse's tables, such as dds.po_lines or dm.dm_q1_supplier_delay, in Spark SQL."""
    spark = build_session()
    Warehouse(spark, args.warehouse).register(follow=False)
    spark.sql(args.query).show(args.rows, truncate=False)


def _jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for package in JOB_PACKAGES:
        print(package)
        for name, job in get_package_jobs(package).items():
            print(f"  {name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run one job over a warehouse or a folder of raw Parquet tables."""
    job = get_all_jobs()[args.job]
    options = {
        name: value
        for name in JOB_CLI_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unknown := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        raise ValueError(f"{args.job} does not take {', '.join(unknown)}")
    result = job(build_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyard", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler, *positionals: str) -> ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.set_defaults(handler=handler)
        for name in positionals:
            added.add_argument(name)
        return added

    generating = command(_generate, "extracts")
    for name, rows in asdict(Sizes()).items():
        generating.add_argument(
            f"--{name}",
            type=int,
            default=rows,
            help="rows to make (default: %(default)s)",
        )
    generating.add_argument(
        "--months",
        type=int,
        default=DEFAULT_SCENARIO.months,
        help="length of the history",
    )
    generating.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_SCENARIO.as_of,
        help="its last day",
    )
    generating.add_argument("--seed", type=int, default=DEFAULT_SCENARIO.seed)

    refreshing = command(_refresh, "extracts", "warehouse")
    refreshing.add_argument("--delimiter", default=",")
    refreshing.add_argument("--encoding", default="utf-8")
    for name, default in asdict(STANDARD_FORMATS).items():
        refreshing.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="(default: '%(default)s')",
        )
    refreshing.add_argument(
        "--count-lines-once",
        action="store_true",
        help="repeated contracts multiply no line",
    )
    refreshing.add_argument(
        "--fill-defaults",
        action="store_true",
        help="fill missing lead times and reject flags",
    )
    refreshing.add_argument("--stop-after", choices=("stg", "dds", "dm"), default="dm")

    command(_resume, "warehouse")
    command(_jobs)
    querying = command(_sql, "warehouse", "query")

    running = command(_run)
    running.add_argument("job", choices=get_all_jobs(), metavar="job")
    running.add_argument("data_dir")
    running.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    for name, (kind, description) in JOB_CLI_OPTIONS.items():
        running.add_argument(f"--{name.replace('_', '-')}", type=kind, help=description)

    for showing in (querying, running):
        showing.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if the data or the arguments are at fault."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    try:
        with data_errors():
            args.handler(args)
    except (ValueError, LookupError, FileExistsError, AnalysisException) as error:
        print(f"tallyard: {error}", file=sys.stderr)
        return 1
    return 0
