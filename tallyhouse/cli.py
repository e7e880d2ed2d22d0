"""Command-line interface for listing jobs and report options, and for running jobs."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.catalogue import discover_jobs
from tallyhouse.model import Model, PublishedModel
from tallyhouse.plans.reports.ad_hoc import Report, list_report_options
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import (
    CatalogWarehouse,
    FileWarehouse,
    JdbcWarehouse,
    Warehouse,
)

# Options forwarded to the job, which must accept a parameter of the same name.
_JOB_OPTIONS = ("target", "report", "every")
_CALENDAR_OPTIONS = ("first", "last", "today", "closing_day")


def _load_report_config(path: str) -> Report:
    return Report.from_settings(json.loads(Path(path).read_text("utf-8")))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    subparsers.add_parser(
        "names", help="show the measures, items and attributes of ad hoc reports"
    )
    run = subparsers.add_parser("run", help="run a job, and show or save its result")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    run.add_argument("--target", help="store that a load job writes its tables to")
    run.add_argument(
        "--report",
        type=_load_report_config,
        help="JSON file that defines an ad hoc report",
    )
    run.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    run.add_argument("--master", help="Spark master, unless spark-submit names one")

    source = run.add_argument_group("source")
    source.add_argument(
        "--source", required=True, help="a folder, a jdbc: URL, or 'catalog'"
    )
    source.add_argument("--database")
    source.add_argument("--schema")
    source.add_argument(
        "--format", default="parquet", help="format of the files in a folder"
    )
    kv_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    source.add_argument(
        "--option", metavar="NAME=VALUE", help="option for Spark's reader", **kv_kwargs
    )
    source.add_argument(
        "--split-on", metavar="TABLE=COLUMN", help="read JDBC in ranges", **kv_kwargs
    )
    source.add_argument("--model", help="store with a published model to report from")

    calendar = run.add_argument_group("calendar")
    for flag in ("--first", "--last", "--today"):
        calendar.add_argument(flag, type=date.fromisoformat, metavar="YYYY-MM-DD")
    calendar.add_argument("--closing-day", type=int, metavar="DAY")
    return parser


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    namespace = {"database": args.database, "schema": args.schema}
    if args.source == "catalog":
        return CatalogWarehouse(spark, **namespace)
    reader_options = dict(args.option)
    if args.source.startswith("jdbc:"):
        return JdbcWarehouse(
            spark, args.source, reader_options, dict(args.split_on), **namespace
        )
    return FileWarehouse(spark, args.source, args.format, reader_options, **namespace)


def _get_provided_options(
    args: argparse.Namespace, names: Sequence[str]
) -> dict[str, object]:
    return {name: value for name in names if (value := getattr(args, name)) is not None}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    match args.command:
        case "list":
            jobs = sorted(discover_jobs().items())
            _print_entries(
                {name: inspect.getdoc(job).splitlines()[0] for name, job in jobs}
            )
        case "names":
            _print_entries(
                {kind: " ".join(names) for kind, names in list_report_options().items()}
            )
        case "run":
            _run_job(parser, args)


def _print_entries(entries: Mapping[str, str]) -> None:
    print("".join(f"{name:32}{text}\n" for name, text in entries.items()), end="")


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    job_options = _get_provided_options(args, _JOB_OPTIONS)
    if unsupported := sorted(
        job_options.keys() - inspect.signature(job).parameters.keys()
    ):
        parser.error(f"{args.job} takes no --{unsupported[0]}")
    spark = build_session(args.master)
    warehouse = _warehouse(spark, args)
    model = PublishedModel(warehouse, args.model) if args.model else Model(warehouse)
    calendar = replace(model.calendar, **_get_provided_options(args, _CALENDAR_OPTIONS))
    result = job(spark, model.on(calendar), **job_options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
