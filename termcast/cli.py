"""Command-line interface: `python -m termcast JOB --data DIR [--work DIR] [--set NAME=VALUE ...]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from termcast import jobs
from termcast.models.settings import TrainingSettings, TreeSettings
from termcast.runtime import build_session
from termcast.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    try:
        options = dict(_parse_job_option(job, option) for option in args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        result = job(spark, args.data, args.work, **options)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}"
        for name in jobs.__all__
    ]
    parser = argparse.ArgumentParser(
        prog="termcast",
        description="Run one enrolment job on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of input tables, each called NAME.parquet"
    )
    parser.add_argument(
        "--work",
        help="folder for tables and models; by default a new one below spark.checkpoint.dir",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to show",
    )
    parser.add_argument(
        "--master", help="the Spark master, when not running under spark-submit"
    )
    return parser


def _parse_job_option(job: Callable, option: str) -> tuple[str, Any]:
    """Parse NAME=VALUE into a keyword argument for `job`. String options are used as is; others are parsed as JSON."""
    name, _, raw_value = option.partition("=")
    keyword_params = {
        key: p
        for key, p in inspect.signature(job).parameters.items()
        if p.kind is p.KEYWORD_ONLY
    }
    if name not in keyword_params:
        raise ValueError(
            f"{job.__name__} has no option {name!r}; it has: {', '.join(keyword_params) or 'none'}"
        )
    param_type = keyword_params[name].annotation
    if param_type in (str, str | None):
        return name, raw_value
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError as error:
        raise ValueError(f"the value of {name} is not JSON: {raw_value!r}") from error
    if param_type is TrainingSettings:
        return name, TrainingSettings.with_changes(value)
    if param_type == Sequence[TreeSettings]:
        return name, [TreeSettings(**item) for item in value]
    return name, value
