"""Run a job from a shell or a scheduler.

Job parameters are exposed as command-line options. Unlike in the Python API, --as-of defaults to
the current time and quality checks are strict. The exit status is 1 if a check or a fetch fails.

Credentials are read from environment variables to keep them out of process listings:

  STARMILL_API_TOKEN     sent to the API as a bearer token
  STARMILL_DB_URL        the database's JDBC URL
  STARMILL_DB_USER, STARMILL_DB_PASSWORD
"""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import SparkSession

from starmill.jobs import JOBS, Job
from starmill.plans.ingest.fetch import FetchError
from starmill.plans.quality.checks import QualityError
from starmill.schemas import TABLE_KEYS
from starmill.session import build_session
from starmill.sources.api import ApiConfig
from starmill.sources.database import Database, DatabaseTable
from starmill.sources.files import temporary_scratch
from starmill.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

# A source with this prefix refers to a database table.
DATABASE_PREFIX = "database:"

_HELP = {
    "source": f"a folder of input tables, a warehouse, or {DATABASE_PREFIX}TABLE",
    "warehouse": "the folder of the stored tables",
    "as_of": "the ISO 8601 time to run for; give a retry the same one (default: now)",
    "strict": "end with status 1 if a check fails or a feed was cut short (default: on)",
    "full_refresh": "ignore the saved watermarks",
    "feeds": "feeds to add or to move to another endpoint",
    "database": "the table to upsert into, in the database that STARMILL_DB_URL names",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    spark = build_session(f"starmill {options.job}", dict(options.conf))

    job = JOBS[options.job]
    job_kwargs = {
        param.name: _resolve_argument(param.name, options, spark)
        for param in _get_job_parameters(job)
    }
    if "warehouse" in job_kwargs and not options.warehouse:
        log.warning("no --warehouse given: this is a dry run in the scratch space")
    try:
        with temporary_scratch(spark):
            result_df = job(spark, **job_kwargs)
            if options.output:
                result_df.write.parquet(options.output)
            elif options.show:
                result_df.show(options.show, truncate=60)
    except (QualityError, FetchError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "starmill", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--output", help="a new folder that gets the result as Parquet"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    is_required = default is parameter.empty
    help_text = _HELP.get(
        name, None if is_required or default is None else "default: %(default)s"
    )

    def add_option(**overrides: object) -> None:
        kwargs = {
            "default": default,
            "required": is_required,
            "help": help_text,
            **overrides,
        }
        subparser.add_argument("--" + name.replace("_", "-"), **kwargs)

    match name:
        case "api":
            subparser.add_argument(
                "--api-url", required=True, help="the API's base address"
            )
            subparser.add_argument(
                "--connections", type=int, default=ApiConfig.connections
            )
        case "pace":
            subparser.add_argument(
                "--every", help="keep running, at an interval such as '1 minute'"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
            )
        case "as_of":
            add_option(type=_parse_timestamp, default=datetime.now(timezone.utc))
        case "strict":
            add_option(action=argparse.BooleanOptionalAction, default=True)
        case "full_refresh":
            add_option(action="store_true")
        case "feeds":
            add_option(
                type=_parse_key_value, nargs="+", default=[], metavar="NAME=ENDPOINT"
            )
        case "boundaries":
            add_option(
                type=_parse_timestamp,
                nargs="+",
                help="the fetch times at which new batches begin",
            )
        case "table":
            add_option(choices=TABLE_KEYS, metavar="TABLE", help="one of %(choices)s")
        case _:
            param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            add_option(
                type={
                    int: int,
                    date: date.fromisoformat,
                    datetime: _parse_timestamp,
                }.get(param_type, str)
            )


def _resolve_argument(
    name: str, options: argparse.Namespace, spark: SparkSession
) -> object:
    match name:
        case "api":
            token = os.environ.get("STARMILL_API_TOKEN")
            headers = {"Authorization": f"Bearer {token}"} if token else {}
            return ApiConfig(options.api_url, headers, options.connections)
        case "pace":
            return TriggerConfig(options.files_per_batch, options.every)
        case "feeds":
            return dict(options.feeds)
        case "database" if options.database:
            return _build_database_table(spark, options.database)
        case "source" if options.source.startswith(DATABASE_PREFIX):
            return _build_database_table(
                spark, options.source.removeprefix(DATABASE_PREFIX)
            )
    return getattr(options, name)


def _build_database_table(spark: SparkSession, name: str) -> DatabaseTable:
    url = os.environ.get("STARMILL_DB_URL")
    if not url:
        raise SystemExit("set STARMILL_DB_URL to the database's JDBC URL")
    credential_vars = {"user": "STARMILL_DB_USER", "password": "STARMILL_DB_PASSWORD"}
    properties = {
        key: os.environ[var]
        for key, var in credential_vars.items()
        if var in os.environ
    }
    return DatabaseTable(spark, Database(url, properties), name)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
