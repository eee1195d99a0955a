"""Command-line interface: one subcommand per job, with an option for each job parameter."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.catalog import JOBS, Jobs
from shelfcast.session import build_session
from shelfcast.sources.csv_files import plain_csv_errors
from shelfcast.sources.files import write_table
from shelfcast.sources.outputs import Output
from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.tables import check_parquet_columns
from shelfcast.streaming.feeds import read_parquet_stream
from shelfcast.streaming.sinks import Sink

# Tree hyperparameters that a job accepts through ``tuning``.
_HYPERPARAMETER_TYPES = {
    "learning_rate": float,
    "max_leaves": int,
    "feature_share": float,
    "seed": int,
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    parser.add_argument(
        "--output-dir",
        required=bool(required & {"output_dir", "sink"}),
        help="where the job's outputs and its result are stored",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    for name, param in parameters.items():
        flag, default = _to_cli_flag(name), param.default
        if name == "data_dir":
            parser.add_argument(
                flag, required=True, help="the folder of the input tables"
            )
        elif name in TABLE_SCHEMAS:
            parser.add_argument(
                "--feed-dir", required=True, help=f"where {name} files arrive"
            )
            parser.add_argument(
                "--interval", help="keep running, with a batch every '5 minutes'"
            )
        elif name == "rounds":
            parser.add_argument(flag, type=int, help="how many trees to grow")
        elif name == "tuning":
            for key, arg_type in _HYPERPARAMETER_TYPES.items():
                parser.add_argument(
                    _to_cli_flag(key), type=arg_type, default=argparse.SUPPRESS
                )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, int | float):
            help_text = f"default: {default}"
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def run_job(
    spark: SparkSession, options: argparse.Namespace, jobs: Jobs = JOBS
) -> DataFrame:
    """Run the selected job. Batch results are also written to the output directory, if set."""
    job = jobs[options.job]
    parameters = inspect.signature(job).parameters
    arguments = vars(options) | {"spark": spark}
    if "data_dir" in parameters:
        check_parquet_columns(spark, options.data_dir)
    if "sink" in parameters:
        (table,) = parameters.keys() & TABLE_SCHEMAS.keys()
        arguments[table] = read_parquet_stream(spark, options.feed_dir, table)
        arguments["sink"] = Sink(
            f"{options.output_dir}/{options.job}", options.interval
        )
    result = job(
        **{
            name: arguments[name]
            for name in (*parameters, *_HYPERPARAMETER_TYPES)
            if name in arguments
        }
    )
    if "sink" in parameters or not options.output_dir:
        return result
    with Output(
        spark, f"{options.output_dir}/results/{options.job}"
    ).publish() as result_dir:
        return write_table(result, f"{result_dir}/rows")


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job, print the first rows of its result, and return the exit code."""
    options = build_parser(jobs).parse_args(argv)
    spark = build_session(f"shelfcast {options.job}")
    try:
        with plain_csv_errors(), scratch_scope(spark):
            run_job(spark, options, jobs).show(options.show, truncate=40)
    except (FileNotFoundError, ValueError) as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0
