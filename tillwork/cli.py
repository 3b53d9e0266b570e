"""Command-line interface: `python -m tillwork <job> <source> [options]`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwork.errors import TillworkError
from tillwork.jobs import Job, all_jobs
from tillwork.model import MODEL
from tillwork.plans.upkeep.loading import dataset_status, open_dataset
from tillwork.runtime import build_session
from tillwork.sources.dataset import DataSet, is_folder, open_stored_dataset
from tillwork.streaming.runner import TriggerConfig

# argparse settings for each job parameter type. Types not listed here are parsed as JSON.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    DataFrame: {"metavar": "PARQUET"},
    TriggerConfig: {
        "type": lambda text: TriggerConfig(**json.loads(text)),
        "metavar": "JSON",
    },
}

_HELP = {
    "dataset": "the data set to change; without one, the job is a trial",
    "pace": 'such as {"files_per_batch": 10, "interval": "1 minute"}; by default, catch up and stop',
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the named job on the source, print or write its result, and return the exit code."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, source, output_path, num_rows = (
        options.pop(key) for key in ("job", "source", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwork").setLevel(logging.INFO)
    try:
        result_df = _run_job(
            build_session(f"tillwork {job_name}"), jobs[job_name], source, options
        )
    except (TillworkError, AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
    return 0


def _run_job(spark: SparkSession, job: Job, source: str, options: dict) -> DataFrame:
    if is_folder(source) and job is not dataset_status:
        source_dataset = open_stored_dataset(spark, source)
        # Skip the required-table check for folders of feeds or database files, which contain no tables,
        # and for the inbox of an already initialised dataset, which doesn't need any.
        is_inbox = "dataset" in options and DataSet(spark, options["dataset"]).version
        if source_dataset.version or (
            any(map(source_dataset.holds, MODEL)) and not is_inbox
        ):
            open_dataset(spark, source)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    return job(spark, source, **options)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwork", description="Run a job on an export or a data set."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="the folder to read, or catalog:<database>"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if there is no --output"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    required = parameter.default is parameter.empty
    help_text = _HELP.get(parameter.name, f"default: {parameter.default}")
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else help_text.replace("%", "%%"),
        **_ARGPARSE_KWARGS_BY_TYPE.get(
            param_type, {"type": json.loads, "metavar": "JSON"}
        ),
    )
