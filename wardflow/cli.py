"""The command line: one command for each batch job and each streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import (
    assignments,
    dashboard,
    history_files,
    infection,
    ingest,
    integrity,
    laboratory,
    maintenance,
    people,
    predictions,
    prenatal,
    quality,
    rooms,
    stays,
    tobacco,
    warehouse,
)
from wardflow.session import get_session
from wardflow.sources.files import Folder
from wardflow.sources.inputs import read_input
from wardflow.streaming.laboratory import (
    count_results,
    ingest_result_files,
    order_drugs,
    track_latest_results,
)
from wardflow.streaming.runner import read_csv_lines_stream, read_parquet_stream
from wardflow.streaming.screening import score_questionnaires
from wardflow.streaming.wards import (
    alert_on_full_rooms,
    count_weekly_visits,
    track_recent_notes,
)

JOB_MODULES = (
    ingest,
    history_files,
    integrity,
    maintenance,
    warehouse,
    assignments,
    dashboard,
    quality,
    laboratory,
    people,
    stays,
    rooms,
    infection,
    prenatal,
    tobacco,
    predictions,
)

# Each streaming job with the input that it follows, which is None for CSV files, and the inputs that it looks up.
STREAMING_JOBS = {
    count_results: ("lab_tests", ["patients"]),
    order_drugs: ("lab_tests", ["test_catalog"]),
    track_latest_results: ("lab_tests", []),
    ingest_result_files: (None, []),
    track_recent_notes: ("patient_history", ["patients"]),
    count_weekly_visits: ("patient_history", []),
    alert_on_full_rooms: ("admissions", []),
    score_questionnaires: ("questionnaires", []),
}

OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    date: date.fromisoformat,
}


def discover_batch_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the modules that take a session, by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and name[0] != "_"
        and "spark" in inspect.signature(job).parameters
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    parser = argparse.ArgumentParser(
        "wardflow", description="Hospital and public-health analytics on PySpark."
    )
    run_command(parser, discover_batch_jobs().values(), STREAMING_JOBS, arguments)


def run_command(
    parser: argparse.ArgumentParser,
    jobs: Iterable[Callable],
    streams: Iterable[Callable] = (),
    arguments: Sequence[str] | None = None,
) -> None:
    """Give `parser` one command per job, whose options are the job's parameters, and run the one that is named."""
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command_for(job: Callable) -> argparse.ArgumentParser:
        text = inspect.getdoc(job)
        return commands.add_parser(
            job.__name__, help=text.splitlines()[0].replace("%", "%%"), description=text
        )

    for job in jobs:
        _add_batch_options(command_for(job), job)
    for job in streams:
        _add_stream_options(command_for(job), job)
    options = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    options.pop("run")(get_session(), **options)


def _add_batch_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation not in OPTION_TYPES:
            continue
        flag = f"--{name.replace('_', '-')}"
        option_type = OPTION_TYPES[parameter.annotation]
        if parameter.default is parameter.empty:
            command.add_argument(flag, type=option_type, required=True)
        else:
            command.add_argument(
                flag,
                type=option_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    command.add_argument(
        "--save",
        help="a new folder to write the whole result to, instead of showing its first rows",
    )
    command.set_defaults(run=partial(_run_batch, job))


def _add_stream_options(command: argparse.ArgumentParser, job: Callable) -> None:
    feed, lookups = STREAMING_JOBS[job]
    command.add_argument(
        "--feed-dir",
        required=True,
        help=f"the folder in which the {feed or 'CSV'} files arrive",
    )
    if lookups:
        command.add_argument(
            "--data-dir",
            required=True,
            help=f"the input folder with {' and '.join(lookups)}",
        )
    command.add_argument(
        "--output-dir",
        required=True,
        help="where the tables and the saved progress are kept",
    )
    command.add_argument(
        "--every",
        help='an interval such as "1 minute"; without one the job ends when caught up',
    )
    command.add_argument("--files-per-batch", type=int)
    command.set_defaults(run=partial(_run_stream, job))


def _run_batch(job: Callable, spark: SparkSession, save: str | None, **options) -> None:
    result = job(spark, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=60)


def _run_stream(
    job: Callable,
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    every: str | None,
    files_per_batch: int | None,
    data_dir: str | None = None,
) -> None:
    feed, lookups = STREAMING_JOBS[job]
    if feed:
        stream = read_parquet_stream(spark, feed_dir, feed, files_per_batch)
    else:
        stream = read_csv_lines_stream(spark, feed_dir, files_per_batch)
    tables = [read_input(spark, data_dir, name) for name in lookups]
    job(stream, *tables, Folder(spark, output_dir), every).awaitTermination()
