"""Command-line interface: ``python -m mixlens JOB INPUT_ROOT OUTPUT_ROOT [--option value ...]``."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from mixlens.jobs import (
    averages,
    csv_files,
    graphs,
    ingest,
    maintenance,
    playlists,
    predictions,
    quality,
    runs,
    similarity,
    updates,
    variants,
)
from mixlens.operators.target import COUNTING_METHODS, DEFAULT_TARGET
from mixlens.session import create_session_builder
from mixlens.sources.files import join_path
from mixlens.sources.results import RESULT_FORMATS, resolve_output, write_result
from mixlens.streaming import arrivals, feeds

log = logging.getLogger(__name__)

JOB_MODULES = (
    ingest,
    csv_files,
    averages,
    similarity,
    variants,
    runs,
    updates,
    maintenance,
    quality,
    playlists,
    graphs,
    predictions,
    arrivals,
    feeds,
)
_CHOICES = {"counting": COUNTING_METHODS, "result_format": RESULT_FORMATS}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions requiring exactly ``spark`` and ``input_root``, keyed by name."""
    jobs_by_name = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "input_root"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI flag for each of the job's optional parameters."""
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name in ("spark", "input_root", "output_root"):
            continue
        flag = "--" + name.replace("_", "-")
        if parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            subparser.add_argument(
                flag,
                type=arg_type,
                choices=_CHOICES.get(name),
                default=parameter.default,
                help="default: %(default)s",
            )
    if "output_root" not in parameters:
        subparser.add_argument(
            "--result-format", choices=RESULT_FORMATS, default="parquet"
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="mixlens", description="Playlist analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input_root", help="folder or object-store URI to read")
        subparser.add_argument(
            "output_root", help="a different folder or URI to write to"
        )
        return subparser

    numbered_jobs = variants.NUMBERED_JOBS if variants in modules else {}
    for number, (analysis, variant) in numbered_jobs.items():
        subparser = add_command(
            str(number), f"Compute {analysis} by {variant} from raw CSV files."
        )
        subparser.add_argument("--target", default=DEFAULT_TARGET)
    for name, job in discover_jobs(modules).items():
        _add_options(add_command(name, inspect.getdoc(job).replace("``", "")), job)
    return parser


def run_job(
    spark: SparkSession, job: Callable, input_root: str, output_root: str, **options
) -> None:
    """Run a job. If it takes no ``output_root``, write its result to a directory named after it."""
    if "output_root" in inspect.signature(job).parameters:
        job(spark, input_root, output_root, **options)
    else:
        output_dir = join_path(
            resolve_output(spark, input_root, output_root), job.__name__
        )
        result_format = options.pop("result_format", "parquet")
        write_result(job(spark, input_root, **options), output_dir, result_format)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments, run the selected job and log its duration."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = create_session_builder(f"mixlens {job_name}").getOrCreate()
    start_time = time.perf_counter()
    if job_name.isdigit():
        roots = options.pop("input_root"), options.pop("output_root")
        variants.run_numbered_jobs(spark, *roots, [int(job_name)], **options)
    else:
        run_job(spark, discover_jobs(modules)[job_name], **options)
    log.info("Job %s took %.1f seconds", job_name, time.perf_counter() - start_time)
