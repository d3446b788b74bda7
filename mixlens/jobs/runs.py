"""Jobs that compute Spark run metrics from archived event logs.

Each log file is one run. Malformed or truncated lines are skipped. If a job has duplicate start or
end events, the last one logged is used. Times are in milliseconds.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mixlens.operators import run_logs
from mixlens.sources.files import join_path
from mixlens.sources.results import publish, resolve_output
from mixlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_events(
    spark: SparkSession, input_root: str, kind: str | None = None
) -> DataFrame:
    lines = read_table(spark, input_root, "run_log_lines")
    return run_logs.parse_events(
        run_logs.prefilter_event_lines(lines, kind) if kind else lines
    )


def run_metrics(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate job time, job count, shuffle volume and task count per run.

    Returns run, total_job_time (overlapping jobs each count in full), job_count (started jobs),
    shuffled_data_mb (shuffle writes) and task_count (regardless of status). The output written to
    ``run_metrics`` also includes each run's skipped line count, and the total is logged.
    """
    output_path = join_path(
        resolve_output(spark, input_root, output_root), "run_metrics"
    )
    observation = Observation()
    totals = run_logs.aggregate_run_totals(
        run_logs.aggregate_job_totals(_read_events(spark, input_root))
    )
    observed_totals = totals.observe(observation, F.sum("skipped_lines").alias("lines"))
    published_totals = publish(observed_totals, output_path, "parquet")
    if observation.get["lines"]:
        log.warning("%d unreadable log lines skipped", observation.get["lines"])
    return published_totals.drop("skipped_lines")


def run_job_durations(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute job durations from start and end events, retaining unfinished jobs.

    Returns run, job_id, start_ms, end_ms and duration_ms, with nulls where an event is missing.
    """
    return run_logs.compute_job_durations(_read_events(spark, input_root, "Job"))


def run_busy_time(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute busy and idle time per run, counting overlapping job intervals once.

    Returns run, busy_ms (at least one active job), idle_ms (gaps between jobs) and peak_jobs.
    """
    return run_logs.compute_busy_time(_read_events(spark, input_root, "Job"))


def run_variant_comparison(spark: SparkSession, input_root: str) -> DataFrame:
    """Compare job variants by aggregating run metrics per application name.

    Returns app_name (``unknown`` for runs without one), runs, median_job_time, mean_shuffled_mb
    and mean_tasks.
    """
    return run_logs.compare_variants(_read_events(spark, input_root))


def run_stage_skew(spark: SparkSession, input_root: str) -> DataFrame:
    """Aggregate task metrics by run and stage to find stragglers and failed tasks.

    Returns run, stage_id, task_count, failed_tasks and shuffle_bytes. Also returns max_task_ms,
    median_task_ms and ``skew`` (max / median), computed over successful tasks only.
    """
    return run_logs.compute_stage_skew(_read_events(spark, input_root, "TaskEnd"))
