"""Compute metrics for Spark runs from their event logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    when,
)

from mixlens.functions.json_documents import with_parsed_json
from mixlens.plans.ranking import compute_group_medians, with_running_total
from mixlens.plans.staging import stage
from mixlens.plans.tiles import explode_range
from mixlens.schemas import LOG_EVENT

BYTES_PER_MB = 1024 * 1024
HOUR_MS = 3_600_000
# Maps each job timestamp column to the column holding the line number where it was last logged.
_JOB_TIMES = {"start_ms": "start_line", "end_ms": "end_line"}


def prefilter_event_lines(log_lines: DataFrame, event_prefix: str) -> DataFrame:
    """Keep lines that could be events whose name starts with ``SparkListener<event_prefix>``.

    A substring search is much cheaper than JSON parsing. Lines with a Unicode escape are also
    kept, because the event name itself could be escaped.
    """
    line = col("line")
    return log_lines.filter(
        line.contains(f"SparkListener{event_prefix}") | line.contains("\\u")
    )


def parse_events(log_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each log line into a flat row, with nulls in the columns that do not apply."""
    event = col("event")

    def is_event_type(event_type: str) -> Column:
        return event["Event"].eqNullSafe(f"SparkListener{event_type}")

    start = when(
        is_event_type("JobStart") & event["Job ID"].isNotNull(),
        event["Submission Time"],
    )
    end = when(
        is_event_type("JobEnd") & event["Job ID"].isNotNull(), event["Completion Time"]
    )
    is_task = is_event_type("TaskEnd")
    succeeded = is_task & event["Task End Reason"]["Reason"].eqNullSafe("Success")
    task_info = event["Task Info"]
    shuffle_bytes = event["Task Metrics"]["Shuffle Write Metrics"][
        "Shuffle Bytes Written"
    ]
    return with_parsed_json(log_lines, col("line"), LOG_EVENT, "event").select(
        col("log_file").alias("run"),
        *extra_cols,
        "line_no",
        (event.isNull() & col("line").isNotNull()).alias("skipped"),
        when(is_event_type("ApplicationStart"), col("line_no")).alias("app_line"),
        event["App Name"].alias("app_name"),
        when(coalesce(start, end).isNotNull(), event["Job ID"]).alias("job_id"),
        start.alias("start_ms"),
        end.alias("end_ms"),
        is_task.alias("is_task"),
        succeeded.alias("succeeded"),
        when(is_task, event["Stage ID"]).alias("stage_id"),
        when(succeeded, task_info["Finish Time"] - task_info["Launch Time"]).alias(
            "task_ms"
        ),
        when(is_task, task_info["Launch Time"]).alias("launch_ms"),
        when(is_task, task_info["Finish Time"]).alias("finish_ms"),
        coalesce(when(is_task, shuffle_bytes), lit(0)).alias("shuffle_bytes"),
    )


def _last_logged(time: str) -> Column:
    return max_by(time, when(col(time).isNotNull(), col("line_no"))).alias(time)


def aggregate_job_totals(
    events: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate events by (run, job_id). Non-job lines are grouped under a null job_id."""
    return events.groupBy("run", *within, "job_id").agg(
        *map(_last_logged, _JOB_TIMES),
        count_if("is_task").alias("tasks"),
        F.sum("shuffle_bytes").alias("shuffle_bytes"),
        count_if("skipped").alias("skipped_lines"),
        *extra_aggs,
    )


def aggregate_job_totals_by_part(events: DataFrame) -> DataFrame:
    """Aggregate job totals per log ``part``, including the line number of each timestamp."""
    line_aggs = (
        F.max(when(col(time_col).isNotNull(), col("line_no")))
        .cast("decimal(38, 0)")
        .alias(line_col)
        for time_col, line_col in _JOB_TIMES.items()
    )
    return aggregate_job_totals(events, *line_aggs, within=["part"])


def merge_job_totals(part_totals: DataFrame) -> DataFrame:
    """Merge the output of ``aggregate_job_totals_by_part`` into job totals for whole logs."""
    return part_totals.groupBy("run", "job_id").agg(
        *(
            max_by(time_col, line_col).alias(time_col)
            for time_col, line_col in _JOB_TIMES.items()
        ),
        *(
            F.sum(name).alias(name)
            for name in ("tasks", "shuffle_bytes", "skipped_lines")
        ),
    )


def aggregate_run_totals(job_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up job totals by run: job time, shuffle volume and job, task and skipped line counts."""
    return job_totals.groupBy("run").agg(
        coalesce(F.sum(col("end_ms") - col("start_ms")), lit(0)).alias(
            "total_job_time"
        ),
        count("start_ms").alias("job_count"),
        (F.sum("shuffle_bytes") / BYTES_PER_MB).alias("shuffled_data_mb"),
        F.sum("tasks").alias("task_count"),
        F.sum("skipped_lines").alias("skipped_lines"),
        *extra_aggs,
    )


def compute_job_durations(events: DataFrame) -> DataFrame:
    """Compute each job's start, end and duration, using the last logged of any duplicate events."""
    jobs = aggregate_job_totals(events.filter(col("job_id").isNotNull()))
    return jobs.selectExpr(
        "run", "job_id", "start_ms", "end_ms", "end_ms - start_ms AS duration_ms"
    )


def compute_busy_time(events: DataFrame) -> DataFrame:
    """Compute each run's busy time, idle time between jobs and peak job concurrency.

    The running total of starts minus ends is the number of active jobs. Busy time is the sum of
    the timestamps where that count drops to zero, minus those where it rises from zero.
    """
    concurrency_deltas = (
        compute_job_durations(events)
        .filter("duration_ms > 0")
        .selectExpr("run", "stack(2, start_ms, 1, end_ms, -1) AS (moment, step)")
        .groupBy("run", "moment")
        .agg(F.sum("step").alias("step"))
    )
    active_jobs = col("running_total")
    boundary_sign = (active_jobs == 0).cast("int") - (active_jobs == col("step")).cast(
        "int"
    )
    busy_ms = F.sum(boundary_sign * col("moment").cast("decimal(20, 0)")).cast("long")
    return (
        with_running_total(concurrency_deltas, ["run"], "moment", col("step"))
        .groupBy("run")
        .agg(
            busy_ms.alias("busy_ms"),
            (F.max("moment") - F.min("moment") - busy_ms).alias("idle_ms"),
            F.max(active_jobs).alias("peak_jobs"),
        )
    )


def compare_variants(events: DataFrame) -> DataFrame:
    """Compute run count, median job time, mean shuffle volume and mean task count per app name."""
    app_name_aggs = (
        min_by("app_name", "app_line").alias("app_name"),
        F.min("app_line").alias("app_line"),
    )
    totals = aggregate_run_totals(
        aggregate_job_totals(events, *app_name_aggs), *app_name_aggs
    )
    runs = stage(totals.fillna({"app_name": "unknown"}))
    means = runs.groupBy("app_name").agg(
        count("*").alias("runs"),
        avg("shuffled_data_mb").alias("mean_shuffled_mb"),
        avg("task_count").alias("mean_tasks"),
    )
    medians = compute_group_medians(
        runs, ["app_name"], "total_job_time", "median_job_time"
    )
    return means.join(medians, "app_name").select(
        "app_name", "runs", "median_job_time", "mean_shuffled_mb", "mean_tasks"
    )


def compute_stage_skew(events: DataFrame) -> DataFrame:
    """Compute task count, failures, shuffle bytes and skew (max / median task time) per stage."""
    stage_key = ["run", "stage_id"]
    tasks = stage(
        events.filter(col("stage_id").isNotNull()).select(
            *stage_key, "succeeded", "task_ms", "shuffle_bytes"
        )
    )
    totals = tasks.groupBy(*stage_key).agg(
        count("*").alias("task_count"),
        count_if(~col("succeeded")).alias("failed_tasks"),
        F.sum("shuffle_bytes").alias("shuffle_bytes"),
        F.max("task_ms").alias("max_task_ms"),
    )
    median = col("median_task_ms")
    return totals.join(
        compute_group_medians(tasks, stage_key, "task_ms", "median_task_ms"),
        stage_key,
        "left",
    ).withColumn("skew", when(median > 0, col("max_task_ms") / median))


def aggregate_hourly_totals_by_part(events: DataFrame) -> DataFrame:
    """Split each task's duration across the hours it spans, and sum by hour, run and ``part``.

    Task counts and shuffle bytes are attributed to the hour in which the task finishes.
    """
    launch = col("launch_ms")
    finish = col("finish_ms")
    hour = col("hour_start_ms")
    tasks = events.filter(finish >= launch).withColumn(
        "first", launch - pmod(launch, HOUR_MS)
    )
    is_last_hour = finish < hour + HOUR_MS
    return (
        explode_range(tasks, expr(f"(finish_ms - first) DIV {HOUR_MS} + 1"), "number")
        .withColumn("hour_start_ms", expr(f"first + (number - 1) * {HOUR_MS}"))
        .groupBy("hour_start_ms", "run", "part")
        .agg(
            F.sum(least(finish, hour + HOUR_MS) - greatest(launch, hour)).alias(
                "task_ms"
            ),
            count_if(is_last_hour).alias("tasks"),
            F.sum(when(is_last_hour, col("shuffle_bytes")).otherwise(0)).alias(
                "shuffle_bytes"
            ),
        )
    )


def aggregate_hourly_load(part_totals: DataFrame) -> DataFrame:
    """Roll up per-part hourly totals into run count, task time, task count and shuffle volume."""
    return part_totals.groupBy("hour_start_ms").agg(
        count_distinct("run").alias("runs"),
        F.sum("task_ms").alias("task_ms"),
        F.sum("tasks").alias("task_count"),
        (F.sum("shuffle_bytes") / BYTES_PER_MB).alias("shuffled_data_mb"),
    )
