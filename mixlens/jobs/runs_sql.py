"""DuckDB reference queries for the event log jobs."""

from mixlens.jobs.shared_sql import json_type_check_sql

# (column name, JSON path, SQL type) for each event field.
_FIELDS = [
    ("kind", "$.Event", "VARCHAR"),
    ("app_name", '$."App Name"', "VARCHAR"),
    ("job_id", '$."Job ID"', "BIGINT"),
    ("submitted", '$."Submission Time"', "BIGINT"),
    ("completed", '$."Completion Time"', "BIGINT"),
    ("stage_id", '$."Stage ID"', "BIGINT"),
    ("reason", '$."Task End Reason".Reason', "VARCHAR"),
    ("launched", '$."Task Info"."Launch Time"', "BIGINT"),
    ("finished", '$."Task Info"."Finish Time"', "BIGINT"),
    (
        "written",
        '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"',
        "BIGINT",
    ),
]
_OBJECT_PATHS = [
    "$",
    '$."Task End Reason"',
    '$."Task Info"',
    '$."Task Metrics"',
    '$."Task Metrics"."Shuffle Write Metrics"',
]
_FIELD_PROJECTIONS = ", ".join(
    f"try_cast(json_extract_string(e, '{path}') AS {sql_type}) AS {name}"
    for name, path, sql_type in _FIELDS
)
_TYPE_CHECK_PREDICATE = " AND ".join(
    [json_type_check_sql("e", path, sql_type) for _, path, sql_type in _FIELDS]
    + [json_type_check_sql("e", path, "OBJECT") for path in _OBJECT_PATHS]
)

_EVENT_CTES = f"""logged AS (
    SELECT log_file AS run, line_no, {_FIELD_PROJECTIONS}
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS e FROM run_log_lines)
    WHERE {_TYPE_CHECK_PREDICATE}
),
starts AS (
    SELECT run, job_id, arg_max(submitted, line_no) AS start_ms FROM logged
    WHERE kind = 'SparkListenerJobStart' AND job_id IS NOT NULL AND submitted IS NOT NULL
    GROUP BY ALL
),
ends AS (
    SELECT run, job_id, arg_max(completed, line_no) AS end_ms FROM logged
    WHERE kind = 'SparkListenerJobEnd' AND job_id IS NOT NULL AND completed IS NOT NULL
    GROUP BY ALL
),
jobs AS (SELECT *, end_ms - start_ms AS duration_ms FROM starts FULL JOIN ends USING (run, job_id)),
tasks AS (FROM logged WHERE kind = 'SparkListenerTaskEnd'),
metrics AS (
    SELECT run,
           (SELECT coalesce(sum(duration_ms), 0)::BIGINT FROM jobs j WHERE j.run = r.run)
               AS total_job_time,
           (SELECT count(*) FROM starts s WHERE s.run = r.run) AS job_count,
           (SELECT coalesce(sum(written), 0) / 1048576 FROM tasks t WHERE t.run = r.run)
               AS shuffled_data_mb,
           (SELECT count(*) FROM tasks t WHERE t.run = r.run) AS task_count
    FROM (SELECT DISTINCT log_file AS run FROM run_log_lines) r
)"""

RUN_METRICS = f"WITH {_EVENT_CTES} FROM metrics"

JOB_DURATIONS = f"WITH {_EVENT_CTES} FROM jobs"

BUSY_TIME = f"""
WITH {_EVENT_CTES},
steps AS (
    SELECT run, unnest([start_ms, end_ms]) AS moment, unnest([1, -1]) AS step
    FROM jobs WHERE duration_ms > 0
),
spans AS (
    SELECT run, sum(sum(step)) OVER in_time AS active, lead(moment) OVER in_time - moment AS span
    FROM steps GROUP BY run, moment
    WINDOW in_time AS (PARTITION BY run ORDER BY moment)
)
SELECT run, (sum(span) FILTER (active > 0))::BIGINT AS busy_ms,
       coalesce(sum(span) FILTER (active = 0), 0)::BIGINT AS idle_ms,
       max(active)::BIGINT AS peak_jobs
FROM spans GROUP BY run
"""

VARIANT_COMPARISON = f"""
WITH {_EVENT_CTES},
named AS (
    SELECT run, app_name FROM logged WHERE kind = 'SparkListenerApplicationStart'
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY line_no) = 1
)
SELECT coalesce(named.app_name, 'unknown') AS app_name, count(*) AS runs,
       median(total_job_time::DOUBLE) AS median_job_time,
       avg(shuffled_data_mb) AS mean_shuffled_mb, avg(task_count) AS mean_tasks
FROM metrics LEFT JOIN named USING (run) GROUP BY 1
"""

STAGE_SKEW = f"""
WITH {_EVENT_CTES}
SELECT run, stage_id, count(*) AS task_count,
       count(*) FILTER (reason IS DISTINCT FROM 'Success') AS failed_tasks,
       coalesce(sum(written), 0)::BIGINT AS shuffle_bytes,
       max(finished - launched) FILTER (reason = 'Success') AS max_task_ms,
       median((finished - launched)::DOUBLE) FILTER (reason = 'Success') AS median_task_ms,
       CASE WHEN median_task_ms > 0 THEN max_task_ms / median_task_ms END AS skew
FROM tasks WHERE stage_id IS NOT NULL GROUP BY run, stage_id
"""

HOURLY_LOAD = f"""
WITH {_EVENT_CTES},
touched AS (
    SELECT *, unnest(range(floor(launched / 3600000)::BIGINT * 3600000, finished + 1, 3600000)) AS h
    FROM tasks WHERE finished >= launched
)
SELECT h AS hour_start_ms, count(DISTINCT run) AS runs,
       sum(least(finished, h + 3600000) - greatest(launched, h))::BIGINT AS task_ms,
       count(*) FILTER (finished < h + 3600000) AS task_count,
       coalesce(sum(written) FILTER (finished < h + 3600000), 0) / 1048576 AS shuffled_data_mb
FROM touched GROUP BY h
"""
