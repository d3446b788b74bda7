"""Streaming jobs for incoming slices, playlist entries, requests and log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mixlens.operators import run_logs, similarity
from mixlens.operators.target import DEFAULT_TARGET, compute_score_deltas, sum_scores
from mixlens.plans.staging import stage, stage_counted
from mixlens.sources.files import join_path
from mixlens.sources.results import target_folder_name, resolve_output
from mixlens.sources.tables import read_entries, stream_table
from mixlens.stores.slice_store import SliceStore
from mixlens.stores.table_store import TableStore
from mixlens.streaming.batches import drain
from mixlens.streaming.folders import drain_logs, drain_slices

_RUN_SCHEMAS = {
    "jobs": """run string, part string, job_id long, start_ms long, end_ms long, tasks long,
        shuffle_bytes long, skipped_lines long, start_line decimal(38), end_line decimal(38)""",
    "metrics": """run string, total_job_time long, job_count long, shuffled_data_mb double,
        task_count long, skipped_lines long""",
}
_LOAD_SCHEMAS = {
    "parts": """hour_start_ms long, run string, part string, task_ms long, tasks long,
        shuffle_bytes long""",
    "hours": """hour_start_ms long, runs long, task_ms long, task_count long,
        shuffled_data_mb double""",
}


def stream_slice_ingest(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append incoming slices to the four flat tables and quarantine invalid slices.

    Lenient validation applies regardless of file name. Returns all stored entries: file_name, pid,
    pos, track_uri and artist_uri.
    """
    store = SliceStore(spark, resolve_output(spark, input_root, output_root))
    drain_slices(input_root, store, store.load, files_per_batch, poll_seconds)
    return store.read("tracks_in_playlist").select(
        "file_name", "pid", "pos", "track_uri", "artist_uri"
    )


def stream_target_cooccurrence(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Incrementally update ``target_scores``, each track's co-occurrence with the target.

    The target may be the last entry of a playlist to arrive, so all entries are persisted. Each
    micro-batch rescores only the playlists it affects. Each target has its own output directory.
    Returns track_uri and the three counts: pairs, occurrences and playlists.
    """
    output_path = resolve_output(spark, input_root, output_root)
    store = TableStore(
        spark,
        join_path(output_path, "target_scores", target_folder_name(target)),
        {
            "entries": "pid long, track_uri string",
            "scores": "track2 string, pairs long, occurrences long, playlists long",
        },
        {"scores": ["track2"]},
    )

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        new_entries = stage(batch_df.select("pid", "track_uri"), spark)
        existing_entries = stage(store.read("entries", new_entries.select("pid")))
        deltas = stage(compute_score_deltas(existing_entries, new_entries, target))
        totals = sum_scores(store.read("scores", deltas.select("track2")), deltas)
        store.commit({"entries": new_entries, "scores": totals}, batch_id)

    entries = stream_table(
        spark, input_root, "tracks_in_playlist", files_per_batch, poll_seconds
    )
    drain(
        entries.filter(col("track_uri").isNotNull()),
        store,
        update_scores,
        "append",
        poll_seconds,
    )
    return store.read("scores").withColumnRenamed("track2", "track_uri")


def stream_similar_requests(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each requested track's top match by shared playlists to ``request_answers``.

    A track's match is computed on its first request and cached for later ones. Returns
    request_id, track1, track2 and shared; a track with no match gets null and 0.
    """
    store = TableStore(
        spark,
        join_path(resolve_output(spark, input_root, output_root), "request_answers"),
        {
            "answers": "request_id long, track1 string, track2 string, shared long",
            "partners": "track1 string, track2 string, count long",
        },
    )
    request_stream = stream_table(
        spark, input_root, "target_requests", files_per_batch, poll_seconds
    )

    def process_requests(batch_df: DataFrame, batch_id: int) -> None:
        requests = stage(batch_df, spark)
        requested_tracks = similarity.requested_tracks(requests)
        partners = stage(store.read("partners", requested_tracks))
        cache_misses, miss_count = stage_counted(
            requested_tracks.join(partners, "track1", "left_anti")
        )
        cache_updates = {}
        if miss_count:
            new_partners = similarity.partners_of(
                cache_misses, read_entries(spark, input_root), "playlists"
            )
            cache_updates["partners"] = stage(
                cache_misses.join(new_partners, "track1", "left")
            )
            partners = partners.unionByName(cache_updates["partners"])
        answers = similarity.answer_requests(requests, partners)
        store.commit(
            {"answers": answers.withColumnRenamed("count", "shared"), **cache_updates},
            batch_id,
        )

    drain(request_stream, store, process_requests, "append", poll_seconds)
    return store.read("answers")


def stream_run_metrics(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update ``live_run_metrics`` as logs grow. A job's end event may arrive before its start.

    The input is the ``run_log_lines`` table or a directory of raw event logs. The store holds one
    row per job and log part, and each micro-batch re-aggregates only the runs it affects. Returns
    the same columns as ``run_metrics``.
    """
    store_path = join_path(
        resolve_output(spark, input_root, output_root), "live_run_metrics"
    )
    part_key = ["run", "part"]
    store = TableStore(
        spark, store_path, _RUN_SCHEMAS, {"jobs": part_key, "metrics": ["run"]}
    )

    def update_metrics(lines: DataFrame, batch_id: int) -> None:
        updated_jobs = stage(
            run_logs.aggregate_job_totals_by_part(run_logs.parse_events(lines, "part")),
            spark,
        )
        unchanged_jobs = store.read("jobs", updated_jobs.select("run")).join(
            updated_jobs, part_key, "left_anti"
        )
        metrics = run_logs.aggregate_run_totals(
            run_logs.merge_job_totals(unchanged_jobs.unionByName(updated_jobs))
        )
        store.commit({"jobs": updated_jobs, "metrics": metrics}, batch_id)

    drain_logs(input_root, store, update_metrics, files_per_batch, poll_seconds)
    return store.read("metrics").drop("skipped_lines")


def stream_cluster_load(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``cluster_load``, the hourly task load across all runs. Late data updates past hours.

    Takes the same input as ``stream_run_metrics``. Returns hour_start_ms, the number of ``runs``
    with a task in that hour, the task_ms spent within it, and the task_count and shuffled_data_mb
    of the tasks that finished in it.
    """
    store_path = join_path(
        resolve_output(spark, input_root, output_root), "cluster_load"
    )
    part_key = ["hour_start_ms", "run", "part"]
    store = TableStore(
        spark,
        store_path,
        _LOAD_SCHEMAS,
        {"parts": part_key, "hours": ["hour_start_ms"]},
    )

    def update_hourly_load(lines: DataFrame, batch_id: int) -> None:
        updated_parts = stage(
            run_logs.aggregate_hourly_totals_by_part(
                run_logs.parse_events(lines, "part")
            ),
            spark,
        )
        existing_parts = store.read("parts", updated_parts.select("hour_start_ms"))
        unchanged_parts = existing_parts.join(updated_parts, part_key, "left_anti")
        hourly_load = run_logs.aggregate_hourly_load(
            unchanged_parts.unionByName(updated_parts)
        )
        store.commit({"parts": updated_parts, "hours": hourly_load}, batch_id)

    drain_logs(input_root, store, update_hourly_load, files_per_batch, poll_seconds)
    return store.read("hours")
