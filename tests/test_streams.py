"""Streaming output must be independent of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from mixlens.jobs import runs
from mixlens.stores import table_store
from mixlens.stores.slice_store import SliceStore
from mixlens.streaming import arrivals, feeds
from tests.odd_rows import (
    make_timestamp,
    end,
    entry,
    make_playlist,
    make_slice_json,
    start,
    make_task_end_event,
)
from tests.support import (
    append_part_file,
    assert_rows_equal,
    make_entry_rows,
    job_name,
    jobs_of_module,
    stopped_at,
    write_files,
    write_tables,
)

TABLE_BY_STREAM = {
    feeds.stream_latest_playlists: "playlist_updates",
    feeds.stream_daily_artist_counts: "playlist_updates",
    feeds.stream_avg_tracks_per_artist: "playlist_updates",
    arrivals.stream_slice_ingest: "slice_files",
    arrivals.stream_target_cooccurrence: "tracks_in_playlist",
    arrivals.stream_similar_requests: "target_requests",
    arrivals.stream_run_metrics: "run_log_lines",
    arrivals.stream_cluster_load: "run_log_lines",
}


def run_with_stops(spark, tables, tmp_path_factory, job):
    """Run the job on four batches of shuffled rows, interrupting it before and after a commit."""
    job_dir = tmp_path_factory.getbasetemp() / job_name(job)
    source_table = TABLE_BY_STREAM[job]
    output = job_dir / "output"
    static_tables = {
        name: rows for name, rows in tables.items() if name != source_table
    }
    root = write_tables(job_dir / "input", **static_tables)
    rows = random.Random(2).sample(tables[source_table], len(tables[source_table]))
    for part in range(3):
        append_part_file(root, source_table, rows[part::4])

    with stopped_at(output, "_commits/1"):
        job(spark, root, output, files_per_batch=1)
    with stopped_at(output, "_commits/2", once_written=True):
        job(spark, root, output, files_per_batch=1)
    append_part_file(root, source_table, rows[3::4])
    job(spark, root, output, files_per_batch=1)
    return job(spark, root, output)


@pytest.fixture(scope="module")
def result_of(request, spark, odd_tables, tmp_path_factory, stoppable):
    run = partial(run_with_stops, spark, odd_tables, tmp_path_factory)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_store, "COMPACT_EVERY", 2)
        with jobs_of_module(request, run) as wait_for:
            yield wait_for


def test_ingests_raw_slices_and_quarantines_malformed_files(spark, tmp_path, output):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Simulate a truncated file.
    (landing / "bad.json").write_text("{")
    assert_rows_equal(arrivals.stream_slice_ingest(spark, landing, output), [])
    (landing / "good.txt").write_text(
        make_slice_json(make_playlist(1, [entry("t", "a")]))
    )
    stored = arrivals.stream_slice_ingest(spark, landing, output)
    assert_rows_equal(stored, [("good.txt", 1, 0, "t", "a")])
    assert_rows_equal(
        SliceStore(spark, output).read("quarantine"), [("bad.json", "malformed", "{")]
    )


def test_polling_stream_processes_input_until_stopped(spark, tmp_path, output):
    feed_dir = tmp_path / "input/playlist_updates.parquet"
    feed_dir.mkdir(parents=True)

    def publish_batch(batch):
        """Atomically move a complete file into the feed and wait for the stream to commit it."""
        append_part_file(
            tmp_path,
            "playlist_updates",
            [(batch, 1, f"Take {batch}", 0, make_timestamp(1), [])],
        )
        (tmp_path / "playlist_updates.parquet/part-0.parquet").rename(
            feed_dir / f"{batch}.parquet"
        )
        marker = output / f"latest_playlists/_commits/{batch}"
        deadline = time.monotonic() + 120
        while not (marker.exists() or future.done() or time.monotonic() > deadline):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job = feeds.stream_latest_playlists
        future = pool.submit(job, spark, feed_dir.parent, output, poll_seconds=1)
        publish_batch(0)
        publish_batch(1)
        for query in spark.streams.active:
            query.stop()
        assert_rows_equal(future.result(), [(1, 1, "Take 1", 0, 0, 2)])


@pytest.mark.parametrize("stream", TABLE_BY_STREAM, ids=job_name)
def test_missing_input_raises(spark, tmp_path, output, stream):
    for root in (tmp_path / "mistyped", write_tables(tmp_path / "other", artists=[])):
        with pytest.raises(FileNotFoundError):
            stream(spark, root, output)


def test_scores_are_isolated_per_target(spark, tmp_path, output):
    root = write_tables(
        tmp_path / "input", tracks_in_playlist=make_entry_rows({1: "aabc"})
    )
    arrivals.stream_target_cooccurrence(spark, root, output, target="a")
    append_part_file(root, "tracks_in_playlist", make_entry_rows({2: "bc"}))
    scores = arrivals.stream_target_cooccurrence(spark, root, output, target="b")
    assert_rows_equal(scores, [("a", 2, 2, 1), ("c", 2, 2, 2)])


def test_event_log_streams_handle_appends_rollover_and_completion(
    spark, tmp_path, output
):
    log_dir = tmp_path / "event logs"

    def write_logs_and_check_metrics(log_files, expected):
        metrics = arrivals.stream_run_metrics(
            spark, write_files(log_dir, log_files), output
        )
        assert_rows_equal(
            metrics.select("run", "total_job_time", "task_count"), expected
        )
        assert_rows_equal(metrics, runs.run_metrics(spark, log_dir).collect())
        task_count = sum(count for *_, count in expected)
        load = arrivals.stream_cluster_load(spark, log_dir, output)
        assert_rows_equal(load, [(0, 2, task_count, task_count, task_count / 1024)])

    initial_log = f"{start(0, 1)}\n{make_task_end_event(0, 1)}\n"
    write_logs_and_check_metrics(
        {
            "empty": "",
            "[plain].inprogress": initial_log,
            "eventlog_v2_app/events_1_app": initial_log,
        },
        [("empty", 0, 0), ("[plain]", 0, 1), ("eventlog_v2_app", 0, 1)],
    )
    (log_dir / "[plain].inprogress").rename(log_dir / "[plain]")
    write_logs_and_check_metrics(
        {
            "[plain]": initial_log + end(0, 4),
            "eventlog_v2_app/events_1_app": f"{initial_log}{make_task_end_event(0, 1)}\n{end(0, 99)}",
            "eventlog_v2_app/events_2_app": end(0, 8),
        },
        [("empty", 0, 0), ("[plain]", 3, 1), ("eventlog_v2_app", 7, 2)],
    )
