"""Tests for the jobs' file input and output. The corrupt files are synthetic test data."""

import csv
import gzip
import json
import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from mixlens import cli
from mixlens.functions.csv_fields import split_outside_quotes
from mixlens.jobs import csv_files, runs, similarity, variants
from mixlens.schemas import CSV_HEADERS, FLAT_TABLES
from mixlens.sources.csv_tables import read_csv_table, write_csv_table
from mixlens.sources.results import write_result
from mixlens.sources.tables import read_table
from mixlens.stores.slice_store import SliceStore
from mixlens.streaming import arrivals
from tests.odd_rows import (
    EDGE_CASE_NAMES,
    end,
    entry,
    make_playlist,
    make_slice_json,
    start,
)
from tests.support import (
    append_part_file,
    assert_rows_equal,
    create_table_df,
    read_part_lines,
    write_files,
)

SAMPLE_PLAYLIST = make_playlist(
    10,
    [
        entry("t2", track_name="One, Two"),
        entry("t2", track_name="One, Two"),
        entry("t1", "solo", track_name="Z"),
    ],
    name="Rain, again",
)


@pytest.fixture
def slice_folder(tmp_path):
    pretty_json = json.dumps(
        {"info": {}, "playlists": [SAMPLE_PLAYLIST, make_playlist(2, [])]}, indent=2
    )
    return write_files(
        tmp_path / "new slices",
        {"a 1+%.json": pretty_json, "late/cut.json": pretty_json[:50]},
    )


@pytest.fixture
def csv_folder(tmp_path):
    contents = {
        "tracks_in_playlist.csv": "pid,trackUri,pos\n1,t1,0\n1,t1,1\n1,t2,2\n",
        "tracks/a.csv": 't1,One,1,a1,b,B\nt2,"Two, too",1,a1,b,B\n',
        "tracks/b.csv": "t2,Two,1,a1,b,B\nt2,Two,1,a2,b,B\nt2,broken\n",
        "artists.csv": "a1,A\r\na2,B\r\n",
    }
    return write_files(tmp_path / "raw", contents)


def test_split_outside_quotes_matches_reference_implementation(spark):
    def reference_split(line):
        offsets = [
            i
            for i, char in enumerate(line)
            if char == "," and line[i:].count('"') % 2 == 0
        ]
        fields = [
            line[left + 1 : right]
            for left, right in zip([-1, *offsets], [*offsets, len(line)])
        ]
        while len(fields) > 1 and not fields[-1]:
            fields.pop()
        return fields

    rng = random.Random(0)
    lines = ["".join(rng.choices(',,"a \n', k=rng.randrange(12))) for _ in range(3000)]
    df = create_table_df(
        spark,
        "run_log_lines",
        [("", 0, line) for line in [*lines, '"a",' * 5000 + '"']],
    )
    for line, fields in df.select("line", split_outside_quotes(col("line"))).collect():
        assert fields == reference_split(line)


@pytest.mark.parametrize("header", [False, True])
def test_csv_table_round_trip(spark, output, header):
    rng = random.Random(0)
    chars = ',"\\ \t\r\n#a\0\N{BYTE ORDER MARK}'
    texts = [None, *EDGE_CASE_NAMES, "x" * 100_000]
    texts += ["".join(rng.choices(chars, k=rng.randrange(1, 6))) for _ in range(2000)]
    rows = [
        ("\N{BYTE ORDER MARK}uri", "name"),
        ("uri", "name"),
        *((text or "uri", text) for text in texts),
    ]
    write_csv_table(
        create_table_df(spark, "artists", rows).coalesce(1),
        str(output),
        "artists",
        header=header,
    )
    # Without a header, the first row's leading character is read as the file's byte order mark.
    first_row = rows[0] if header else ("uri", "name")
    assert_rows_equal(
        read_csv_table(spark, str(output), "artists"), [first_row, *rows[1:]]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"a{line_no},name" for line_no in range(1, 1001)]
    root = write_files(
        tmp_path, {"artists/a.csv": "\n".join(lines), "artists/b.csv": "b,name"}
    )
    expected = [
        ("artists/a.csv", line_no, "artists", line)
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        read_table(spark, root, "csv_lines"),
        [*expected, ("artists/b.csv", 1, "artists", "b,name")],
    )


def test_reads_plain_compressed_rolling_and_empty_event_logs(
    spark, tmp_path, output, caplog
):
    logs = {
        "plain": f"{start(0, 1)}\n{end(0, 4)}\n{{cut",
        "empty": "",
        "eventlog_v2_app/appstatus_app": "",
        "eventlog_v2_app/events_2_app": f"{start(0, 0)}\n{end(0, 99)}\n",
        "eventlog_v2_app/events_10_app": f"{end(0, 7)}\n{{cut too",
    }
    root = write_files(tmp_path / "history", logs)
    Path(root, "packed.gz").write_bytes(gzip.compress(start(0, 1).encode()))
    assert_rows_equal(
        runs.run_metrics(spark, root, output).select(
            "run", "total_job_time", "job_count"
        ),
        [
            ("plain", 3, 1),
            ("empty", 0, 0),
            ("eventlog_v2_app", 7, 1),
            ("packed.gz", 0, 1),
        ],
    )
    assert "2 unreadable log lines" in caplog.text


def test_job_durations_use_last_event_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    root = write_files(
        tmp_path, {"log": "\n".join(end(0, time) for time in range(500, 0, -1))}
    )
    assert_rows_equal(runs.run_job_durations(spark, root), [("log", 0, None, 1, None)])


def test_cli_runs_numbered_jobs(spark, csv_folder, output):
    for job_number in "1234":
        cli.main([job_number, csv_folder, str(output), "--target", "t1"])
    written = {
        job_number: sorted(read_part_lines(output / analysis / variant))
        for job_number, (analysis, variant) in variants.NUMBERED_JOBS.items()
    }
    assert written == {
        1: ["2.5"],
        2: ['t1,One,t2,"""Two, too""",2', "t1,One,t2,Two,2", "t1,One,t2,Two,2"],
        3: ["1.5"],
        4: ['t1,One,t2,"""Two, too""",1', "t1,One,t2,Two,1", "t1,One,t2,Two,1"],
    }


def test_cli_writes_result_returned_by_job(spark, csv_folder, output):
    cli.main(
        [
            "target_playlists",
            csv_folder,
            str(output),
            "--target",
            "t1",
            "--result-format",
            "csv",
        ]
    )
    assert read_part_lines(output / "target_playlists") == ["1,2,0,3"]


@pytest.mark.parametrize(
    "arguments", [[], ["3"], ["run_metrics", "only-input"], ["--help"]]
)
def test_cli_prints_usage_for_help_or_missing_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage: mixlens" in "".join(capsys.readouterr())


@pytest.mark.parametrize("flag", ["--counting", "--result-format"])
def test_cli_rejects_invalid_choice_before_running_job(flag, capsys):
    with pytest.raises(SystemExit):
        cli.main(["most_similar_all_tracks", "in", "out", flag, "sideways"])
    assert "invalid choice" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in cli.discover_jobs() if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize("suffix", ["/", "/inner", "/.."])
def test_rejects_overlapping_input_and_output_paths(spark, csv_folder, suffix):
    with pytest.raises(ValueError, match="must be separate"):
        csv_files.export_sorted_by_name(
            spark, csv_folder, f"file://{csv_folder}{suffix}"
        )


def test_writes_results_as_text(spark, csv_folder, output):
    similarity.most_similar_track_pairs(spark, csv_folder, output, "t1", "tuples")
    assert "(t1,One,t2,Two,2)" in read_part_lines(output / "most_similar_track/pairs")
    similarity.most_similar_all_tracks(spark, csv_folder, output)
    assert "t2,Two,t1,One,2" in read_part_lines(output / "most_similar_all_tracks")


def test_text_result_has_one_line_per_row(spark, output):
    write_result(
        create_table_df(spark, "artists", [("a\r\nb\nc", None)]), str(output), "text"
    )
    assert read_part_lines(output) == ["a b c,"]


def test_compaction_keeps_every_line_and_never_overwrites(spark, odd_root, output):
    compacted = csv_files.compact_csv_batches(spark, odd_root, output)
    folders = list((output / "compacted").glob("table_name=*"))
    assert all(len(list(folder.glob("part-*"))) == 1 for folder in folders)
    written = [
        (folder.name.split("=")[1], line)
        for folder in folders
        for line in read_part_lines(folder)
    ]
    assert_rows_equal(compacted, written)
    with pytest.raises(FileExistsError):
        csv_files.compact_csv_batches(spark, odd_root, output)


def test_distinct_rows_are_written_verbatim_with_single_header(
    spark, odd_root, output, caplog
):
    rows = csv_files.csv_distinct_rows(spark, odd_root, output).collect()
    for table, header in CSV_HEADERS.items():
        header_line, *data_lines = read_part_lines(output / f"{table}.csv")
        assert header_line == header
        assert sorted(data_lines) == sorted(
            row.row_text for row in rows if row.table_name == table
        )
    assert "short lines skipped" in caplog.text


def test_rejected_lines_are_quarantined_by_table(spark, csv_folder, output):
    rejected = csv_files.csv_rejected_lines(spark, csv_folder, output)
    assert_rows_equal(
        rejected.select("file_name", "line_no", "reason"),
        [("tracks/b.csv", 3, "short"), ("tracks_in_playlist.csv", 1, "bad_integer")],
    )
    assert (output / "quarantine/table_name=tracks").is_dir()


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_sorted_across_part_files(
    spark, odd_root, output, settings, single_file
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exported = csv_files.export_sorted_by_name(spark, odd_root, output, single_file)
    tracks = exported.filter("table_name = 'tracks'").orderBy("record_no")
    part_files = sorted((output / "tracks").glob("part-*"))
    assert (len(part_files) == 1) == single_file
    written = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as f:
            written += csv.reader(f)
    rows = tracks.select(*FLAT_TABLES["tracks"].names).collect()
    assert written == [
        ["" if value is None else str(value) for value in row] for row in rows
    ]


EDGE_CASE_FILE_NAMES = [
    "a.json",
    "_b.json",
    ".c.json",
    "d.json._COPYING_",
    "_e=f.json",
    "_g/[h]/i.json",
]


@pytest.fixture
def oddly_named_slices(tmp_path):
    contents = {
        name: make_slice_json(make_playlist(pid, [entry("t")]))
        for pid, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    return write_files(
        tmp_path / "landing", {**contents, "empty.json": "", "_empty.json": ""}
    )


def test_stream_ingests_hidden_and_empty_files_exactly_once(
    spark, oddly_named_slices, output
):
    arrivals.stream_slice_ingest(spark, oddly_named_slices, output)
    Path(oddly_named_slices, ".late").write_text(
        make_slice_json(make_playlist(9, [entry("t")]))
    )
    ingested = arrivals.stream_slice_ingest(spark, oddly_named_slices, output)
    assert_rows_equal(
        ingested.select("file_name"),
        [(name,) for name in [*EDGE_CASE_FILE_NAMES, ".late"]],
    )
    quarantine = SliceStore(spark, output).read("quarantine").select("file_name")
    assert_rows_equal(quarantine, [("_empty.json",), ("empty.json",)])


def test_compaction_splits_large_table_and_returns_written_rows(
    spark, tmp_path, output, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    rng = random.Random(0)
    lines = [f"{rng.random()},name" for _ in range(4000)]
    for part in range(4):
        rows = [
            (f"{part}.csv", line_no, "artists", line)
            for line_no, line in enumerate(lines[part::4], 1)
        ]
        append_part_file(tmp_path / "input", "csv_lines", rows)
    compacted = csv_files.compact_csv_batches(spark, tmp_path / "input", output)
    assert len(compacted.inputFiles()) > 1 and all(
        str(output) in part for part in compacted.inputFiles()
    )
    assert_rows_equal(compacted, [("artists", line) for line in lines])
