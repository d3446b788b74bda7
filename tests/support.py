"""Test helpers for building input datasets and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from mixlens.schemas import TABLES
from mixlens.sources.files import write_marker

MAX_CONCURRENT_JOBS = 6
# Output root -> (marker at which to interrupt the job, whether to write that marker first).
_PLANNED_STOPS = {}


def create_arrow_table(table_name, rows):
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_table_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name]
    )


def append_part_file(root, table_name, rows):
    """Append rows to a table as a new Parquet part file."""
    folder = Path(root) / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )


def write_tables(root, **tables):
    for table_name, rows in tables.items():
        append_part_file(root, table_name, rows)
    return str(root)


def write_files(root, contents):
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, "utf-8")
    return str(root)


def read_rows(root, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(Path(root) / f"{table_name}.parquet").to_pylist()
    ]


def make_entry_rows(playlists):
    """Build (pid, track, pos) rows from a mapping of pid to ordered tracks."""
    return [
        (pid, track, pos)
        for pid, tracks in playlists.items()
        for pos, track in enumerate(tracks)
    ]


def read_part_lines(folder):
    """Read all lines from a folder's part files, in file name order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


def in_order(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = in_order(result.collect() if hasattr(result, "collect") else result)
    expected = in_order(expected)
    assert len(actual) == len(expected), (actual[:5], expected[:5])
    for row, expected_row in zip(actual, expected):
        for left, right in zip(row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            assert math.isclose(left, right) if both_floats else left == right, (
                row,
                expected_row,
            )


def run_sql(root, sql):
    """Run a DuckDB query on the tables under ``root`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(root).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result, root, sql):
    columns, rows = run_sql(root, sql)
    assert result.columns == columns
    assert_rows_equal(result, rows)
    return rows


class CollectedResult:
    """The column names and collected rows of a DataFrame."""

    def __init__(self, df):
        self.columns, self.rows = df.columns, df.collect()

    def collect(self):
        return self.rows


def job_name(job):
    return job.__name__


@contextmanager
def jobs_of_module(request, run):
    """Submit ``run(job)`` for each ``job`` parameter in a module's selected tests.

    Planning and scheduling dominate the runtime on tiny tables, so jobs run concurrently. Yields
    a function that blocks until a job finishes, then returns its result or raises its exception.
    """
    selected = [item for item in request.session.items if item.module is request.module]
    jobs = {
        item.callspec.params["job"]: None
        for item in selected
        if "job" in item.fixturenames
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            job: pool.submit(lambda fn: CollectedResult(run(fn)), job) for job in jobs
        }
        yield lambda job: futures[job].result()
        pool.shutdown(cancel_futures=True)


def write_marker_or_stop(spark, path):
    """Test double for ``files.write_marker`` that injects failures set up by ``stopped_at``."""
    for output, (marker, once_written) in list(_PLANNED_STOPS.items()):
        if Path(path).is_relative_to(output) and marker in path:
            if once_written:
                write_marker(spark, path)
            raise InterruptedError("stopped on purpose")
    write_marker(spark, path)


@contextmanager
def stopped_at(output, marker, once_written=False):
    """Inject and expect a failure just before or after the wrapped job writes a commit marker."""
    _PLANNED_STOPS[output] = marker, once_written
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
    finally:
        del _PLANNED_STOPS[output]
