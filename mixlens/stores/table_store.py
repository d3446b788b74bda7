"""Parquet tables updated together in atomic, idempotent, numbered commits.

A commit writes ``<root>/<table>/commit=<n>`` for each table and then the marker
``<root>/_commits/<n>``. Readers only see commits with a marker, so an interrupted commit is never
visible, and a retry overwrites its partial output. Concurrent writers are not supported.

A commit stores only its changes. Periodically, a commit also compacts earlier ones: every 16th
covers the last 16, every 256th the last 256, and so on. This keeps both the rewrites per row and
the commits opened per read logarithmic in the number of commits. Files are sorted by their first
column, which lets a lookup of a few keys skip nearly all Parquet pages.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from mixlens.plans.joins import filter_by_keys, union_all
from mixlens.plans.staging import run_concurrently, stage
from mixlens.sources import files

# Number of commits compacted into one. This value is part of the storage format.
COMPACT_EVERY = 16
# In a keyed table, a row with this column set marks its key's earlier rows as deleted.
TOMBSTONE_COLUMN = "_removed"
_KEYS_MARKER = "_keyed_by"


class TableStore:
    """A set of tables stored under one root folder.

    Commits append rows to a table unless it is listed in ``keys``. For keyed tables, new rows
    replace all earlier rows with the same key. With an empty key, they replace the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType | str],
        keys: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.schemas = {
            name: StructType.fromDDL(schema) if isinstance(schema, str) else schema
            for name, schema in schemas.items()
        }
        self.keys = keys or {}
        self.commits = self._marked_commits()

    @property
    def next_number(self) -> int:
        return self.commits.stop

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        commit_id: int | None = None,
        presorted: Sequence[str] = (),
    ) -> None:
        """Commit table changes as ``commit_id`` (by default the next ID), unless it already exists.

        IDs start at 0 or 1 and must be consecutive. Omitted tables are left unchanged. Each
        partition of a ``presorted`` table must already be sorted by the table's first column.
        """
        commit_id = self.next_number if commit_id is None else commit_id
        if commit_id in self.commits:
            return
        if commit_id not in ([self.next_number] if self.commits else [0, 1]):
            raise ValueError(f"Commit {commit_id} does not follow those in {self.root}")
        writes = (
            partial(self._write, name, tables.get(name), commit_id, name in presorted)
            for name in self.schemas
        )
        run_concurrently(self.spark, writes)
        files.write_marker(self.spark, self._marker(commit_id))
        self.commits = range(
            self.commits.start if self.commits else commit_id, commit_id + 1
        )

    def read(self, name: str, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally only those matching ``filter_keys``.

        ``filter_keys`` must have a single column. For a keyed table, it must be a key column.
        """
        rows = self._scan(name, list(self._live_commits(name, len(self.commits))))
        rows = rows if filter_keys is None else filter_by_keys(rows, filter_keys)
        current_rows = self._without_replaced(
            name, rows, len(self.commits), measured=filter_keys is None
        )
        return current_rows.filter(col(TOMBSTONE_COLUMN).isNull()).select(
            *self.schemas[name].names
        )

    def _marker(self, commit_id: int) -> str:
        return files.join_path(self.root, "_commits", str(commit_id))

    def _marked_commits(self) -> range:
        """Return the range of committed IDs, using exponential search to find the last marker."""

        def is_uncommitted(commit_id: int) -> bool:
            return not files.exists(self.spark, self._marker(commit_id))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        commit_ids = range(
            int(is_uncommitted(0)),
            bisect_left(range(upper_bound), True, 1, key=is_uncommitted),
        )
        return commit_ids or range(0)

    def _live_commits(self, name: str, span: int) -> Iterator[int]:
        """Yield the last ``span`` commits, newest first, except those compacted into later ones."""
        place = len(self.commits) - 1
        while place >= len(self.commits) - span:
            yield self.commits[place]
            place -= self._span(name, place)

    def _span(self, name: str, place: int) -> int:
        """Return how many commits the commit at index ``place`` covers, including itself."""
        span = 1
        while place and place % (span * COMPACT_EVERY) == 0:
            span *= COMPACT_EVERY
        return place + 1 if self._is_snapshot(name) or span == place > 1 else span

    def _is_snapshot(self, name: str) -> bool:
        return name in self.keys and not self.keys[name]

    def _without_replaced(
        self, name: str, rows: DataFrame, span: int, measured: bool = False
    ) -> DataFrame:
        """Given rows from the last ``span`` commits, drop those superseded by a later commit."""
        live_ids = list(self._live_commits(name, span))
        if name not in self.keys or len(live_ids) < 2:
            return rows
        return _drop_superseded_rows(
            rows, rows.filter(col("commit") > live_ids[-1]), self.keys[name], measured
        )

    def _write(
        self, name: str, changes: DataFrame | None, commit_id: int, is_sorted: bool
    ) -> None:
        if changes is None:
            changes = (
                self.read(name) if self._is_snapshot(name) else self._scan(name, [])
            )
        rows = union_all([self._scan(name, []).select(TOMBSTONE_COLUMN), changes])
        span = self._span(name, len(self.commits))
        if span > 1 and not self._is_snapshot(name):
            existing_rows = self._scan(name, list(self._live_commits(name, span - 1)))
            existing_rows = self._without_replaced(name, existing_rows, span - 1)
            if name in self.keys:
                existing_rows = _drop_superseded_rows(
                    existing_rows,
                    rows.withColumn("commit", lit(commit_id)),
                    self.keys[name],
                )
            rows = union_all([existing_rows, rows])
        if span > len(self.commits):
            rows = rows.filter(col(TOMBSTONE_COLUMN).isNull())
        columns = self.schemas[name].names + [TOMBSTONE_COLUMN] * (name in self.keys)
        rows = rows.select(*columns)
        sorted_rows = (
            rows if is_sorted and span == 1 else rows.sortWithinPartitions(columns[0])
        )
        sorted_rows.write.parquet(self._folder(name, commit_id), mode="overwrite")
        if name in self.keys and not self.commits:
            marker = "-".join([_KEYS_MARKER, *self.keys[name]])
            files.write_marker(
                self.spark, files.join_path(self._folder(name, commit_id), marker)
            )

    def _folder(self, name: str, commit_id: int) -> str:
        return files.join_path(self.root, name, f"commit={commit_id}")

    def _scan(self, name: str, commit_ids: Sequence[int]) -> DataFrame:
        schema = StructType(
            [*self.schemas[name], StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        if not commit_ids:
            # The limit lets the optimizer see that the table is empty.
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", files.join_path(self.root, name)
        )
        return reader.parquet(
            *(self._folder(name, commit_id) for commit_id in commit_ids)
        )


def _drop_superseded_rows(
    rows: DataFrame, newer_rows: DataFrame, keys: Sequence[str], measured: bool = False
) -> DataFrame:
    """Drop rows whose key appears in ``newer_rows`` with a later commit. The join is null-safe.

    With ``measured``, the newer keys are staged first. Spark would otherwise estimate their size
    from the source files, and shuffle all rows before finding that it can broadcast the keys.
    """
    latest_commits = newer_rows.groupBy(*keys).agg(F.max("commit"))
    latest_commits = latest_commits.toDF(
        *(f"_newest_{name}" for name in (*keys, "commit"))
    )
    latest_commits = stage(latest_commits) if measured else latest_commits
    key_conditions = [col(key).eqNullSafe(col(f"_newest_{key}")) for key in keys]
    return rows.join(
        latest_commits, [*key_conditions, expr("commit < _newest_commit")], "left_anti"
    )


def build_replacement_changes(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build changes that replace the data for ``keys`` with ``rows``, deleting keys with none."""
    return union_all([rows, keys.withColumn(TOMBSTONE_COLUMN, lit(True))])


def read_committed(
    spark: SparkSession, root: str, name: str, schema: StructType
) -> DataFrame | None:
    """Read a table from any job's store at ``root``, or return None if it was never committed."""
    store = TableStore(spark, root, {name: schema})
    first_commit_path = files.join_path(root, name, f"commit={store.commits.start}")
    if not store.commits or not files.exists(spark, first_commit_path):
        return None
    for marker in files.iter_matching_files(spark, first_commit_path, "_*"):
        prefix, *keys = marker.name.split("-")
        if prefix == _KEYS_MARKER:
            store.keys = {name: keys}
    return store.read(name)
