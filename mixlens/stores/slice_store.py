"""An append-only store of the flat tables that tracks which slice files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from mixlens.operators import slices
from mixlens.plans.staging import stage, stage_with_metrics
from mixlens.schemas import FLAT_TABLES
from mixlens.stores.table_store import TableStore

# Tables that record each row's source file, mapped to their row count column in the load record.
_LINEAGE_TABLES = {"playlists": "playlist_rows", "tracks_in_playlist": "entry_rows"}
_SCHEMAS = {
    **FLAT_TABLES,
    "playlists": "pid long, playlist_name string, num_followers int, file_name string",
    "tracks_in_playlist": (
        "pid long, track_uri string, pos int, artist_uri string, file_name string"
    ),
    "files": "file_name string, batch int, accepted boolean",
    "quarantine": "file_name string, reason string, body string",
}


def find_new_files(slice_files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the files whose file_name is not in ``processed_files``.

    New files are identified by name only. Filtering on their earliest arrival time then lets the
    scan skip the contents of older files.
    """
    new_files = slice_files.drop("body").join(processed_files, "file_name", "left_anti")
    new_files, metrics = stage_with_metrics(
        new_files, earliest=F.min("arrived_at").cast("string")
    )
    if not metrics["earliest"]:
        return slice_files.limit(0)
    recent_files = slice_files.filter(
        f"arrived_at >= TIMESTAMP_NTZ '{metrics['earliest']}'"
    )
    return recent_files.join(new_files, "file_name", "left_semi")


class SliceStore(TableStore):
    """The four flat tables, a log of processed ``files`` and a ``quarantine`` of rejected files."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _SCHEMAS)

    def load(self, slice_files: DataFrame, batch_id: int) -> None:
        """Parse the slices leniently and append them, unless the batch is already committed."""
        if batch_id in self.commits:
            return
        parsed_df = stage(slices.parse(slice_files, slices.LENIENT))
        audit_df = parsed_df.select(
            "file_name",
            lit(batch_id).alias("batch"),
            col("refusal").isNull().alias("accepted"),
        )
        tables = slices.flatten(parsed_df, slices.LENIENT, traced=True)
        quarantine_df = slices.refused_files(parsed_df, "body")
        self.commit(
            {**tables, "files": audit_df, "quarantine": quarantine_df}, batch_id
        )

    def load_unseen(self, slice_files: DataFrame) -> None:
        """Load any files that have not yet been loaded or rejected as the next batch."""
        new_files = find_new_files(slice_files, self.read("files"))
        if not new_files.isEmpty():
            self.load(new_files, self.next_number)

    def load_record(self) -> DataFrame:
        """Return each file's batch and load status, with row counts from the stored tables."""
        audit_df = self.read("files")
        for table, count_col in _LINEAGE_TABLES.items():
            row_counts = (
                self.read(table).groupBy("file_name").agg(count("*").alias(count_col))
            )
            audit_df = audit_df.join(row_counts, "file_name", "left").fillna(
                {count_col: 0}
            )
        return audit_df
