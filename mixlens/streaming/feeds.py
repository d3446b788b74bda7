"""Streaming jobs for ``playlist_updates``, which has late, out-of-order and duplicate versions.

No job uses a watermark, because a version must be counted however late it arrives. State is limited
to a few numbers per key and never includes a playlist's tracks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
)

from mixlens.operators.updates import VERSION_ORDER
from mixlens.plans.joins import union_all
from mixlens.plans.staging import stage
from mixlens.sources.files import join_path
from mixlens.sources.results import resolve_output
from mixlens.sources.tables import stream_table
from mixlens.stores.table_store import TableStore
from mixlens.streaming.batches import drain

# Add and retract values as decimals so that rounding errors do not accumulate across micro-batches.
_EXACT_SUM_TYPE = "decimal(38, 18)"


def _latest_version_struct(*columns: str | Column) -> Column:
    """Aggregate the latest version's columns into a struct. Nulls sort first, so rank as oldest."""
    return F.max(struct(*VERSION_ORDER, *columns)).alias("newest")


def _upsert_stream(
    updates: DataFrame,
    output_path: str,
    name: str,
    keys: list[str],
    poll_seconds: int | None,
) -> DataFrame:
    """Upsert each micro-batch of a streaming aggregation into table ``name``; return the table."""
    spark = updates.sparkSession
    store = TableStore(
        spark, join_path(output_path, name), {name: updates.schema}, {name: keys}
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.commit({name: stage(batch_df, spark)}, batch_id)

    drain(updates, store, upsert_batch, "update", poll_seconds)
    return store.read(name)


def stream_latest_playlists(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``latest_playlists``: each playlist's latest version and its version count.

    A late-arriving older version never overwrites a newer one. Returns pid, update_id,
    playlist_name, num_followers, entries and versions.
    """
    output_path = resolve_output(spark, input_root, output_root)
    metadata_columns = ["playlist_name", "num_followers", "entries"]
    latest = (
        stream_table(
            spark, input_root, "playlist_updates", files_per_batch, poll_seconds
        )
        .withColumn("entries", coalesce(array_size("tracks.duration_ms"), lit(0)))
        .drop("tracks")
        .dropDuplicates(["update_id"])
        .groupBy("pid")
        .agg(_latest_version_struct(*metadata_columns), count("*").alias("versions"))
        .select(
            "pid",
            *(f"newest.{name}" for name in ("update_id", *metadata_columns)),
            "versions",
        )
    )
    return _upsert_stream(
        latest, output_path, "latest_playlists", ["pid"], poll_seconds
    )


def stream_daily_artist_counts(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``daily_artist_counts``: entry and distinct playlist counts per artist and edit date.

    Each version is counted once, under its modification date, so a late version updates an earlier
    day. Returns edit_date, artist_uri, entries and playlists.
    """
    output_path = resolve_output(spark, input_root, output_root)
    keys = ["edit_date", "artist_uri"]
    versions = (
        stream_table(
            spark, input_root, "playlist_updates", files_per_batch, poll_seconds
        )
        .filter(col("modified_at").isNotNull())
        .selectExpr(
            "update_id",
            "pid",
            "date(modified_at) AS edit_date",
            "tracks.artist_uri AS artists",
        )
    )

    def explode_artists(df: DataFrame) -> DataFrame:
        return df.select(
            "edit_date", "pid", explode("artists").alias("artist_uri")
        ).dropna()

    # Streaming aggregations do not support distinct counts, so deduplicate first and then count.
    entries = explode_artists(versions.dropDuplicates(["update_id"]))
    distinct_entries = explode_artists(versions).dropDuplicates()
    counts = (
        entries.withColumn("is_entry", lit(True))
        .unionByName(distinct_entries.withColumn("is_entry", lit(False)))
        .groupBy(*keys)
        .agg(
            count_if("is_entry").alias("entries"),
            count_if(~col("is_entry")).alias("playlists"),
        )
    )
    return _upsert_stream(
        counts, output_path, "daily_artist_counts", keys, poll_seconds
    )


def stream_avg_tracks_per_artist(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``current_average``: the mean tracks per artist over the latest playlist versions.

    A new version replaces its playlist's value, or removes it if no entry has an artist. Each
    micro-batch adjusts the running sum and count using only the playlists it affects. Returns one
    row: the number of ``playlists`` that have a value, and their mean as ``result``.
    """
    store = TableStore(
        spark,
        join_path(resolve_output(spark, input_root, output_root), "current_average"),
        {
            "values": "pid long, value double",
            "average": f"playlists long, result double, total {_EXACT_SUM_TYPE}",
        },
        {"values": ["pid"], "average": []},
    )
    artists = array_compact("tracks.artist_uri")
    tracks_per_artist = try_divide(
        array_size(artists), array_size(array_distinct(artists))
    )
    latest_values = (
        stream_table(
            spark, input_root, "playlist_updates", files_per_batch, poll_seconds
        )
        .select("pid", *VERSION_ORDER, tracks_per_artist.alias("value"))
        .groupBy("pid")
        .agg(_latest_version_struct("value"))
        .select("pid", "newest.value")
    )

    def compute_deltas(values: DataFrame, sign: str) -> DataFrame:
        total_expr = f"{sign}CAST(value AS {_EXACT_SUM_TYPE}) AS total"
        return values.dropna().selectExpr(f"{sign}1L AS playlists", total_expr)

    def compute_average(*deltas: DataFrame) -> DataFrame:
        return union_all([store.read("average"), *deltas]).selectExpr(
            "coalesce(sum(playlists), 0) AS playlists",
            "try_divide(double(sum(total)), sum(playlists)) AS result",
            "sum(total) AS total",
        )

    def update_average(batch_df: DataFrame, batch_id: int) -> None:
        new_values = stage(batch_df, spark)
        old_values = store.read("values", new_values.select("pid"))
        new_average = compute_average(
            compute_deltas(new_values, "+"), compute_deltas(old_values, "-")
        )
        store.commit({"values": new_values, "average": new_average}, batch_id)

    drain(latest_values, store, update_average, "update", poll_seconds)
    return compute_average().drop("total")
