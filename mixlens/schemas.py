"""Explicit schemas for all tables and raw documents. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def _struct(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The four flat tables, with their columns in file order. Key constraints are not enforced.
FLAT_TABLES = {
    "playlists": _struct({"pid": LONG, "playlist_name": TEXT, "num_followers": INT}),
    "tracks_in_playlist": _struct({"pid": LONG, "track_uri": TEXT, "pos": INT}),
    "tracks": _struct(
        {
            "track_uri": TEXT,
            "track_name": TEXT,
            "duration_ms": INT,
            "artist_uri": TEXT,
            "album_uri": TEXT,
            "album_name": TEXT,
        }
    ),
    "artists": _struct({"artist_uri": TEXT, "artist_name": TEXT}),
}

# The header line of each flat table, in CSV files that have one.
CSV_HEADERS = {
    "playlists": "pid,name,numFollowers",
    "tracks_in_playlist": "pid,trackUri,pos",
    "tracks": "uri,name,duration,artistUri,albumUri,albumName",
    "artists": "uri,name",
}

# One occurrence of a track in an input playlist.
ENTRY = _struct(
    {
        "track_uri": TEXT,
        "track_name": TEXT,
        "duration_ms": INT,
        "artist_uri": TEXT,
        "artist_name": TEXT,
        "album_uri": TEXT,
        "album_name": TEXT,
    }
)

# A slice is one JSON file containing complete playlists.
SLICE_PLAYLIST = _struct(
    {"pid": LONG, "name": TEXT, "num_followers": INT, "tracks": ArrayType(ENTRY)}
)
SLICE = _struct({"playlists": ArrayType(SLICE_PLAYLIST)})

# The Spark event log fields used by the run reports.
LOG_EVENT = _struct(
    {
        "Event": TEXT,
        "App Name": TEXT,
        "Job ID": LONG,
        "Submission Time": LONG,
        "Completion Time": LONG,
        "Stage ID": LONG,
        "Task End Reason": _struct({"Reason": TEXT}),
        "Task Info": _struct({"Launch Time": LONG, "Finish Time": LONG}),
        "Task Metrics": _struct(
            {"Shuffle Write Metrics": _struct({"Shuffle Bytes Written": LONG})}
        ),
    }
)

TABLES = {
    **FLAT_TABLES,
    "playlist_updates": _struct(
        {
            "update_id": LONG,
            "pid": LONG,
            "playlist_name": TEXT,
            "num_followers": INT,
            "modified_at": TIME,
            "tracks": ArrayType(ENTRY),
        }
    ),
    "target_requests": _struct(
        {"request_id": LONG, "track_uri": TEXT, "requested_at": TIME}
    ),
    "slice_files": _struct({"file_name": TEXT, "arrived_at": TIME, "body": TEXT}),
    "csv_lines": _struct(
        {"file_name": TEXT, "line_no": LONG, "table_name": TEXT, "line": TEXT}
    ),
    "run_log_lines": _struct({"log_file": TEXT, "line_no": LONG, "line": TEXT}),
}
