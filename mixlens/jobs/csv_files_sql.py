"""DuckDB reference queries for the CSV jobs."""

from mixlens.jobs.shared_sql import UNION_COLUMNS


def _parse_integer_sql(field: str, sql_type: str) -> str:
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS {sql_type}), NULL)"


CSV_ROWS_CTES = rf"""pieces AS (
    SELECT file_name, line_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS parts FROM csv_lines)
),
openings AS (
    SELECT *, sum(length(piece) - length(replace(piece, '"', '')))
              OVER (PARTITION BY file_name, line_no ORDER BY place DESC) % 2 = 0 AS opens_field
    FROM pieces
),
fields AS (
    SELECT file_name, line_no, field_no, string_agg(piece, ',' ORDER BY place) AS field
    FROM (
        SELECT *, sum(opens_field::INT) OVER (PARTITION BY file_name, line_no ORDER BY place)
                  AS field_no
        FROM openings
    )
    GROUP BY ALL
),
split_lines AS (
    SELECT file_name, line_no, table_name, line,
           list(regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ORDER BY field_no)
               AS f
    FROM csv_lines JOIN fields USING (file_name, line_no)
    WHERE table_name IN ('playlists', 'tracks', 'artists', 'tracks_in_playlist')
    GROUP BY ALL
),
checked AS (
    SELECT *, {_parse_integer_sql("f[1]", "BIGINT")} AS pid, {_parse_integer_sql("f[3]", "INT")} AS third,
           CASE WHEN len(f) < CASE table_name WHEN 'tracks' THEN 6 WHEN 'artists' THEN 2 ELSE 3 END
                THEN 'short'
                WHEN table_name LIKE '%playlist%' AND pid IS NULL
                     OR table_name <> 'artists' AND third IS NULL
                THEN 'bad_integer'
           END AS reason
    FROM split_lines
),
csv_tracks AS (
    SELECT f[1] AS track_uri, f[2] AS track_name, third AS duration_ms, f[4] AS artist_uri,
           f[5] AS album_uri, f[6] AS album_name, file_name, line_no
    FROM checked WHERE table_name = 'tracks' AND reason IS NULL
),
csv_playlists AS (
    SELECT pid, f[2] AS playlist_name, third AS num_followers
    FROM checked WHERE table_name = 'playlists' AND reason IS NULL
),
csv_entries AS (
    SELECT pid, f[2] AS track_uri, third AS pos
    FROM checked WHERE table_name = 'tracks_in_playlist' AND reason IS NULL
),
csv_artists AS (
    SELECT f[1] AS artist_uri, f[2] AS artist_name
    FROM checked WHERE table_name = 'artists' AND reason IS NULL
)"""

_DATA_LINES_CTE = """data_lines AS (
    FROM csv_lines WHERE NOT (line_no = 1 AND line IN (
        'pid,name,numFollowers', 'pid,trackUri,pos', 'uri,name',
        'uri,name,duration,artistUri,albumUri,albumName'
    ))
)"""

SCANNED_TRACKS = (
    f"WITH {CSV_ROWS_CTES} SELECT * EXCLUDE (file_name, line_no) FROM csv_tracks"
)
SCANNED_PLAYLISTS = f"WITH {CSV_ROWS_CTES} FROM csv_playlists"
SCANNED_ENTRIES = f"WITH {CSV_ROWS_CTES} FROM csv_entries"
SCANNED_ARTISTS = f"WITH {CSV_ROWS_CTES} FROM csv_artists"

IMPORTED_TABLES = f"""
WITH {CSV_ROWS_CTES}
SELECT {UNION_COLUMNS} FROM (
    SELECT 'playlists' AS table_name, * FROM csv_playlists
    UNION ALL BY NAME SELECT 'tracks_in_playlist' AS table_name, * FROM csv_entries
    UNION ALL BY NAME SELECT 'tracks' AS table_name, * FROM csv_tracks
    UNION ALL BY NAME SELECT 'artists' AS table_name, * FROM csv_artists
)
"""

REJECTED_LINES = f"""
WITH {CSV_ROWS_CTES}
SELECT file_name, line_no, table_name, line, reason FROM checked WHERE reason IS NOT NULL
"""

COMPACTED_LINES = (
    f"WITH {_DATA_LINES_CTE} SELECT table_name, line FROM data_lines WHERE line <> ''"
)

DISTINCT_TEXT_ROWS = f"""
WITH {_DATA_LINES_CTE},
widths(table_name, width) AS (
    VALUES ('playlists', 3), ('tracks', 6), ('artists', 2), ('tracks_in_playlist', 3)
)
SELECT table_name, array_to_string(f[1:width], ',') AS row_text, count(*) AS copies
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM data_lines)
JOIN widths USING (table_name)
WHERE len(f) >= width
GROUP BY ALL
"""

RECORDS_BY_PID = """
SELECT 'playlists' AS table_name,
       row_number() OVER (ORDER BY pid, playlist_name NULLS FIRST, num_followers NULLS FIRST)
           AS record_no, *
FROM playlists
UNION ALL BY NAME
SELECT 'tracks_in_playlist' AS table_name,
       row_number() OVER (ORDER BY pid, pos, track_uri NULLS FIRST) AS record_no, *
FROM tracks_in_playlist
"""

RECORDS_BY_NAME = """
SELECT 'tracks' AS table_name,
       row_number() OVER (
           ORDER BY track_name NULLS FIRST, track_uri, duration_ms NULLS FIRST,
                    artist_uri NULLS FIRST, album_uri NULLS FIRST, album_name NULLS FIRST
       ) AS record_no, *
FROM (SELECT DISTINCT * FROM tracks)
UNION ALL BY NAME
SELECT 'artists' AS table_name,
       row_number() OVER (ORDER BY artist_name NULLS FIRST, artist_uri) AS record_no, *
FROM (SELECT DISTINCT * FROM artists)
"""
