"""DuckDB reference queries for the slice ingestion jobs."""

from mixlens.jobs.shared_sql import UNION_COLUMNS, TARGET, json_type_check_sql

PARSED_SLICES_CTES = f"""documents AS (
    SELECT file_name, arrived_at, CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM slice_files
),
playlist_elements AS (
    SELECT file_name, unnest(elements) AS p, generate_subscripts(elements, 1) - 1 AS place
    FROM (SELECT file_name, json_extract(document, '$.playlists[*]') AS elements FROM documents)
),
slice_playlists AS (
    SELECT file_name, place, try_cast(p ->> 'pid' AS BIGINT) AS pid, p ->> 'name' AS name,
           try_cast(p ->> 'num_followers' AS INT) AS num_followers,
           CASE json_type(p, '$.tracks') WHEN 'ARRAY' THEN json_extract(p, '$.tracks[*]') END
               AS tracks,
           {json_type_check_sql("p", "$", "OBJECT")} AND {json_type_check_sql("p", "$.pid", "BIGINT")}
           AND {json_type_check_sql("p", "$.name", "VARCHAR")} AND {json_type_check_sql("p", "$.num_followers", "INT")}
           AND {json_type_check_sql("p", "$.tracks", "ARRAY")} AS typed
    FROM playlist_elements
),
slice_entries AS (
    SELECT file_name, place, pid, pos, e ->> 'track_uri' AS track_uri,
           e ->> 'track_name' AS track_name, try_cast(e ->> 'duration_ms' AS INT) AS duration_ms,
           e ->> 'artist_uri' AS artist_uri, e ->> 'artist_name' AS artist_name,
           e ->> 'album_uri' AS album_uri, e ->> 'album_name' AS album_name,
           {json_type_check_sql("e", "$", "OBJECT")} AND {json_type_check_sql("e", "$.duration_ms", "INT")}
           AND {json_type_check_sql("e", "$.track_uri", "VARCHAR")}
           AND {json_type_check_sql("e", "$.track_name", "VARCHAR")}
           AND {json_type_check_sql("e", "$.artist_uri", "VARCHAR")}
           AND {json_type_check_sql("e", "$.artist_name", "VARCHAR")}
           AND {json_type_check_sql("e", "$.album_uri", "VARCHAR")}
           AND {json_type_check_sql("e", "$.album_name", "VARCHAR")} AS typed
    FROM (
        SELECT file_name, place, pid, unnest(tracks) AS e,
               (generate_subscripts(tracks, 1) - 1)::INT AS pos
        FROM slice_playlists
    )
),
malformed AS (
    SELECT file_name FROM documents
    WHERE json_type(document, '$.playlists') IS DISTINCT FROM 'ARRAY'
    UNION SELECT file_name FROM slice_playlists WHERE NOT typed
    UNION SELECT file_name FROM slice_entries WHERE NOT typed
),
field_checks AS (
    SELECT file_name, 'playlists[' || place || '].' AS prefix,
           unnest(['pid', 'name', 'num_followers', 'tracks']) AS field,
           unnest([pid IS NULL, name IS NULL, num_followers IS NULL, tracks IS NULL]) AS missing
    FROM slice_playlists
    UNION ALL
    SELECT file_name, 'playlists[' || place || '].tracks[' || pos || '].',
           unnest(['track_uri', 'track_name', 'duration_ms', 'artist_uri', 'artist_name',
                   'album_uri', 'album_name']),
           unnest([track_uri IS NULL, track_name IS NULL, duration_ms IS NULL, artist_uri IS NULL,
                   artist_name IS NULL, album_uri IS NULL, album_name IS NULL])
    FROM slice_entries
),
problems AS (
    SELECT file_name, 'body' AS path, false AS strict_only FROM malformed
    UNION ALL
    SELECT file_name, prefix || field,
           field IN ('track_name', 'duration_ms', 'album_uri', 'album_name')
    FROM field_checks ANTI JOIN malformed USING (file_name) WHERE missing
),
strict_files AS (SELECT file_name FROM documents ANTI JOIN problems USING (file_name)),
lenient_files AS (
    SELECT file_name FROM documents
    ANTI JOIN (FROM problems WHERE NOT strict_only) USING (file_name)
)"""

SLICE_PROBLEMS = f"WITH {PARSED_SLICES_CTES} FROM problems"

STRICT_TABLES = f"""
WITH {PARSED_SLICES_CTES},
kept AS (FROM slice_entries JOIN strict_files USING (file_name))
SELECT {UNION_COLUMNS} FROM (
    SELECT 'playlists' AS table_name, pid, replace(name, ',', '.') AS playlist_name, num_followers
    FROM slice_playlists JOIN strict_files USING (file_name)
    UNION ALL BY NAME
    SELECT 'tracks_in_playlist' AS table_name, pid, track_uri, pos FROM kept
    UNION ALL BY NAME
    SELECT DISTINCT 'tracks' AS table_name, track_uri, replace(track_name, ',', '.') AS track_name,
           duration_ms, artist_uri, album_uri, replace(album_name, ',', '.') AS album_name
    FROM kept
    UNION ALL BY NAME
    SELECT DISTINCT 'artists' AS table_name, artist_uri,
           replace(artist_name, ',', '.') AS artist_name
    FROM kept
)
"""

LENIENT_TABLES = f"""
WITH {PARSED_SLICES_CTES},
chosen AS (FROM lenient_files WHERE ends_with(file_name, '.json')),
kept AS (FROM slice_entries JOIN chosen USING (file_name))
SELECT DISTINCT {UNION_COLUMNS} FROM (
    SELECT 'playlists' AS table_name, pid, name AS playlist_name, num_followers
    FROM slice_playlists JOIN chosen USING (file_name)
    UNION ALL BY NAME
    SELECT 'tracks_in_playlist' AS table_name, pid, track_uri, pos FROM kept
    UNION ALL BY NAME
    SELECT 'tracks' AS table_name, track_uri, coalesce(track_name, '') AS track_name,
           coalesce(duration_ms, 0) AS duration_ms, artist_uri,
           coalesce(album_uri, '') AS album_uri, coalesce(album_name, '') AS album_name
    FROM kept
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, artist_uri, artist_name FROM kept
)
"""


def _file_summary_sql(accepted_files_cte: str, limit: str) -> str:
    return f"""
    WITH {PARSED_SLICES_CTES},
    taken AS (
        SELECT file_name, file_name IN (FROM {accepted_files_cte}) AS accepted
        FROM documents WHERE ends_with(file_name, '.json') ORDER BY file_name LIMIT {limit}
    )
    SELECT t.file_name, accepted,
           (SELECT count(*) FROM slice_playlists p WHERE p.file_name = t.file_name AND accepted)
               AS playlists,
           count(e.pos) AS entries, count(DISTINCT track_uri) AS distinct_tracks,
           count(DISTINCT artist_uri) AS distinct_artists
    FROM taken t LEFT JOIN slice_entries e ON e.file_name = t.file_name AND accepted
    GROUP BY t.file_name, accepted
    """


FIRST_FILES_SUMMARY = _file_summary_sql("strict_files", "10")
APPENDED_FILES_SUMMARY = _file_summary_sql("lenient_files", "ALL")

LOAD_RECORD = f"""
WITH {PARSED_SLICES_CTES},
outcomes AS (
    SELECT file_name, if(arrived_at < TIMESTAMP '2025-03-15', 1, 2) AS batch,
           file_name IN (FROM lenient_files) AS accepted
    FROM documents
)
SELECT *,
       (SELECT count(*) FROM slice_playlists p WHERE p.file_name = o.file_name AND accepted)
           AS playlist_rows,
       (SELECT count(*) FROM slice_entries e WHERE e.file_name = o.file_name AND accepted)
           AS entry_rows
FROM outcomes o
"""

SLICE_RESULTS = f"""
WITH {PARSED_SLICES_CTES},
kept AS (FROM slice_entries JOIN strict_files USING (file_name)),
credited AS (SELECT pid, min(artist_uri) OVER (PARTITION BY track_uri) AS artist_uri FROM kept),
means AS (SELECT count(*) / count(DISTINCT artist_uri) AS mean FROM credited GROUP BY pid),
winner AS (
    SELECT track_uri, count(*) AS n FROM kept
    WHERE track_uri <> {TARGET} AND pid IN (SELECT pid FROM kept WHERE track_uri = {TARGET})
    GROUP BY track_uri ORDER BY n DESC, track_uri LIMIT 1
)
SELECT (SELECT count(*) FROM kept) AS entries, (SELECT avg(mean) FROM means) AS result,
       (SELECT track_uri FROM winner) AS track2, (SELECT n FROM winner) AS count
"""

FILE_INVENTORY = f"""
WITH {PARSED_SLICES_CTES},
usable AS (
    SELECT file_name, arrived_at, nullif(
        first(file_name) OVER (PARTITION BY body ORDER BY arrived_at, file_name), file_name
    ) AS copy_of
    FROM slice_files JOIN lenient_files USING (file_name)
),
held AS (
    SELECT file_name, count(DISTINCT pid) AS n, count(DISTINCT pid) FILTER (turn = 1) AS n_new
    FROM (
        SELECT file_name, pid, rank() OVER (PARTITION BY pid ORDER BY arrived_at, file_name) AS turn
        FROM slice_playlists JOIN usable USING (file_name)
    ) GROUP BY file_name
)
SELECT file_name, strlen(body) AS size_bytes,
       CASE WHEN body = '' THEN 'empty' WHEN usable.arrived_at IS NULL THEN 'unusable'
            WHEN copy_of IS NOT NULL THEN 'copy' WHEN n_new < n THEN 'overlap' ELSE 'new'
       END AS status,
       copy_of, coalesce(n, 0) AS playlists, coalesce(n_new, 0) AS new_playlists
FROM slice_files LEFT JOIN usable USING (file_name) LEFT JOIN held USING (file_name)
"""

REBUILT_ENTRIES = """
WITH headers AS (
    SELECT pid, coalesce(min(playlist_name), '') AS playlist_name,
           coalesce(max(num_followers), 0) AS num_followers
    FROM (FROM playlists UNION ALL BY NAME SELECT pid FROM tracks_in_playlist) GROUP BY pid
),
entries AS (
    SELECT pid, (row_number() OVER (PARTITION BY pid ORDER BY pos, track_uri) - 1)::INT AS pos,
           track_uri, coalesce(track_name, '') AS track_name,
           coalesce(duration_ms, 0) AS duration_ms, coalesce(artist_uri, '') AS artist_uri,
           coalesce(artist_name, '') AS artist_name, coalesce(album_uri, '') AS album_uri,
           coalesce(album_name, '') AS album_name
    FROM tracks_in_playlist
    LEFT JOIN (SELECT min(COLUMNS(*)) FROM tracks GROUP BY track_uri) USING (track_uri)
    LEFT JOIN (SELECT min(COLUMNS(*)) FROM artists GROUP BY artist_uri) USING (artist_uri)
    WHERE track_uri IS NOT NULL
)
SELECT (pid - (pid % 1000 + 1000) % 1000) // 1000 AS slice_no, *
FROM headers LEFT JOIN entries USING (pid)
"""
