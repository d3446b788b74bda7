"""DuckDB reference queries for the data quality jobs."""

from mixlens.jobs.shared_sql import CONTENTS_CTE, UNION_COLUMNS, lowercase_sql

KEY_CONFLICTS = """
FROM (
    SELECT 'playlists' AS table_name, pid::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT whole) AS versions
    FROM playlists whole GROUP BY pid
    UNION ALL
    SELECT 'tracks', track_uri, count(*), count(DISTINCT whole) FROM tracks whole GROUP BY track_uri
    UNION ALL
    SELECT 'artists', artist_uri, count(*), count(DISTINCT whole)
    FROM artists whole GROUP BY artist_uri
)
WHERE row_count > 1
"""

ORPHANS = """
SELECT kind, key_value, count(*) AS row_count FROM (
    SELECT 'unknown_track' AS kind, track_uri AS key_value
    FROM tracks_in_playlist ANTI JOIN tracks USING (track_uri)
    UNION ALL
    SELECT 'unknown_playlist', pid::VARCHAR FROM tracks_in_playlist ANTI JOIN playlists USING (pid)
    UNION ALL
    SELECT 'unknown_artist', artist_uri FROM tracks ANTI JOIN artists USING (artist_uri)
    UNION ALL
    SELECT 'empty_playlist', pid::VARCHAR FROM playlists ANTI JOIN tracks_in_playlist USING (pid)
)
WHERE key_value IS NOT NULL GROUP BY ALL
"""

POSITION_ERRORS = """
WITH positions AS (
    SELECT pid, pos, count(*) AS n, count(DISTINCT [track_uri]) AS tracks
    FROM tracks_in_playlist GROUP BY pid, pos
)
SELECT pid, sum(n)::BIGINT AS entries,
       greatest(max(pos)::BIGINT + 1, 0) - count(*) FILTER (pos >= 0) AS missing_positions,
       count(*) FILTER (n > 1) AS repeated_positions,
       count(*) FILTER (tracks > 1) AS conflicting_positions
FROM positions GROUP BY pid
HAVING NOT (min(pos) = 0 AND max(pos) = sum(n) - 1 AND count(*) = sum(n))
"""

REPAIRED_TABLES = f"""
WITH slots AS (
    SELECT pid, pos, min(track_uri) AS track_uri
    FROM tracks_in_playlist SEMI JOIN tracks USING (track_uri) GROUP BY pid, pos
)
SELECT {UNION_COLUMNS} FROM (
    SELECT 'playlists' AS table_name, * FROM playlists
    QUALIFY row_number() OVER (
        PARTITION BY pid ORDER BY num_followers DESC NULLS LAST, playlist_name NULLS LAST
    ) = 1
    UNION ALL BY NAME
    SELECT 'tracks' AS table_name, * FROM tracks
    QUALIFY row_number() OVER (
        PARTITION BY track_uri
        ORDER BY artist_uri NULLS LAST, track_name NULLS LAST, duration_ms NULLS LAST,
                 album_uri NULLS LAST, album_name NULLS LAST
    ) = 1
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, artist_uri, min(artist_name) AS artist_name
    FROM artists GROUP BY artist_uri
    UNION ALL BY NAME
    SELECT 'tracks_in_playlist' AS table_name, pid, track_uri,
           (row_number() OVER (PARTITION BY pid ORDER BY slots.pos) - 1)::INT AS pos
    FROM slots
)
"""

REISSUE_GROUPS = rf"""
WITH {CONTENTS_CTE},
titled AS (
    SELECT track_uri, min(artist_uri) AS artist_uri,
           trim(regexp_replace({lowercase_sql("min(track_name)")}, '[ \t-\r]+', ' ', 'g'), ' ')
               AS title
    FROM tracks GROUP BY track_uri
),
members AS (
    SELECT *, (SELECT count(*) FROM contents c WHERE c.track_uri = t.track_uri) AS playlists
    FROM titled t WHERE artist_uri IS NOT NULL AND title <> ''
    QUALIFY count(*) OVER (PARTITION BY artist_uri, title) > 1
),
songs AS (
    SELECT artist_uri, title, first(track_uri ORDER BY playlists DESC, track_uri) AS main_uri,
           count(DISTINCT pid) AS song_playlists
    FROM members LEFT JOIN contents USING (track_uri) GROUP BY artist_uri, title
)
SELECT track_uri, artist_uri, title, main_uri, song_playlists
FROM members JOIN songs USING (artist_uri, title)
"""

DUPLICATE_PLAYLISTS = f"""
WITH {CONTENTS_CTE}
SELECT pid, min(pid) OVER same AS first_pid, count(*) OVER same AS group_size,
       len(content) AS distinct_tracks
FROM (SELECT pid, list(track_uri ORDER BY track_uri) AS content FROM contents GROUP BY pid)
WINDOW same AS (PARTITION BY content)
QUALIFY group_size > 1
"""

# The approximate job may miss a few of these rows, but returns no false positives.
ALL_SIMILAR_PLAYLISTS = f"""
WITH {CONTENTS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY pid) AS n FROM contents QUALIFY n >= 5)
SELECT a.pid AS pid1, b.pid AS pid2, count(*) AS shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.track_uri = b.track_uri AND a.pid < b.pid
GROUP BY a.pid, b.pid, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""
