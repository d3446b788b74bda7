"""DuckDB reference queries for the first run of each update job."""

from mixlens.jobs.shared_sql import CONTENTS_CTE, LATEST_VERSIONS_CTE

MERGED_CATALOG = """
WITH offered AS (SELECT e.* FROM (SELECT unnest(tracks) AS e FROM playlist_updates))
SELECT table_name, track_uri, track_name, duration_ms, artist_uri, album_uri, album_name,
       artist_name, is_new
FROM (
    SELECT DISTINCT 'tracks' AS table_name, *, false AS is_new FROM tracks
    UNION ALL BY NAME
    SELECT DISTINCT 'artists' AS table_name, *, false AS is_new FROM artists
    UNION ALL BY NAME
    SELECT 'tracks' AS table_name, *, true AS is_new FROM (
        SELECT * EXCLUDE (artist_name) FROM offered WHERE track_uri IS NOT NULL EXCEPT FROM tracks
    )
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, *, true AS is_new FROM (
        SELECT artist_uri, artist_name FROM offered WHERE artist_uri IS NOT NULL EXCEPT FROM artists
    )
)
"""

UPSERTED_PLAYLISTS = f"""
WITH {LATEST_VERSIONS_CTE}
SELECT 'playlists' AS table_name, * FROM (
    FROM playlists ANTI JOIN latest USING (pid)
    UNION ALL
    SELECT pid, playlist_name, num_followers FROM latest
)
UNION ALL BY NAME
SELECT 'tracks_in_playlist' AS table_name, * FROM (
    FROM tracks_in_playlist ANTI JOIN latest USING (pid)
    UNION ALL
    SELECT pid, unnest(tracks).track_uri, (generate_subscripts(tracks, 1) - 1)::INT FROM latest
)
"""

CHANGED_PAIR_COUNTS = f"""
WITH {CONTENTS_CTE}, {LATEST_VERSIONS_CTE},
states AS (
    SELECT false AS updated, * FROM contents
    UNION SELECT true, * FROM contents ANTI JOIN latest USING (pid)
    UNION SELECT true, pid, unnest(tracks).track_uri FROM latest
)
SELECT a.track_uri AS track1, b.track_uri AS track2,
       count(*) FILTER (NOT a.updated) AS count_before, count(*) FILTER (a.updated) AS count_after
FROM states a JOIN states b ON a.updated = b.updated AND a.pid = b.pid AND a.track_uri < b.track_uri
GROUP BY track1, track2 HAVING count_before <> count_after
"""

TRACK_CHURN = f"""
WITH {CONTENTS_CTE}, {LATEST_VERSIONS_CTE},
older AS (SELECT *, true AS before FROM contents SEMI JOIN latest USING (pid)),
newer AS (SELECT DISTINCT pid, unnest(tracks).track_uri AS track_uri, true AS after FROM latest)
SELECT track_uri, count(*) - count(before) AS added, count(*) - count(after) AS removed,
       count(before AND after) AS kept, count(after) - count(before) AS net_gain
FROM older FULL JOIN newer USING (pid, track_uri)
WHERE track_uri IS NOT NULL
GROUP BY track_uri HAVING kept < count(*)
"""

REVISION_DIFFS = f"""
WITH {CONTENTS_CTE},
versions AS (
    SELECT DISTINCT ON (update_id) update_id, pid, modified_at,
           coalesce(list_distinct([e.track_uri FOR e IN tracks]), []) AS newer
    FROM playlist_updates
),
compared AS (
    SELECT update_id, pid, row_number() OVER history::INT AS version, newer,
           coalesce(lag(newer) OVER history, stored, []) AS older
    FROM versions
    LEFT JOIN (SELECT pid, list(track_uri) AS stored FROM contents GROUP BY pid) USING (pid)
    WINDOW history AS (PARTITION BY pid ORDER BY modified_at NULLS FIRST, update_id)
)
SELECT update_id, pid, version, len(newer) - kept AS added, len(older) - kept AS removed, kept
FROM (SELECT *, len(list_intersect(newer, older)) AS kept FROM compared)
"""

TRACK_HISTORY = f"""
WITH {CONTENTS_CTE},
versions AS (
    SELECT pid, tracks, modified_at::DATE AS day,
           row_number() OVER (PARTITION BY pid ORDER BY modified_at NULLS FIRST, update_id)::INT
               AS n
    FROM (SELECT DISTINCT ON (update_id) * FROM playlist_updates)
),
held AS (
    SELECT *, 0 AS n FROM contents UNION SELECT pid, unnest(tracks).track_uri, n FROM versions
),
stretches AS (
    SELECT pid, track_uri, min(n) AS first_n, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY pid, track_uri ORDER BY n) AS gap FROM held)
    WHERE track_uri IS NOT NULL GROUP BY pid, track_uri, gap
)
SELECT s.pid, track_uri, first_n AS from_version, later.n AS to_version,
       earlier.day AS added_on, later.day AS removed_on
FROM stretches s
LEFT JOIN versions earlier ON earlier.pid = s.pid AND earlier.n = first_n
LEFT JOIN versions later ON later.pid = s.pid AND later.n = last_n + 1
"""
