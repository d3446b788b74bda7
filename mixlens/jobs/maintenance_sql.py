"""DuckDB reference query for the first run of the maintenance job."""

from mixlens.jobs.ingest_sql import PARSED_SLICES_CTES
from mixlens.jobs.shared_sql import LATEST_VERSIONS_CTE, TARGET

RESULTS_BY_STAGE = f"""
WITH {PARSED_SLICES_CTES}, {LATEST_VERSIONS_CTE},
stages(n, stage) AS (VALUES (0, 'stored'), (1, 'ingested'), (2, 'updated')),
loaded AS (FROM slice_entries JOIN lenient_files USING (file_name)),
offered AS (
    SELECT 1 AS since, track_uri, artist_uri FROM loaded
    UNION SELECT 2, e.track_uri, e.artist_uri
    FROM (SELECT unnest(tracks) AS e FROM playlist_updates)
),
entries AS (
    SELECT n, pid, track_uri FROM (
        SELECT 0 AS since, pid, track_uri FROM tracks_in_playlist
        UNION ALL SELECT 1, pid, track_uri FROM loaded
        UNION ALL SELECT 2, pid, unnest(tracks).track_uri FROM latest
    ) JOIN stages ON since <= n
    WHERE n < 2 OR since = 2 OR pid NOT IN (SELECT pid FROM latest)
),
credits AS (
    SELECT n, track_uri, min(artist_uri) AS artist_uri
    FROM (FROM offered UNION SELECT 0, track_uri, artist_uri FROM tracks) JOIN stages ON since <= n
    GROUP BY ALL
),
listed AS (
    SELECT artist_uri, min(since) AS since
    FROM (SELECT since, artist_uri FROM offered UNION SELECT 0, artist_uri FROM artists)
    GROUP BY ALL
),
means AS (
    SELECT n, count(*) / count(DISTINCT artist_uri) AS mean
    FROM entries JOIN credits USING (n, track_uri) JOIN listed USING (artist_uri)
    WHERE since <= n GROUP BY n, pid
),
winners AS (
    SELECT n, track_uri AS track2, count(*) AS count
    FROM entries SEMI JOIN (FROM entries WHERE track_uri = {TARGET}) USING (n, pid)
    WHERE track_uri <> {TARGET} GROUP BY n, track_uri
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, track_uri) = 1
)
SELECT stage, (SELECT count(*) FROM entries e WHERE e.n = stages.n) AS entries,
       (SELECT avg(mean) FROM means m WHERE m.n = stages.n) AS result, track2, count
FROM stages LEFT JOIN winners USING (n)
"""
