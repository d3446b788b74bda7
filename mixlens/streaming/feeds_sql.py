"""DuckDB reference queries for the final output of the playlist update streams."""

from mixlens.jobs.shared_sql import LATEST_VERSIONS_CTE

LATEST_PLAYLISTS = f"""
WITH {LATEST_VERSIONS_CTE}
SELECT pid, update_id, playlist_name, num_followers, coalesce(len(tracks), 0)::INT AS entries,
       (SELECT count(DISTINCT update_id) FROM playlist_updates u WHERE u.pid = l.pid) AS versions
FROM latest l
"""

DAILY_ARTIST_COUNTS = """
WITH versions AS (SELECT DISTINCT ON (update_id) * FROM playlist_updates)
SELECT modified_at::DATE AS edit_date, artist_uri, count(*) AS entries,
       count(DISTINCT pid) AS playlists
FROM (SELECT pid, modified_at, unnest(tracks).artist_uri AS artist_uri FROM versions)
WHERE modified_at IS NOT NULL AND artist_uri IS NOT NULL
GROUP BY ALL
"""

AVERAGE_OF_LATEST_VERSIONS = f"""
WITH {LATEST_VERSIONS_CTE}
SELECT count(*) AS playlists, avg(mean) AS result FROM (
    SELECT count(*) / count(DISTINCT artist_uri) AS mean
    FROM (SELECT pid, unnest(tracks).artist_uri AS artist_uri FROM latest)
    WHERE artist_uri IS NOT NULL GROUP BY pid
)
"""
