"""DuckDB reference queries for the tracks-per-artist jobs."""

from mixlens.jobs.shared_sql import FOLLOWERS_CTE, TRACK_ARTISTS_CTE

MATCH_CTES = f"""{TRACK_ARTISTS_CTE},
joined AS (FROM tracks_in_playlist JOIN tracks USING (track_uri) JOIN artists USING (artist_uri)),
looked_up AS (
    FROM tracks_in_playlist
    JOIN track_artists USING (track_uri) SEMI JOIN artists USING (artist_uri)
),
join_means AS (SELECT pid, count(*) / count(DISTINCT artist_uri) AS mean FROM joined GROUP BY pid),
lookup_means AS (
    SELECT pid, count(*) AS counted, count(*) / count(DISTINCT artist_uri) AS mean
    FROM looked_up GROUP BY pid
)"""

AVERAGE_BY_JOIN = f"WITH {MATCH_CTES} SELECT avg(mean) AS result FROM join_means"

AVERAGE_BY_LOOKUP = f"WITH {MATCH_CTES} SELECT avg(mean) AS result FROM lookup_means"

ARTIST_COUNTS = f"""
WITH {MATCH_CTES}
SELECT pid, artist_uri, join_count, coalesce(once, 0) AS lookup_count
FROM (SELECT pid, artist_uri, count(*) AS join_count FROM joined GROUP BY ALL)
LEFT JOIN (SELECT pid, artist_uri, count(*) AS once FROM looked_up GROUP BY ALL)
    USING (pid, artist_uri)
"""

ARTIST_MEANS = f"""
WITH {MATCH_CTES}
SELECT pid, j.mean AS join_mean, l.mean AS lookup_mean, coalesce(j.mean = l.mean, false) AS agree
FROM join_means j LEFT JOIN lookup_means l USING (pid)
"""

AVERAGE_BY_SEGMENT = f"""
WITH {MATCH_CTES}, {FOLLOWERS_CTE},
banded AS (
    SELECT mean,
           CASE WHEN counted < 10 THEN '1-9' WHEN counted < 50 THEN '10-49'
                ELSE '50+' END AS length,
           CASE WHEN followers IS NULL THEN 'unknown' WHEN followers <= 1 THEN '0-1'
                WHEN followers <= 9 THEN '2-9' ELSE '10+' END AS reach
    FROM lookup_means LEFT JOIN followed USING (pid)
)
SELECT coalesce(length, 'all') AS length_band, coalesce(reach, 'all') AS follower_band,
       count(*) AS playlists, avg(mean) AS result
FROM banded GROUP BY CUBE (length, reach) HAVING count(*) > 0
"""

ENTRY_DETAILS = f"""
WITH {MATCH_CTES}
SELECT pid, track_name, duration_ms, artist_uri, album_uri, album_name, artist_name FROM joined
"""

TRACK_ARTIST_LOOKUP = """
WITH chosen AS (
    SELECT track_uri, min(artist_uri) AS artist_uri, count(DISTINCT artist_uri) AS candidates
    FROM tracks GROUP BY track_uri
)
SELECT track_uri, c.artist_uri, candidates, count(a.artist_uri) > 0 AS artist_known,
       min(artist_name) AS artist_name
FROM chosen c LEFT JOIN artists a ON a.artist_uri = c.artist_uri
GROUP BY track_uri, c.artist_uri, candidates
"""
