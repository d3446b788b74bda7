"""DuckDB reference queries for the variants of the core analyses."""

from mixlens.jobs.averages_sql import MATCH_CTES
from mixlens.jobs.csv_files_sql import CSV_ROWS_CTES
from mixlens.jobs.shared_sql import PAIR_SCORES_CTES, TARGET

CSV_AVERAGES = f"""
WITH {CSV_ROWS_CTES},
last_tracks AS (
    FROM csv_tracks
    QUALIFY row_number() OVER (PARTITION BY track_uri ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT 1 AS job, avg(mean) AS result FROM (
    SELECT count(*) / count(DISTINCT artist_uri) AS mean
    FROM csv_entries JOIN csv_tracks USING (track_uri) JOIN csv_artists USING (artist_uri)
    GROUP BY pid
)
UNION ALL
SELECT 3, avg(mean) FROM (
    SELECT count(*) / count(DISTINCT artist_uri) AS mean
    FROM csv_entries JOIN last_tracks USING (track_uri) SEMI JOIN csv_artists USING (artist_uri)
    GROUP BY pid
)
"""

CSV_MOST_SIMILAR = f"""
WITH {CSV_ROWS_CTES},
holders AS (SELECT pid, count(*) AS n FROM csv_entries WHERE track_uri = {TARGET} GROUP BY pid),
points AS (
    SELECT track_uri, unnest([2, 4]) AS job, unnest([n, 1]) AS point
    FROM csv_entries JOIN holders USING (pid) WHERE track_uri <> {TARGET}
),
winners AS (
    SELECT job, track_uri, sum(point)::BIGINT AS total FROM points GROUP BY job, track_uri
    QUALIFY row_number() OVER (PARTITION BY job ORDER BY total DESC, track_uri) = 1
)
SELECT job, a.track_uri AS track1, a.track_name AS track1Name,
       b.track_uri AS track2, b.track_name AS track2Name, total AS count
FROM winners w
JOIN csv_tracks b ON b.track_uri = w.track_uri
JOIN csv_tracks a ON a.track_uri = {TARGET}
"""

RESULTS_BY_VARIANT = f"""
WITH {MATCH_CTES}, {PAIR_SCORES_CTES},
scores AS (
    SELECT track2, unnest(['pairs', 'occurrences', 'playlists']) AS variant,
           unnest([pairs, occurrences, playlists]) AS score
    FROM pair_scores WHERE track1 = {TARGET}
)
SELECT 'avg_tracks_per_artist' AS analysis, 'join' AS variant, avg(mean) AS result, NULL AS winner
FROM join_means
UNION ALL
SELECT 'avg_tracks_per_artist', 'lookup', avg(mean), NULL FROM lookup_means
UNION ALL
SELECT 'most_similar_track', variant, max(score), arg_min(track2, (-score, track2))
FROM scores GROUP BY variant
"""
