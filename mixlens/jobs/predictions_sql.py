"""DuckDB reference queries for the exact prediction jobs."""

from mixlens.jobs.shared_sql import SHARED_PLAYLISTS_CTES

CONTINUATIONS = f"""
WITH {SHARED_PLAYLISTS_CTES},
candidates AS (
    SELECT pid, track2 AS track_uri, sum(shared)::BIGINT AS score
    FROM contents JOIN ranked_partners ON track1 = contents.track_uri AND rank <= 10
    GROUP BY pid, track2
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY score DESC, track_uri)::INT AS rank,
       track_uri, score
FROM candidates ANTI JOIN contents USING (pid, track_uri)
QUALIFY rank <= 10
"""

BACKTEST_HIT_RATES = """
WITH firsts AS (
    SELECT pid, track_uri, min(pos) AS pos, count(*) AS n
    FROM tracks_in_playlist WHERE track_uri IS NOT NULL GROUP BY pid, track_uri
),
tests AS (
    SELECT pid, list(track_uri ORDER BY pos, track_uri)[-1] AS hidden,
           list(track_uri ORDER BY pos, track_uri)[-2] AS seed
    FROM firsts GROUP BY pid HAVING count(*) >= 5
),
remaining AS (FROM firsts f ANTI JOIN tests t ON t.pid = f.pid AND hidden = track_uri),
scores AS (
    SELECT a.track_uri AS seed, b.track_uri,
           sum(a.n * b.n) AS pairs, sum(b.n) AS occurrences, count(*) AS playlists
    FROM remaining a JOIN remaining b ON a.pid = b.pid AND a.track_uri <> b.track_uri
    GROUP BY ALL
),
outcomes AS (
    SELECT arg_min(track_uri, (-pairs, track_uri)) = hidden AS pairs_hit,
           arg_min(track_uri, (-occurrences, track_uri)) = hidden AS occurrences_hit,
           arg_min(track_uri, (-playlists, track_uri)) = hidden AS playlists_hit
    FROM tests JOIN scores USING (seed) ANTI JOIN remaining USING (pid, track_uri)
    GROUP BY pid, hidden
),
totals AS (
    SELECT unnest(['pairs', 'occurrences', 'playlists']) AS counting,
           (SELECT count(*) FROM tests) AS tested,
           unnest([count(*) FILTER (pairs_hit), count(*) FILTER (occurrences_hit),
                   count(*) FILTER (playlists_hit)]) AS hits
    FROM outcomes
)
SELECT *, hits / nullif(tested, 0) AS hit_rate FROM totals
"""
