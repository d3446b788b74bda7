"""DuckDB reference queries for the similarity jobs."""

from mixlens.jobs.shared_sql import (
    CONTENTS_CTE,
    PAIR_SCORES_CTES,
    SHARED_PLAYLISTS_CTES,
    TARGET,
    TRACK_ARTISTS_CTE,
)


def _most_similar_sql(counting: str, condition: str) -> str:
    return f"""
    WITH {PAIR_SCORES_CTES},
    winners AS (
        FROM pair_scores WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY track1 ORDER BY {counting} DESC, track2) = 1
    )
    SELECT track1, a.track_name AS track1Name, track2, b.track_name AS track2Name,
           {counting} AS count
    FROM winners JOIN tracks a ON a.track_uri = track1 JOIN tracks b ON b.track_uri = track2
    """


MOST_SIMILAR_BY_PAIRS = _most_similar_sql("pairs", f"track1 = {TARGET}")
MOST_SIMILAR_BY_OCCURRENCES = _most_similar_sql("occurrences", f"track1 = {TARGET}")
MOST_SIMILAR_BY_PLAYLISTS = _most_similar_sql("playlists", f"track1 = {TARGET}")
MOST_SIMILAR_PER_TRACK = _most_similar_sql("pairs", "true")

TARGET_PLAYLISTS = f"""
SELECT pid, occurrences, first_pos, count(*) AS entries
FROM tracks_in_playlist JOIN (
    SELECT pid, count(*) AS occurrences, min(pos) AS first_pos
    FROM tracks_in_playlist WHERE track_uri = {TARGET} GROUP BY pid
) USING (pid)
GROUP BY ALL
"""

TARGET_COOCCURRENCE = f"""
WITH {PAIR_SCORES_CTES}
SELECT track2 AS track_uri, pairs, occurrences, playlists FROM pair_scores WHERE track1 = {TARGET}
"""

TARGET_AFFINITY = f"""
WITH {SHARED_PLAYLISTS_CTES},
counted AS (
    SELECT track2 AS track_uri, shared, b.playlists, a.playlists::DOUBLE AS with_target,
           (SELECT count(DISTINCT pid)::DOUBLE FROM contents) AS total
    FROM shared_playlists
    JOIN popularity a ON a.track_uri = track1 JOIN popularity b ON b.track_uri = track2
    WHERE track1 = {TARGET}
)
SELECT track_uri, shared, playlists, shared * total / (playlists * with_target) AS lift,
       (shared * total - playlists * with_target) / nullif(
           sqrt(playlists * (total - playlists) * with_target * (total - with_target)), 0
       ) AS correlation
FROM counted
"""

ALL_PAIR_SCORES = f"WITH {PAIR_SCORES_CTES} FROM pair_scores"

TOP_MATCH_DISAGREEMENTS = f"""
WITH {PAIR_SCORES_CTES}
SELECT track1 AS track_uri, arg_min(track2, (-pairs, track2)) AS by_pairs,
       arg_min(track2, (-occurrences, track2)) AS by_occurrences,
       arg_min(track2, (-playlists, track2)) AS by_playlists
FROM pair_scores GROUP BY track1 HAVING by_pairs <> by_occurrences OR by_pairs <> by_playlists
"""

REQUEST_MATCHES_BY_OCCURRENCES = f"""
WITH {PAIR_SCORES_CTES},
winners AS (
    FROM pair_scores
    QUALIFY row_number() OVER (PARTITION BY track1 ORDER BY occurrences DESC, track2) = 1
)
SELECT request_id, r.track_uri AS track1, track2,
       (SELECT min(track_name) FROM tracks t WHERE t.track_uri = track2) AS track2Name,
       coalesce(occurrences, 0) AS count
FROM target_requests r LEFT JOIN winners w ON w.track1 = r.track_uri
"""

TOP_TEN_SIMILAR_TRACKS = f"""
WITH {SHARED_PLAYLISTS_CTES}
SELECT track1, rank, track2, shared FROM ranked_partners WHERE rank <= 10
"""

MOST_SIMILAR_BY_OVERLAP = f"""
WITH {SHARED_PLAYLISTS_CTES}
SELECT track1, track2, shared, shared / (a.playlists + b.playlists - shared) AS jaccard
FROM shared_playlists
JOIN popularity a ON a.track_uri = track1 JOIN popularity b ON b.track_uri = track2
WHERE shared >= 2
QUALIFY row_number() OVER (PARTITION BY track1 ORDER BY jaccard DESC, track2) = 1
"""

MOST_SIMILAR_PER_ARTIST = f"""
WITH {TRACK_ARTISTS_CTE},
held AS (
    SELECT DISTINCT pid, artist_uri FROM tracks_in_playlist JOIN track_artists USING (track_uri)
),
winners AS (
    SELECT a.artist_uri AS artist1, b.artist_uri AS artist2, count(*) AS shared
    FROM held a JOIN held b ON a.pid = b.pid AND a.artist_uri <> b.artist_uri
    GROUP BY artist1, artist2
    QUALIFY row_number() OVER (PARTITION BY artist1 ORDER BY shared DESC, artist2) = 1
)
SELECT artist1, (SELECT min(artist_name) FROM artists WHERE artist_uri = artist1) AS artist1_name,
       artist2, (SELECT min(artist_name) FROM artists WHERE artist_uri = artist2) AS artist2_name,
       shared
FROM winners
"""

FREQUENT_SETS = f"""
WITH {CONTENTS_CTE},
ones AS (FROM contents QUALIFY count(*) OVER (PARTITION BY track_uri) >= 20),
twos AS (
    SELECT a.pid, a.track_uri || ' ' || b.track_uri AS track_set, b.track_uri AS last, 2 AS set_size
    FROM ones a JOIN ones b ON a.pid = b.pid AND a.track_uri < b.track_uri
    QUALIFY count(*) OVER (PARTITION BY a.track_uri, b.track_uri) >= 20
),
threes AS (
    SELECT a.pid, a.track_set || ' ' || track_uri AS track_set, track_uri AS last, 3 AS set_size
    FROM twos a JOIN ones b ON a.pid = b.pid AND a.last < track_uri
    QUALIFY count(*) OVER (PARTITION BY a.track_set, track_uri) >= 20
),
fours AS (
    SELECT a.pid, a.track_set || ' ' || track_uri, track_uri, 4
    FROM threes a JOIN ones b ON a.pid = b.pid AND a.last < track_uri
)
SELECT track_set, set_size, count(*) AS playlists
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ALL HAVING count(*) >= 20
"""
