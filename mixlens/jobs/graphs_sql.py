"""DuckDB reference queries for the graph jobs."""

from mixlens.jobs.shared_sql import CONTENTS_CTE, SHARED_PLAYLISTS_CTES, TARGET

FAMILIES = f"""
WITH RECURSIVE {SHARED_PLAYLISTS_CTES},
links AS MATERIALIZED (
    SELECT track1, track2 FROM shared_playlists
    JOIN popularity a ON a.track_uri = track1 JOIN popularity b ON b.track_uri = track2
    WHERE shared >= 3 AND 5 * shared >= a.playlists + b.playlists - shared
),
reached(origin, track_uri) AS (
    SELECT track_uri, track_uri FROM popularity
    WHERE track_uri NOT IN (SELECT track1 FROM links WHERE track2 < track1)
    UNION
    SELECT origin, track2 FROM reached JOIN links ON track1 = track_uri WHERE origin < track2
),
families AS (SELECT track_uri, min(origin) AS family FROM reached GROUP BY track_uri)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size FROM families
"""

CHAIN_ENDS = f"""
WITH RECURSIVE {SHARED_PLAYLISTS_CTES},
successors AS MATERIALIZED (SELECT track1, track2 FROM ranked_partners WHERE rank = 1),
chains(track_uri, next_track, end_track, hops) AS (
    SELECT a.track1, a.track2, least(a.track1, a.track2), 0
    FROM successors a JOIN successors b ON b.track1 = a.track2 AND b.track2 = a.track1
    UNION ALL
    SELECT track1, track2, end_track, hops + 1
    FROM chains JOIN successors ON track2 = track_uri AND track1 <> next_track
)
FROM chains
"""

HOPS_FROM_TARGET = f"""
WITH RECURSIVE {SHARED_PLAYLISTS_CTES},
links AS MATERIALIZED (SELECT track1, track2 FROM shared_playlists WHERE shared >= 3),
reached(track_uri, hops, via) USING KEY (track_uri) AS (
    SELECT track_uri, 0, NULL::VARCHAR FROM popularity WHERE track_uri = {TARGET}
    UNION ALL
    SELECT track2, min(hops) + 1, min(track1)
    FROM reached JOIN links ON track1 = track_uri
    WHERE track2 NOT IN (SELECT track_uri FROM recurring.reached)
    GROUP BY track2
)
FROM reached
"""

PAGERANK = f"""
WITH RECURSIVE {SHARED_PLAYLISTS_CTES},
shares AS MATERIALIZED (
    SELECT track1, track2, shared / sum(shared) OVER (PARTITION BY track1) AS share
    FROM shared_playlists
    UNION ALL
    SELECT track_uri, track_uri, NULL FROM popularity
    WHERE track_uri NOT IN (SELECT track1 FROM shared_playlists)
),
walk(step, track_uri, score) AS (
    SELECT 0, track_uri, 1 / count(*) OVER () FROM popularity
    UNION ALL
    SELECT step + 1, track2,
           (0.15 + 0.85 * sum(sum(if(share IS NULL, score, 0))) OVER ()) / count(*) OVER ()
           + 0.85 * coalesce(sum(score * share), 0)
    FROM walk JOIN shares ON track1 = track_uri WHERE step < 10
    GROUP BY step, track2
)
SELECT track_uri, score FROM walk WHERE step = 10
"""

WALK_FROM_TARGET = f"""
WITH RECURSIVE {CONTENTS_CTE},
degrees AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY track_uri) AS playlists,
           count(*) OVER (PARTITION BY pid) AS length
    FROM contents
),
walk(step, track_uri, score) AS (
    SELECT DISTINCT 0, track_uri, 1::DOUBLE FROM contents WHERE track_uri = {TARGET}
    UNION ALL
    SELECT step + 1, track_uri, 0.85 * sum(pool / length) + if(track_uri = {TARGET}, 0.15, 0)
    FROM (
        SELECT step, pid, sum(score / playlists) AS pool
        FROM walk JOIN degrees USING (track_uri) WHERE step < 10 GROUP BY step, pid
    ) JOIN degrees USING (pid)
    GROUP BY step, track_uri
)
SELECT track_uri, score FROM walk WHERE step = 10
"""

DENSE_CORE = f"""
WITH RECURSIVE {CONTENTS_CTE},
peeled(pid, track_uri, stable) AS (
    SELECT pid, track_uri, false FROM contents
    UNION ALL
    SELECT pid, track_uri, bool_and(strong) OVER () FROM (
        SELECT pid, track_uri, count(*) OVER (PARTITION BY pid) >= 5
                               AND count(*) OVER (PARTITION BY track_uri) >= 5 AS strong
        FROM peeled WHERE NOT stable
    )
    QUALIFY strong
)
SELECT pid, track_uri FROM peeled WHERE stable
"""
