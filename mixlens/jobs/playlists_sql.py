"""DuckDB reference queries for the descriptive analytics jobs."""

from mixlens.jobs.shared_sql import (
    CONTENTS_CTE,
    FOLLOWERS_CTE,
    SHARED_PLAYLISTS_CTES,
    TRACK_ARTISTS_CTE,
    lowercase_sql,
)

_POSITIONS_CTE = """slots AS (
    SELECT pid, pos::BIGINT AS pos, min(track_uri) AS track_uri
    FROM tracks_in_playlist WHERE track_uri IS NOT NULL GROUP BY pid, pos
)"""

POPULARITY_RANKS = """
WITH counted AS (
    SELECT track_uri, count(*) AS entries, count(DISTINCT pid) AS playlists
    FROM tracks_in_playlist WHERE track_uri IS NOT NULL GROUP BY track_uri
)
SELECT *, rank() OVER (ORDER BY playlists DESC) AS popularity_rank,
       sum(playlists) OVER (ORDER BY playlists DESC) / sum(playlists) OVER () AS cumulative_share
FROM counted
"""

ARTIST_REACH = f"""
WITH {TRACK_ARTISTS_CTE}, {FOLLOWERS_CTE},
credited AS (FROM tracks_in_playlist JOIN track_artists USING (track_uri)),
best_known AS (
    SELECT artist_uri, track_uri AS top_track FROM credited GROUP BY artist_uri, track_uri
    QUALIFY row_number() OVER (
        PARTITION BY artist_uri ORDER BY count(DISTINCT pid) DESC, track_uri
    ) = 1
)
SELECT artist_uri, sum(n)::BIGINT AS entries, count(*) AS playlists,
       sum(n) / count(*) AS tracks_per_playlist,
       coalesce(sum(followers), 0)::BIGINT AS followers, top_track
FROM (SELECT artist_uri, pid, count(*) AS n FROM credited GROUP BY ALL)
LEFT JOIN followed USING (pid) JOIN best_known USING (artist_uri)
GROUP BY artist_uri, top_track
"""

PROFILES = """
WITH facts AS (
    SELECT track_uri, min(artist_uri) AS artist_uri,
           max(duration_ms) FILTER (duration_ms > 0) AS duration
    FROM tracks GROUP BY track_uri
),
described AS (FROM tracks_in_playlist LEFT JOIN facts USING (track_uri)),
leaders AS (
    SELECT pid, artist_uri AS top_artist, count(*) AS n
    FROM described WHERE artist_uri IS NOT NULL GROUP BY pid, artist_uri
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY n DESC, artist_uri) = 1
)
SELECT pid, count(pos) AS entries, count(DISTINCT track_uri) AS distinct_tracks,
       count(DISTINCT artist_uri) AS distinct_artists,
       coalesce(sum(duration), 0)::BIGINT AS duration_ms, top_artist,
       n / count(pos) AS top_artist_share
FROM (SELECT pid FROM playlists UNION SELECT pid FROM tracks_in_playlist)
LEFT JOIN described USING (pid) LEFT JOIN leaders USING (pid)
GROUP BY pid, top_artist, n
"""

TRANSITIONS = f"""
WITH {_POSITIONS_CTE}
SELECT a.track_uri AS track1, b.track_uri AS track2, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.track_uri) AS share
FROM slots a JOIN slots b ON a.pid = b.pid AND b.pos = a.pos + 1 AND a.track_uri <> b.track_uri
GROUP BY a.track_uri, b.track_uri
"""

ARTIST_RUNS = f"""
WITH {_POSITIONS_CTE}, {TRACK_ARTISTS_CTE},
islands AS (
    SELECT *, pos - row_number() OVER (PARTITION BY pid, artist_uri ORDER BY pos) AS island
    FROM slots JOIN track_artists USING (track_uri)
)
SELECT pid, min(pos)::INT AS first_pos, artist_uri, count(*) AS run_length,
       count(DISTINCT track_uri) AS distinct_tracks
FROM islands GROUP BY pid, artist_uri, island HAVING count(*) >= 3
"""

WHOLE_ALBUMS = f"""
WITH {CONTENTS_CTE},
albums AS (
    SELECT *, count(*) OVER (PARTITION BY album_uri) AS album_tracks
    FROM (SELECT DISTINCT album_uri, track_uri FROM tracks WHERE album_uri <> '')
)
SELECT pid, album_uri, album_tracks, album_tracks / length AS playlist_share
FROM (SELECT *, count(*) OVER (PARTITION BY pid) AS length FROM contents)
JOIN albums USING (track_uri)
GROUP BY pid, album_uri, album_tracks, length HAVING count(*) = album_tracks AND album_tracks >= 3
"""

TOP_TRACKS_BY_NAME = rf"""
WITH {CONTENTS_CTE},
keyed AS (
    SELECT DISTINCT pid,
           trim(regexp_replace({lowercase_sql("playlist_name")}, '[^\pL\pM\p{{Nd}}]+', ' ', 'g'), ' ')
               AS name_key
    FROM playlists
),
named AS (
    SELECT *, count(*) OVER (PARTITION BY name_key) AS name_playlists
    FROM keyed WHERE name_key <> ''
)
SELECT name_key,
       row_number() OVER (PARTITION BY name_key ORDER BY count(*) DESC, track_uri)::INT AS rank,
       track_uri, count(*) AS track_playlists, name_playlists
FROM named JOIN contents USING (pid) WHERE name_playlists >= 3
GROUP BY name_key, track_uri, name_playlists
QUALIFY rank <= 10
"""

COHESION = f"""
WITH {SHARED_PLAYLISTS_CTES},
fits AS (
    SELECT a.pid, a.track_uri, count(*) FILTER (shared > 1) AS fit
    FROM contents a JOIN contents b ON a.pid = b.pid
    JOIN shared_playlists ON track1 = a.track_uri AND track2 = b.track_uri
    GROUP BY ALL
)
SELECT pid, count(*) AS distinct_tracks, avg(fit) / (count(*) - 1) AS cohesion,
       first(track_uri ORDER BY fit, track_uri) AS odd_track, min(fit) AS odd_fit
FROM fits GROUP BY pid
"""
