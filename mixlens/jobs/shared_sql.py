"""Common table expressions shared by the DuckDB reference queries."""

from mixlens.operators.target import DEFAULT_TARGET

TARGET = f"'{DEFAULT_TARGET}'"

UNION_COLUMNS = """table_name, pid, playlist_name, num_followers, track_uri, pos, track_name,
    duration_ms, artist_uri, artist_name, album_uri, album_name"""

CONTENTS_CTE = """contents AS (
    SELECT DISTINCT pid, track_uri FROM tracks_in_playlist WHERE track_uri IS NOT NULL
)"""

SHARED_PLAYLISTS_CTES = f"""{CONTENTS_CTE},
popularity AS (SELECT track_uri, count(*) AS playlists FROM contents GROUP BY ALL),
shared_playlists AS (
    SELECT a.track_uri AS track1, b.track_uri AS track2, count(*) AS shared
    FROM contents a JOIN contents b ON a.pid = b.pid AND a.track_uri <> b.track_uri
    GROUP BY ALL
),
ranked_partners AS (
    SELECT *, row_number() OVER (PARTITION BY track1 ORDER BY shared DESC, track2)::INT AS rank
    FROM shared_playlists
)"""

PAIR_SCORES_CTES = """repeats AS (
    SELECT pid, track_uri, count(*) AS n FROM tracks_in_playlist GROUP BY ALL
),
pair_scores AS (
    SELECT a.track_uri AS track1, b.track_uri AS track2,
           sum(a.n * b.n)::BIGINT AS pairs, sum(b.n)::BIGINT AS occurrences, count(*) AS playlists
    FROM repeats a JOIN repeats b ON a.pid = b.pid AND a.track_uri <> b.track_uri
    GROUP BY ALL
)"""

TRACK_ARTISTS_CTE = """track_artists AS (
    SELECT track_uri, min(artist_uri) AS artist_uri
    FROM tracks WHERE artist_uri IS NOT NULL GROUP BY track_uri
)"""

FOLLOWERS_CTE = "followed AS (SELECT pid, max(num_followers) AS followers FROM playlists GROUP BY pid)"

LATEST_VERSIONS_CTE = """latest AS (
    SELECT * FROM playlist_updates
    QUALIFY row_number() OVER (
        PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, update_id DESC
    ) = 1
)"""


def json_type_check_sql(json_expr: str, path: str, expected_type: str) -> str:
    """Return a SQL predicate that checks a JSON field is absent, null or of the expected type."""
    actual_type = f"coalesce(json_type({json_expr}, '{path}'), 'NULL')"
    if expected_type in ("INT", "BIGINT"):
        cast_check = f"try_cast(json_extract_string({json_expr}, '{path}') AS {expected_type}) IS NOT NULL"
        return f"({actual_type} = 'NULL' OR {actual_type} IN ('BIGINT', 'UBIGINT') AND {cast_check})"
    return f"{actual_type} IN ('NULL', '{expected_type}')"


def lowercase_sql(text: str) -> str:
    """Return a SQL expression that applies full Unicode lowercasing.

    DuckDB's ``lower`` does not special-case the dotted I or the final sigma.
    """
    final_sigma = (
        rf"regexp_replace({text}, '([\p{{Lu}}\p{{Ll}}]\pM*)Σ(\PL|$)', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"
