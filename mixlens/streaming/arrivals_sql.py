"""DuckDB reference queries for the final output of arrival streams with no batch equivalent."""

from mixlens.jobs.ingest_sql import PARSED_SLICES_CTES
from mixlens.jobs.shared_sql import SHARED_PLAYLISTS_CTES

INGESTED_ENTRIES = f"""
WITH {PARSED_SLICES_CTES}
SELECT file_name, pid, pos, track_uri, artist_uri
FROM slice_entries JOIN lenient_files USING (file_name)
"""

ANSWERS_BY_PLAYLISTS = f"""
WITH {SHARED_PLAYLISTS_CTES}
SELECT request_id, track_uri AS track1, track2, coalesce(shared, 0) AS shared
FROM target_requests LEFT JOIN (FROM ranked_partners WHERE rank = 1) p ON p.track1 = track_uri
"""
