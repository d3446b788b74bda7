"""Normalize track and playlist names into keys for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim


def normalize_track_title(track_name: Column | str) -> Column:
    """Lowercase the title, collapse ASCII whitespace to single spaces and trim."""
    return trim(regexp_replace(lower(track_name), r"\s+", " "))


def normalize_playlist_name(playlist_name: Column | str) -> Column:
    """Lowercase the name and strip punctuation, emoji and padding, keeping words in any script."""
    return trim(regexp_replace(lower(playlist_name), r"[^\p{L}\p{M}\p{Nd}]+", " "))
