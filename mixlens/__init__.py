"""Playlist analytics on Apache Spark.

``jobs`` and ``streaming`` contain the runnable jobs, which read from an input root and write to an
output root. ``operators`` exposes the same logic as DataFrame transformations, built on the
skew-resistant query patterns in ``plans``. ``sources`` and ``stores`` handle I/O.
"""

__version__ = "0.2.0"
