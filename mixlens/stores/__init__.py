"""Persistent tables with atomic commits, so that an interrupted job can be rerun safely."""
