"""Structured Streaming jobs that keep stored tables up to date.

Each job processes all available input, then returns its table. When rerun with the same
``output_root``, it resumes where it left off. ``files_per_batch`` sets the micro-batch size. With
``poll_seconds``, a job polls for new input at that interval until it is stopped.
A missing input is an error, unless the job is polling.
"""
