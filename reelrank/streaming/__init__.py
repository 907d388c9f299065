"""Structured Streaming jobs that process all available input and return an up-to-date result.

Each job stores its checkpoint and tables in ``output_dir``. Rerun it with the same directory to
ingest new files or recover from a failure.
"""
