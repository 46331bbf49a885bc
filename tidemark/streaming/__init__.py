"""Incremental jobs on Structured Streaming.

Each job reads a file stream (landed archive files or the lake), keeps its
progress in a checkpoint, and in ``foreachBatch`` rewrites whole archive hours
with dynamic partition overwrite, so a replayed or restarted batch replaces
rather than adds. ``run`` drives a job over everything available and stops.
"""

from tidemark.streaming.jobs import (
    activity_stream,
    hourly_type_counts_stream,
    lake_ingest_stream,
    refresh_star_table,
    run,
    watch_counts_stream,
)

__all__ = [
    "activity_stream",
    "hourly_type_counts_stream",
    "lake_ingest_stream",
    "refresh_star_table",
    "run",
    "watch_counts_stream",
]
