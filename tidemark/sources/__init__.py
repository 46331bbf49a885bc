"""Readers and writers: landing files, the lake, the activity table and star storage."""

from tidemark.sources.activity import (
    append_activity,
    read_activity,
    read_flat_activity,
    write_activity_hours,
    write_table,
)
from tidemark.sources.lake import (
    path_exists,
    read_lake,
    replace_hours,
    tolerant_scan,
    write_lake,
    write_partitions,
)
from tidemark.sources.landing import archive_hour_scan, landed_files, read_landing
from tidemark.sources.stars import (
    StarTable,
    StarTableError,
    VersionedTable,
    ensure_star_table,
    load_staging,
    read_hourly_counts,
    require_valid,
    write_hourly_counts,
)

__all__ = [
    "VersionedTable",
    "StarTable",
    "StarTableError",
    "append_activity",
    "ensure_star_table",
    "archive_hour_scan",
    "landed_files",
    "load_staging",
    "path_exists",
    "read_activity",
    "read_flat_activity",
    "read_hourly_counts",
    "read_lake",
    "read_landing",
    "replace_hours",
    "require_valid",
    "tolerant_scan",
    "write_activity_hours",
    "write_hourly_counts",
    "write_lake",
    "write_partitions",
    "write_table",
]
