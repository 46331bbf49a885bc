"""Column expressions shared by operators and jobs."""

from tidemark.functions.ids import event_id
from tidemark.functions.links import (
    DEFAULT_LINK_LABEL,
    DEFAULT_SITE_ROOT,
    html_escape,
    repo_link,
    repo_url,
)
from tidemark.functions.text import is_blank, normalized_type, strip_space
from tidemark.functions.time import (
    archive_hour_of_file,
    archive_key,
    as_date,
    as_instant,
    event_date,
    hour_floor,
    in_date_range,
    month_to_date,
    parse_iso_instant,
    since_days,
    truncate_to_second,
)

__all__ = [
    "DEFAULT_LINK_LABEL",
    "DEFAULT_SITE_ROOT",
    "archive_hour_of_file",
    "archive_key",
    "as_date",
    "as_instant",
    "event_date",
    "event_id",
    "hour_floor",
    "html_escape",
    "in_date_range",
    "is_blank",
    "month_to_date",
    "normalized_type",
    "parse_iso_instant",
    "repo_link",
    "repo_url",
    "since_days",
    "strip_space",
    "truncate_to_second",
]
