"""Time expressions: archive-hour keys, timestamp parsing and range predicates.

All of them assume a UTC session (see ``tidemark.session.configure``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Archive files are named ``YYYY-MM-DD-H.json.gz`` with the hour not zero-padded.
ARCHIVE_KEY_FORMAT = "yyyy-MM-dd-H"
ARCHIVE_FILE_PATTERN = r"(\d{4}-\d{2}-\d{2}-\d{1,2})\.json(?:\.gz)?"
# Accepted event-time text: ISO-8601 date and time, optional fraction, then Z or an offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_hour_of_file(path: Column | str) -> Column:
    """The UTC hour an archive file name (or a path containing it) names.

    ``2025-03-29-7.json.gz`` gives 2025-03-29 07:00; a name that does not name
    an hour (including hour 24 and above) gives null. Works on bare names and on
    full paths, so it serves ``_metadata.file_path`` as well.
    """
    key = F.regexp_extract(_col(path), ARCHIVE_FILE_PATTERN, 1)
    return F.try_to_timestamp(F.nullif(key, F.lit("")), F.lit(ARCHIVE_KEY_FORMAT))


def archive_key(ts: Column | str, lag_hours: int = 0) -> Column:
    """Archive-file key ``yyyy-MM-dd-H`` of an instant minus ``lag_hours`` hours."""
    shifted = _col(ts)
    if lag_hours:
        shifted = shifted - F.make_dt_interval(F.lit(0), F.lit(lag_hours))
    return F.date_format(shifted, ARCHIVE_KEY_FORMAT)


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with a zone (``Z`` or ``+hh:mm``) as a UTC instant, truncated
    to the millisecond; any other form gives null."""
    t = _col(text)
    parsed = F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))
    return F.date_trunc("millisecond", parsed)


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second, truncating (09:59:59.999 gives 09:59:59)."""
    return F.date_trunc("second", _col(ts))


def event_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(ts))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and ISO text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def in_date_range(ts: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """True when the UTC date of ``ts`` lies in ``[start, end]``, both included.

    Written as a half-open instant range so Parquet min/max statistics and
    partition filters apply; a null instant is never in range and a reversed
    range matches nothing.
    """
    lo = as_instant(as_date(start))
    hi = as_instant(as_date(end) + dt.timedelta(days=1))
    c = _col(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def since_days(ts: Column | str, as_of: dt.datetime | str, days: int) -> Column:
    """True when ``ts`` is at or after ``as_of`` minus ``days`` x 24 hours (no upper bound)."""
    lo = as_instant(as_of) - dt.timedelta(days=days)
    return _col(ts) >= F.lit(lo)


def month_to_date(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """The default dashboard range: first day of ``as_of``'s month through ``as_of``."""
    d = as_date(as_of)
    return d.replace(day=1), d


def hour_floor(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", _col(ts))
