"""Column expressions that turn one raw collector log line into event fields.

A log line is ``|``-separated text with no header and no quoting. Fields are
addressed by zero-based position; the jobs read six of them. Everything here is
a native Spark Column expression, so parsing runs inside whole-stage codegen on
the executors that scan the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfunnel.functions import times

# Field separator of the collector logs.
SEPARATOR = "|"

# A line must keep at least this many fields once trailing empty fields are dropped.
MIN_FIELDS = 28

# Zero-based positions of the fields the jobs use.
USER_ID_POS = 0
TIME_POS = 2
EVENT_NAME_POS = 3
CATEGORY_POS = 4
ACTION_POS = 5
SESSION_ID_POS = 27

# Accepted time text: a date, optionally a time of day, optionally a fraction after it.
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"

# Reasons a line is rejected.
REASON_SHORT = "short"
REASON_BAD_TIME = "bad_time"


def split_fields(value: Column, sep: str = SEPARATOR) -> Column:
    """Split a line at every ``sep`` and drop trailing empty fields.

    A blank line, or one made only of separators, gives an empty array. The
    separator is a single literal character, so the split needs no regex.
    """
    # Trimming goes through the whole line, so only lines that end with a separator are trimmed.
    trimmed = F.when(value.endswith(sep), F.rtrim(value, F.lit(sep))).otherwise(value)
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "\\" + sep, -1)
    )


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` of a split line; null when the line is shorter."""
    return F.get(fields, pos)


def event_token(category: Column, action: Column, event_name: Column) -> Column:
    """Event token ``category:action:event``; empty parts keep both colons."""
    return F.concat(category, F.lit(":"), action, F.lit(":"), event_name)


def parse_event_time(text: Column) -> Column:
    """Second-precision TIMESTAMP_NTZ from log time text, or null when invalid.

    Accepts ``yyyy-MM-dd`` (midnight), ``yyyy-MM-dd HH:mm:ss`` and the latter with a
    ``.digits`` fraction, which is dropped rather than rounded. Impossible calendar
    dates or times (``2024-04-31``, ``24:00:00``) give null. No time zone is applied.
    """
    return F.when(text.rlike(TIME_SHAPE), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_full_time(text: Column) -> Column:
    """Like :func:`parse_event_time` but the time of day is required."""
    shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
    return F.when(text.rlike(shape), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def event_date(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP_NTZ."""
    return F.to_date(ts)


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a timestamp, keeping TIMESTAMP_NTZ."""
    return times.truncate_to_second(ts)


def file_arrival_date(file_name: Column) -> Column:
    """Arrival date from a log path ``raw/<yyyy-MM-dd>/<host>/<file>``."""
    return F.regexp_extract(file_name, r"^[^/]*/([^/]*)/", 1).try_cast("date")
