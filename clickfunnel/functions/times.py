"""Zone-free arithmetic on TIMESTAMP_NTZ values.

Event times are wall-clock times without a zone. Several built-in functions
(``date_trunc``, ``date_format``, ``timestamp_diff``) pass a TIMESTAMP_NTZ
through the session time zone, which moves wall times that fall in a daylight
saving gap. These helpers work on the timestamp's own fields instead, so
results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, read as wall time."""
    instant = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts), F.lit("UTC")
    )
    return F.unix_micros(instant)


def as_instant(ts: Column) -> Column:
    """The TIMESTAMP instant whose UTC wall time equals a TIMESTAMP_NTZ."""
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts), F.lit("UTC")
    )


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))


def truncate_to_hour(ts: Column) -> Column:
    """Start of the hour of a TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a TIMESTAMP_NTZ, fraction dropped."""
    return F.substring(ts.cast("string"), 1, 19)


def truncated_div(x: Column, n: int) -> Column:
    """``x / n`` rounded toward zero, as BIGINT."""
    return F.when(x >= 0, F.floor(x / F.lit(n))).otherwise(-F.floor(-x / F.lit(n))).cast("bigint")


def whole_minutes_between(earlier: Column, later: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    return truncated_div(epoch_micros(later) - epoch_micros(earlier), MICROS_PER_MINUTE)


def whole_seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return truncated_div(epoch_micros(later) - epoch_micros(earlier), MICROS_PER_SECOND)
