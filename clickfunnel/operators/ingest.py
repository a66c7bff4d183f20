"""Raw log lines to the event fact table.

Input is any DataFrame with a ``value`` column holding one log line (plus, when
available, ``file_name`` and ``line_no``). Parsing is a single narrow projection
over the scan: no shuffle, and the Parquet or text reader streams straight
into the partitioned writer.

A line is bad when fewer than 28 fields remain after trailing empty fields are
dropped (``short``), or when its time is not a real ``yyyy-MM-dd[ HH:mm:ss[.f]]``
(``bad_time``). Good lines give ``user_id`` (field 0), ``session_id`` (field 27),
``event_ts`` (field 2, fraction dropped, midnight for a date alone), the token
``category:action:event`` (fields 4, 5, 3) and ``event_dt``, all verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfunnel.functions import fields as fl

EVENT_COLUMNS = ["event_dt", "session_id", "user_id", "event_ts", "event"]
EVENT_SCHEMA = "event_dt date, session_id string, user_id string, event_ts timestamp_ntz, event string"


def parse_log_fields(lines: DataFrame) -> DataFrame:
    """Per line: field count, ``ok`` (enough fields) and the six named fields.

    Keeps every input column; the six fields are null on short lines.
    """
    parsed = lines.withColumn("_f", fl.split_fields(F.col("value")))
    n = F.size(F.col("_f")).cast("int")
    ok = n >= fl.MIN_FIELDS

    def pick(pos: int) -> Column:
        return F.when(ok, fl.field(F.col("_f"), pos))

    return parsed.select(
        *lines.columns,
        n.alias("n_fields"),
        ok.alias("ok"),
        pick(fl.USER_ID_POS).alias("user_id"),
        pick(fl.TIME_POS).alias("time_text"),
        pick(fl.EVENT_NAME_POS).alias("event_name"),
        pick(fl.CATEGORY_POS).alias("category"),
        pick(fl.ACTION_POS).alias("action"),
        pick(fl.SESSION_ID_POS).alias("session_id"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Fields, token, time and a rejection ``reason`` (null for good lines)."""
    # The time is a column of its own first, so that each line's time is parsed once for all that depends on it.
    p = parse_log_fields(lines).withColumn("_ts", fl.parse_event_time(F.col("time_text")))
    ts = F.col("_ts")
    return p.select(
        *lines.columns,
        "n_fields",
        "ok",
        "user_id",
        "session_id",
        "time_text",
        ts.alias("event_ts"),
        fl.event_date(ts).alias("event_dt"),
        fl.event_token(F.col("category"), F.col("action"), F.col("event_name")).alias("event"),
        F.when(~F.col("ok"), F.lit(fl.REASON_SHORT))
        .when(ts.isNull(), F.lit(fl.REASON_BAD_TIME))
        .alias("reason"),
    )


def with_line_fields(lines: DataFrame, positions: dict[str, int]) -> DataFrame:
    """Add named raw fields (zero-based positions) of each line, null when absent."""
    parts = fl.split_fields(F.col("value"))
    return lines.withColumns({name: fl.field(parts, pos) for name, pos in positions.items()})


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, in one pass.

    Each row yields itself or nothing. Unlike a filter, this is not pushed below
    the projection that parses the line (or below a repartition feeding it), so
    the parse is evaluated once per line, on the tasks that hold the line.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(kept))


def good_events(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Event rows of the good lines; bad lines are skipped.

    ``keep`` names extra input columns to carry along (for example ``file_name``).
    """
    p = parse_lines(lines)
    return rows_where(p, F.col("reason").isNull(), [*EVENT_COLUMNS, *(keep or [])])


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: each bad input row with its ``reason``."""
    p = parse_lines(lines)
    return rows_where(p, F.col("reason").isNotNull(), ["file_name", "line_no", "value", "reason"])


def events_or_fail(lines: DataFrame) -> DataFrame:
    """Event rows of every line; evaluating any bad line raises and fails the job."""
    p = parse_lines(lines)
    where = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("file_name", "line_no")]) if (
        "file_name" in lines.columns and "line_no" in lines.columns
    ) else F.lit("input")
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("bad log line ("), F.col("reason"), F.lit(") at "), where)),
    )
    return p.select(
        "event_dt",
        "session_id",
        "user_id",
        "event_ts",
        F.coalesce(guard.cast("string"), F.col("event")).alias("event"),
    )
