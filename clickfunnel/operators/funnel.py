"""Conversion funnels over stored session rows.

Every funnel is one pass over the sessions of a date range: the date filter is
on the ``event_dt`` partition column, so stored runs are partition-pruned and
only ``events`` (plus ``event_dt``) is read. Each row gets its funnel depth from
a native expression, and all step counts come from one aggregation whose
partial sums are combined map-side; the only exchange carries one partial row
per task. No step count needs a join or a second scan.

``total_events`` counts sessions (each stored row once, exact repeats again).
``funnel_stepK`` counts sessions reaching step K. Over an empty range the total
is 0 and every step count is null, as a SQL sum over no rows is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfunnel.functions import steps as st


def _date(value: str | dt.date, name: str) -> dt.date:
    if value is None or value == "":
        raise ValueError(f"{name} is required")
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_date_range(sessions: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Sessions whose start date lies in ``[start, end]``; all columns unchanged."""
    lo, hi = _date(start, "start date"), _date(end, "end date")
    return sessions.where((F.col("event_dt") >= F.lit(lo)) & (F.col("event_dt") <= F.lit(hi)))


def step_counts(depth: Column, n_steps: int, prefix: str = "funnel_step") -> list[Column]:
    """``sum`` per step of sessions at or beyond it; null over no rows."""
    return [
        F.sum(F.when(depth >= k, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(f"{prefix}{k}")
        for k in range(1, n_steps + 1)
    ]


def funnel_from_depth(rows: DataFrame, n_steps: int, depth_col: str = "depth") -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("total_events"), *step_counts(F.col(depth_col), n_steps))


def with_ordered_depth(sessions: DataFrame, steps: Sequence[str]) -> DataFrame:
    return sessions.withColumn("depth", st.ordered_depth(F.col("events"), steps))


def with_timed_depth(sessions: DataFrame, steps: Sequence[str], max_gap_minutes: int = st.DEFAULT_MAX_GAP_MINUTES) -> DataFrame:
    """Timed depth of rows whose ``events`` is timed path text or an array."""
    ev = F.col("events")
    if dict(sessions.dtypes)["events"] == "string":
        times = st.step_times_from_text(ev, steps)
    else:
        times = st.step_times(ev, steps)
    return sessions.withColumn("depth", st.timed_depth_from_times(times, max_gap_minutes))


def ordered_funnel(sessions: DataFrame, steps: Sequence[str], start, end) -> DataFrame:
    """One row ``total_events, funnel_step1..N`` of the in-order funnel (LIKE fragments)."""
    steps = st.check_steps(steps)
    rows = in_date_range(sessions, start, end).select("events")
    return funnel_from_depth(with_ordered_depth(rows, steps), len(steps))


def timed_funnel(
    sessions: DataFrame,
    steps: Sequence[str],
    start,
    end,
    max_gap_minutes: int = st.DEFAULT_MAX_GAP_MINUTES,
    cache: bool = False,
) -> DataFrame:
    """One row of the timed funnel: each step within ``max_gap_minutes`` of the one before."""
    steps = st.check_steps(steps)
    if max_gap_minutes is None or int(max_gap_minutes) < 0:
        raise ValueError("max_gap_minutes must be a non-negative integer")
    rows = in_date_range(sessions, start, end).select("events")
    out = funnel_from_depth(with_timed_depth(rows, steps, int(max_gap_minutes)), len(steps))
    if cache:
        out = out.persist(StorageLevel.MEMORY_ONLY)
    return out


def funnel_by_day(rows_with_depth: DataFrame, n_steps: int) -> DataFrame:
    """Funnel counts per session start date; days without sessions give no row."""
    return (
        rows_with_depth.groupBy("event_dt")
        .agg(F.count(F.lit(1)).alias("total_events"), *step_counts(F.col("depth"), n_steps))
    )


def distinct_user_funnel(rows_with_depth: DataFrame, n_steps: int) -> DataFrame:
    """Funnel in distinct users: a user reaches step K when any one session does.

    Each user's deepest session is found by a combinable ``max`` keyed on the
    user, then the step counts are one global aggregation.
    """
    per_user = rows_with_depth.groupBy("user_id").agg(F.max("depth").alias("depth"))
    return per_user.agg(
        F.count(F.lit(1)).alias("total_users"), *step_counts(F.col("depth"), n_steps, prefix="users_step")
    )


def approx_distinct_user_funnel(rows_with_depth: DataFrame, n_steps: int, rsd: float = 0.01) -> DataFrame:
    """Distinct-user funnel from HyperLogLog++ sketches: one pass, no shuffle on users.

    With ``rsd=0.01`` the counts stay well inside a 5% error bound. Over no rows
    the total is 0 and the steps are null.
    """
    any_rows = F.count(F.lit(1)) > 0
    steps = [
        F.when(any_rows, F.approx_count_distinct(F.when(F.col("depth") >= k, F.col("user_id")), rsd))
        .cast("bigint")
        .alias(f"users_step{k}")
        for k in range(1, n_steps + 1)
    ]
    return rows_with_depth.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("total_users"), *steps)


def drop_off(funnel_row: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Per step: sessions reached, reached at the step before, lost, and the rate."""
    steps = st.check_steps(steps)
    entries = []
    for k, s in enumerate(steps, start=1):
        prev = "total_events" if k == 1 else f"funnel_step{k - 1}"
        entries.append(
            F.struct(
                F.lit(k).alias("step_index"),
                F.lit(s).alias("step"),
                F.col(f"funnel_step{k}").alias("reached"),
                F.col(prev).alias("previous"),
            )
        )
    rows = funnel_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
    return rows.select(
        F.col("step_index").cast("int"),
        "step",
        F.col("reached").cast("bigint"),
        F.col("previous").cast("bigint"),
        (F.col("previous") - F.col("reached")).cast("bigint").alias("dropped"),
        F.when(F.col("previous") > 0, F.col("reached") / F.col("previous")).cast("double").alias("rate"),
    )


def conversion_minutes_by_day(
    timed_rows: DataFrame, steps: Sequence[str], max_gap_minutes: int = st.DEFAULT_MAX_GAP_MINUTES
) -> DataFrame:
    """Sessions per (start date, whole minutes from the first to the last step) among completed funnels.

    ``timed_rows`` holds ``event_dt`` and decoded ``events``. A session counts
    when it passes every step under the gap rule of the timed funnel.
    """
    steps = st.check_steps(steps)
    t = timed_rows.select("event_dt", st.step_times(F.col("events"), steps).alias("_t"))
    done = t.where(st.timed_depth_from_times(F.col("_t"), max_gap_minutes) == len(steps))
    minutes = st.gap_minutes(F.col("_t")[0], F.col("_t")[len(steps) - 1]).cast("bigint")
    return done.groupBy("event_dt", minutes.alias("minutes_to_convert")).agg(F.count(F.lit(1)).alias("sessions"))


def funnel_by_segment(segmented_sessions: DataFrame, steps: Sequence[str], start, end) -> DataFrame:
    """Ordered funnel counts per (device, country) segment of the sessions in a date range.

    ``segmented_sessions`` holds ``event_dt``, ``device``, ``country`` and ``events``.
    Segments without sessions in the range give no row.
    """
    steps = st.check_steps(steps)
    rows = in_date_range(segmented_sessions, start, end).select("device", "country", "events")
    with_depth = with_ordered_depth(rows, steps)
    return with_depth.groupBy("device", "country").agg(
        F.count(F.lit(1)).alias("total_events"), *step_counts(F.col("depth"), len(steps))
    )
