"""Reports over events, sessions and log lines.

All of them are aggregations with map-side combining. Where an answer needs
the order of events inside a session (transitions), the session is cut into
one-minute slices so a very long session is spread over many tasks; only a
one-row-per-slice summary is ordered per session to stitch the slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions import steps as st
from clickfunnel.functions.fields import file_arrival_date
from clickfunnel.functions.times import MICROS_PER_SECOND, epoch_micros, whole_seconds_between
from clickfunnel.operators.sessions import KEY, session_bounds
from clickfunnel.sources.storage import scratch_root


def token_counts_daily(events: DataFrame) -> DataFrame:
    """Events per (event_dt, token); tokens compare byte for byte."""
    return events.where(F.col("event_dt").isNotNull()).groupBy("event_dt", "event").agg(F.count(F.lit(1)).alias("n"))


def _duration_s() -> F.Column:
    return whole_seconds_between(F.col("session_min_ts"), F.col("session_max_ts"))


def session_stats_daily(events: DataFrame) -> DataFrame:
    """Per session start date: sessions, events, distinct users, mean duration (s)."""
    b = session_bounds(events)
    return b.groupBy("event_dt").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_events").cast("bigint").alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.avg(_duration_s().cast("double")).alias("avg_duration_s"),
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per event date (HyperLogLog++)."""
    return (
        events.where(F.col("event_dt").isNotNull())
        .groupBy("event_dt")
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))
    )


def approx_duration_quantiles(events: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate session-duration quantiles per start date, rank error about 1/accuracy."""
    b = session_bounds(events)
    q = b.groupBy("event_dt").agg(
        F.percentile_approx(_duration_s().cast("double"), list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{int(round(x * 100))}_s" for x in quantiles]
    return q.select("event_dt", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def top_paths(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent whole paths; ties by path in code-point order."""
    counts = sessions.groupBy("events").agg(F.count(F.lit(1)).alias("sessions"))
    top = counts.orderBy(F.col("sessions").desc(), F.col("events").asc()).limit(n)
    w = Window.orderBy(F.col("sessions").desc(), F.col("events").asc())
    return top.select(F.row_number().over(w).cast("int").alias("top_rank"), "events", "sessions")


def token_transitions(events: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """Counts of (from_token, to_token) for consecutive events in each session.

    Events are ordered by time, then token. A session is cut into time slices;
    transitions inside a slice come from a window over that slice alone, and the
    transition across each slice border joins the last event of one slice to the
    first of the next non-empty one, found over the per-slice summary.
    """
    ev = events.withColumn("_slice", F.floor(epoch_micros(F.col("event_ts")) / F.lit(slice_seconds * MICROS_PER_SECOND)))
    in_slice = Window.partitionBy(*KEY, "_slice").orderBy("event_ts", "event")
    inner = (
        ev.select(*KEY, "_slice", "event", F.lead("event").over(in_slice).alias("_next"))
        .where(F.col("_next").isNotNull())
        .select(F.col("event").alias("from_token"), F.col("_next").alias("to_token"))
    )
    ends = ev.groupBy(*KEY, "_slice").agg(
        F.min(F.struct("event_ts", "event")).alias("_first"), F.max(F.struct("event_ts", "event")).alias("_last")
    )
    across = Window.partitionBy(*KEY).orderBy("_slice")
    borders = (
        ends.select(F.col("_last.event").alias("from_token"), F.lead("_first").over(across).alias("_nf"))
        .where(F.col("_nf").isNotNull())
        .select("from_token", F.col("_nf.event").alias("to_token"))
    )
    return inner.unionByName(borders).groupBy("from_token", "to_token").agg(F.count(F.lit(1)).alias("n"))


def step_gap_distribution(timed_rows: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Sessions per (step_index, whole-minute gap) between consecutive last-seen steps.

    ``timed_rows.events`` is an array of (event_ts, event). No gap limit applies.
    """
    steps = st.check_steps(steps)
    t = timed_rows.select(st.step_times(F.col("events"), steps).alias("_t"))
    gaps = t.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("step_index"), st.gap_minutes(F.col("_t")[k - 2], F.col("_t")[k - 1]).alias("gap_minutes"))
                    for k in range(2, len(steps) + 1)
                ]
            )
        ).alias("g")
    ).select("g.*")
    return (
        gaps.where(F.col("gap_minutes").isNotNull())
        .groupBy(F.col("step_index").cast("int").alias("step_index"), F.col("gap_minutes").cast("bigint").alias("gap_minutes"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def late_lines_report(good: DataFrame) -> DataFrame:
    """Good lines per (arrival date of their file, days between event and arrival)."""
    fd = file_arrival_date(F.col("file_name"))
    return (
        good.select(fd.alias("file_date"), F.datediff(fd, F.col("event_dt")).cast("int").alias("lag_days"))
        .groupBy("file_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def bad_lines_report(bad: DataFrame) -> DataFrame:
    """Bad lines and distinct files per (arrival date, reason)."""
    return (
        bad.select(file_arrival_date(F.col("file_name")).alias("file_date"), "reason", "file_name")
        .groupBy("file_date", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_name").alias("n_files"))
    )


CHECKS = ["min_bound", "max_bound", "event_dt", "bad_piece"]


def validate_timed_rows(decoded: DataFrame) -> DataFrame:
    """One row per stored timed row and failed consistency check.

    ``decoded`` holds ``run_id``, the key, the stored bounds and ``event_dt``, and
    ``events`` decoded to (event_ts, event). Bounds are compared with the
    non-null decoded times.
    """
    times = F.filter(F.transform(F.col("events"), lambda e: e["event_ts"]), lambda t: t.isNotNull())
    rows = decoded.select(
        "run_id",
        *KEY,
        F.array_compact(
            F.array(
                F.when(~F.col("session_min_ts").eqNullSafe(F.array_min(times)), F.lit("min_bound")),
                F.when(~F.col("session_max_ts").eqNullSafe(F.array_max(times)), F.lit("max_bound")),
                F.when(~F.col("event_dt").eqNullSafe(F.to_date("session_min_ts")), F.lit("event_dt")),
                F.when(F.exists("events", lambda e: e["event_ts"].isNull()), F.lit("bad_piece")),
            )
        ).alias("_failed"),
    )
    return rows.select("run_id", *KEY, F.explode("_failed").alias("failed_check"))


def validation_summary(decoded: DataFrame, failures: DataFrame) -> DataFrame:
    """Rows checked and rows failing at least one check, per run."""
    checked = decoded.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_checked"))
    failed = failures.select("run_id", *KEY).distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_failed"))
    return checked.join(failed, "run_id", "left").select(
        "run_id", "rows_checked", F.coalesce("rows_failed", F.lit(0)).alias("rows_failed")
    )


def frequent_sequences(sessions: DataFrame, min_share: float = 0.02, max_len: int = 3) -> DataFrame:
    """Ordered token sequences (length 1..3) contained in at least ``ceil(min_share * n)`` sessions.

    ``sessions`` holds one row per session with its ``events`` path. Containment
    is as a subsequence, not necessarily adjacent. Candidates grow level by level
    from frequent shorter sequences (every subsequence of a frequent sequence is
    frequent), and each session is tested only against candidates built from its
    own frequent tokens: the leftmost match of each token after the previous one,
    found from the token's sorted positions in the session.
    """
    if max_len < 1 or max_len > 3:
        raise ValueError("max_len must be 1, 2 or 3")
    scratch_root(sessions.sparkSession)
    sid = sessions.select(*KEY, "events")
    n = sid.count()
    min_support = max(1, math.ceil(min_share * n))
    tokens = sid.select(*KEY, F.posexplode(F.split("events", ",", -1)).alias("_pos", "tok"))
    per_tok = tokens.groupBy(*KEY, "tok").agg(
        F.min("_pos").alias("first"), F.max("_pos").alias("last"), F.array_sort(F.collect_list("_pos")).alias("positions")
    )
    f1 = per_tok.groupBy("tok").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_support)
    f1 = f1.checkpoint(eager=True)
    out = f1.select(F.array("tok").alias("steps"), F.lit(1).alias("n_steps"), "sessions")
    if max_len == 1:
        return out
    mine = per_tok.join(f1.select("tok"), "tok").checkpoint(eager=True)
    a = mine.select(*KEY, F.col("tok").alias("a"), F.col("first").alias("a_first"))
    b = mine.select(*KEY, F.col("tok").alias("b"), F.col("last").alias("b_last"), F.col("positions").alias("b_pos"))
    pairs = a.join(b, KEY).where(F.col("b_last") > F.col("a_first"))
    f2 = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_support)
    f2 = f2.checkpoint(eager=True)
    out = out.unionByName(f2.select(F.array("a", "b").alias("steps"), F.lit(2).alias("n_steps"), "sessions"))
    if max_len == 2:
        return out
    ab = f2.select("a", "b")
    bc = f2.select(F.col("a").alias("b"), F.col("b").alias("c"))
    ac = f2.select("a", F.col("b").alias("c"))
    cand = ab.join(bc, "b").join(ac, ["a", "c"]).select("a", "b", "c")
    mid = pairs.join(cand, ["a", "b"]).select(
        *KEY, "a", "b", "c", F.array_min(F.filter("b_pos", lambda p: p > F.col("a_first"))).alias("b_at")
    )
    c = mine.select(*KEY, F.col("tok").alias("c"), F.col("last").alias("c_last"))
    triples = mid.join(c, [*KEY, "c"]).where(F.col("c_last") > F.col("b_at"))
    f3 = triples.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_support)
    return out.unionByName(f3.select(F.array("a", "b", "c").alias("steps"), F.lit(3).alias("n_steps"), "sessions"))


def session_length_histogram(events: DataFrame) -> DataFrame:
    """Sessions per (start date, number of events); repeated events count."""
    b = session_bounds(events)
    return b.groupBy("event_dt", "n_events").agg(F.count(F.lit(1)).alias("sessions"))
