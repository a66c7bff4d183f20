"""What users do across sessions and around a funnel: retention, long funnels, drivers and drop-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions import steps as st
from clickfunnel.functions.times import MICROS_PER_SECOND, epoch_micros


def weekly_retention(events: DataFrame) -> DataFrame:
    """Users of each first week who are active again in each later week.

    ``events`` has ``user_id`` and ``event_dt``; rows without a date are skipped. A user's weeks are
    gathered as a set, which is as small as the number of weeks.
    """
    week = F.trunc("event_dt", "week")
    users = events.where("event_dt is not null").groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    after = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    return active.groupBy("cohort_week", after).agg(F.count(F.lit(1)).alias("users"))


def funnel_across(events: DataFrame, steps: Sequence[str], window_seconds: int, keys: Sequence[str]) -> DataFrame:
    """Steps that each user reaches in order within a time window, over events that share ``keys``.

    For every event that takes a step, running maxima carry the latest first step
    from which it can be reached; a later start never makes a later step harder to reach. Only
    the steps' own events are sorted. Returns ``user_id`` and ``depth``.
    """
    steps = st.check_steps(steps)
    before = Window.partitionBy(*keys).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.floor(epoch_micros(F.col("event_ts")) / MICROS_PER_SECOND)
    rows = events.where(F.col("event").isin(steps)).select(*keys, "event", at.alias("_at")).distinct()
    rows = rows.withColumn("_start", F.when(F.col("event") == steps[0], F.col("_at"))).withColumn("depth", F.when(F.col("_start").isNotNull(), 1))
    for k, step in enumerate(steps[1:], 2):
        start = F.max("_start").over(before)
        rows = rows.withColumn("_reach", F.when((F.col("event") == step) & (F.col("_at") - start <= window_seconds), start))
        rows = rows.withColumn("depth", F.when(F.col("_reach").isNotNull(), k).otherwise(F.col("depth"))).withColumn("_start", F.col("_reach"))
    return rows.groupBy("user_id").agg(F.coalesce(F.max("depth"), F.lit(0)).alias("depth"))


def users_per_step(users: DataFrame, depths: dict[str, DataFrame], n_steps: int) -> DataFrame:
    """Users reaching each step from 0 to ``n_steps``, one column for each named table of depths."""
    counts = None
    for name, found in depths.items():
        reached = found.select(F.explode(F.sequence(F.lit(0), "depth")).alias("step")).where("step > 0")
        reached = reached.union(users.select(F.lit(0).alias("step"))).groupBy("step").agg(F.count(F.lit(1)).alias(name))
        counts = reached if counts is None else counts.join(reached, "step", "full")
    grid = users.sparkSession.range(n_steps + 1).select(F.col("id").cast("int").alias("step"))
    return grid.join(counts, "step", "left").select("step", *[F.coalesce(x, F.lit(0)).alias(x) for x in depths])


def with_pause_sessions(events: DataFrame, pause_seconds: int = 1800, slice_seconds: int = 6 * 3600) -> DataFrame:
    """Events with ``session_id`` replaced: a new session starts after a pause longer than ``pause_seconds``.

    A session is named by the time of its first event, which no other session of the user shares. Events are
    sorted within time slices of each user, so that very busy users are spread over many tasks; only one
    row for each slice is then compared with the slices before it.
    """
    micros, longest = epoch_micros(F.col("event_ts")), pause_seconds * MICROS_PER_SECOND
    in_slice = Window.partitionBy("user_id", "_slice").orderBy("event_ts")
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sliced = events.withColumn("_slice", F.floor(micros / F.lit(slice_seconds * MICROS_PER_SECOND)))
    pause = micros - epoch_micros(F.lag("event_ts").over(in_slice))
    sliced = sliced.withColumn("_first", F.when(pause > longest, F.col("event_ts")))
    sliced = sliced.withColumn("_first", F.last("_first", ignorenulls=True).over(so_far))

    by_user = Window.partitionBy("user_id").orderBy("_slice")
    slices = sliced.groupBy("user_id", "_slice").agg(F.min("event_ts").alias("_lo"), F.max("event_ts").alias("_hi"), F.max("_first").alias("_inner"))
    rest = epoch_micros(F.col("_lo")) - epoch_micros(F.lag("_hi").over(by_user))
    slices = slices.withColumn("_border", F.when(rest.isNull() | (rest > longest), F.col("_lo")))
    before = F.last(F.coalesce("_inner", "_border"), ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(F.col("user_id").alias("_user"), F.col("_slice").alias("_at"), F.coalesce("_border", before).alias("_open"))

    started = sliced.join(slices, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("_slice") == F.col("_at")))
    return started.withColumn("session_id", F.coalesce("_first", "_open").cast("string")).select(*events.columns)


def with_step_times(decoded: DataFrame, steps: Sequence[str], max_gap_minutes: int = st.DEFAULT_MAX_GAP_MINUTES) -> DataFrame:
    """Timed sessions with the last-seen times ``_t`` of the steps and the ``depth`` they give."""
    timed = decoded.withColumn("_t", st.step_times(F.col("events"), steps))
    return timed.withColumn("depth", st.timed_depth_from_times(F.col("_t"), max_gap_minutes))


def conversion_drivers(decoded: DataFrame, steps: Sequence[str]) -> DataFrame:
    """How much more often than others the sessions holding a token complete the timed funnel.

    Sessions that pass the first step count. In a converting session, what happens after the last step is
    ignored. ``lift`` is null when no session converts.
    """
    done = F.col("depth") == len(steps)
    used = with_step_times(decoded, steps).where("depth >= 1")
    before = F.filter("events", lambda e: e["event_ts"].isNotNull() & (~done | (e["event_ts"] <= F.col("_t")[len(steps) - 1])))
    # Every session also counts once under a null token, which gives the totals in the same pass.
    tokens = F.array_append(F.array_distinct(F.transform(before, lambda e: e["event"])), F.lit(None))
    by_token = used.select(done.cast("int").alias("done"), F.explode(tokens).alias("event")).groupBy("event")
    counts = by_token.agg(F.count(F.lit(1)).alias("sessions"), F.sum("done").alias("converted"))
    share = F.max(F.when(F.col("event").isNull(), F.col("converted") / F.col("sessions"))).over(Window.partitionBy(F.lit(1)))
    lift = F.try_divide(F.col("converted") / F.col("sessions"), share)
    return counts.withColumn("lift", lift).where("event is not null")


def drop_off_next_events(decoded: DataFrame, steps: Sequence[str]) -> DataFrame:
    """The event right after the last passed step, in sessions that leave the timed funnel there."""
    left = with_step_times(decoded, steps).where((F.col("depth") >= 1) & (F.col("depth") < len(steps)))
    ordered = F.array_sort(F.filter("events", lambda e: e["event_ts"].isNotNull()))
    rows = left.select("depth", F.transform(ordered, lambda e: e["event"]).alias("tokens"))
    step = F.array(*[F.lit(x) for x in steps])[F.col("depth") - 1]
    place = F.size("tokens") - F.array_position(F.reverse("tokens"), step) + 1
    following = F.get("tokens", place.cast("int"))
    return rows.groupBy(F.col("depth").alias("last_step"), following.alias("next_event")).agg(F.count(F.lit(1)).alias("sessions"))
