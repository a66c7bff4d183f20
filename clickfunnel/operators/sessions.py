"""Event rows to session rows, and maintenance of stored session runs.

A session is every event with equal ``(user_id, session_id)``, compared exactly;
there is no inactivity rule. Rollups are one hash aggregation keyed on the
session: Spark pre-aggregates on the map side (min, max, count and partial
event lists), shuffles once on the key and finishes the lists after the
exchange. A session's path is a single output value, so its events are
assembled by one task; everything that needs only bounds or counts
(:func:`session_bounds`) stays fully combinable and never gathers a session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions import paths as pt
from clickfunnel.functions.fields import truncate_to_second
from clickfunnel.functions.times import MICROS_PER_SECOND, epoch_micros
from clickfunnel.sources.storage import scratch_root

KEY = ["user_id", "session_id"]
RANGE_PREFIX_CHARS = 64
SESSION_COLUMNS = ["user_id", "session_id", "event_dt", "session_min_ts", "session_max_ts", "events"]


def facts_as_events(click_events: DataFrame) -> DataFrame:
    """Event table rows ready for a rollup: null times skipped, times cut to the second."""
    return click_events.where(F.col("event_ts").isNotNull()).select(
        "user_id", "session_id", truncate_to_second(F.col("event_ts")).alias("event_ts"), "event"
    )


def _collect_sorted(events: DataFrame, presort_by_hour: bool = False) -> DataFrame:
    """Bounds and time-ordered event list per session.

    With ``presort_by_hour`` each (session, hour) slice is collected and sorted in
    its own group first, so a very long session is sorted by many tasks; the
    session's slices are then concatenated in hour order. This adds a shuffle.
    """
    if not presort_by_hour:
        return events.groupBy(*KEY).agg(
            F.min("event_ts").alias("session_min_ts"),
            F.max("event_ts").alias("session_max_ts"),
            pt.sorted_events(F.collect_list(pt.timed_event(F.col("event_ts"), F.col("event")))).alias("_timed"),
        )
    hour = F.floor(epoch_micros(F.col("event_ts")) / F.lit(3600 * MICROS_PER_SECOND))
    slices = events.groupBy(*KEY, hour.alias("_hour")).agg(
        F.min("event_ts").alias("_lo"),
        F.max("event_ts").alias("_hi"),
        pt.sorted_events(F.collect_list(pt.timed_event(F.col("event_ts"), F.col("event")))).alias("_part"),
    )
    merged = slices.groupBy(*KEY).agg(
        F.min("_lo").alias("session_min_ts"),
        F.max("_hi").alias("session_max_ts"),
        F.array_sort(F.collect_list(F.struct("_hour", "_part"))).alias("_parts"),
    )
    return merged.select(
        *KEY, "session_min_ts", "session_max_ts", F.flatten(F.transform("_parts", lambda p: p["_part"])).alias("_timed")
    )


def rollup_sessions(events: DataFrame, bounds: str = "second", presort_by_hour: bool = False) -> DataFrame:
    """One row per session with its date, bounds and time-ordered token path.

    Events are ordered by time, ties by token in code-point order; repeats are
    kept. ``bounds="day"`` stores both bounds at midnight of their dates, as
    older stored runs do. ``presort_by_hour`` spreads the sorting of very long
    sessions over more tasks (see :func:`_collect_sorted`).
    """
    g = _collect_sorted(events, presort_by_hour)
    lo, hi = F.col("session_min_ts"), F.col("session_max_ts")
    if bounds == "day":
        lo, hi = F.to_date(lo).cast("timestamp_ntz"), F.to_date(hi).cast("timestamp_ntz")
    elif bounds != "second":
        raise ValueError("bounds must be 'second' or 'day'")
    return g.select(
        "user_id",
        "session_id",
        F.to_date("session_min_ts").alias("event_dt"),
        lo.alias("session_min_ts"),
        hi.alias("session_max_ts"),
        pt.path_text(F.col("_timed")).alias("events"),
    )


def rollup_timed_sessions(events: DataFrame, presort_by_hour: bool = False) -> DataFrame:
    """As :func:`rollup_sessions`, keeping every event's time in ``events``."""
    g = _collect_sorted(events, presort_by_hour)
    return g.select(
        "user_id",
        "session_id",
        F.to_date("session_min_ts").alias("event_dt"),
        "session_min_ts",
        "session_max_ts",
        F.col("_timed").alias("events"),
    )


def session_bounds(events: DataFrame) -> DataFrame:
    """Date, bounds and event count per session; fully combinable, no event lists."""
    return events.groupBy(*KEY).agg(
        F.min("event_ts").alias("session_min_ts"),
        F.max("event_ts").alias("session_max_ts"),
        F.count(F.lit(1)).alias("n_events"),
    ).select(
        "user_id",
        "session_id",
        F.to_date("session_min_ts").alias("event_dt"),
        "session_min_ts",
        "session_max_ts",
        "n_events",
    )


def _range_keys(order: list[str], text: str = "_order_text") -> list[Column]:
    """The leading columns of ``order``, ending with a short prefix of ``text`` where it has that column.

    Rows with equal keys share a partition, so cutting the text keeps the global order.
    """
    if text not in order:
        return [F.col(c) for c in order]
    return [*[F.col(c) for c in order[: order.index(text)]], F.substring(text, 1, RANGE_PREFIX_CHARS)]


def sort_for_write(timed_sessions: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Lay timed sessions out so each written date file is sorted by start, then path text.

    User and session id break the remaining ties, so the order is total. Rows
    whose ``events`` is already stored text are ordered by that text.

    Range partitioning on date, start and the first characters of the path splits a
    busy day over several tasks. Whole paths stay out of the range keys, which are sampled
    and sent to every task. Each task sorts its slice by the full text, and the sort leads
    with the partition column, so the partitioned writer keeps the order in every file.
    """
    events_text = F.col("events") if dict(timed_sessions.dtypes)["events"] == "string" else pt.encode_timed_path(F.col("events"))
    keyed = timed_sessions.withColumn("_order_text", events_text)
    order = ["event_dt", "session_min_ts", "_order_text", "user_id", "session_id"]
    n = num_partitions or int(timed_sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartitionByRange(n, *_range_keys(order)).sortWithinPartitions(*order).drop("_order_text")


def with_global_position(df: DataFrame, order: list[str], pos_col: str = "pos", text: str = "events") -> DataFrame:
    """Add the 1-based position of each row in a global order, without one-task windows.

    Rows are range-partitioned and sorted within partitions; each row's id is
    contiguous inside its partition, so a per-partition count table (one row per
    partition) yields every partition's starting offset. The sorted, tagged rows
    are checkpointed to the session's checkpoint folder so the ids are computed
    once. ``order`` must make the order total; a column named ``text`` in it may hold long
    texts, of which only a prefix serves as range key.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *_range_keys(order, text))
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    scratch_root(spark)
    tagged = tagged.checkpoint(eager=True)
    parts = tagged.groupBy("_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias(pos_col)
    )


def upsert_sessions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the rows of ``current`` whose session key appears in ``updates``.

    Both sides shuffle once on the session key. Exact repeats inside
    ``updates`` collapse to one row.
    """
    fresh = updates.dropDuplicates(KEY)
    kept = current.join(fresh.select(*KEY), KEY, "left_anti")
    return kept.unionByName(fresh)


def latest_version(rows: DataFrame, version_col: str = "run_id") -> DataFrame:
    """Each session's row from its highest ``version_col``, in one combinable aggregation."""
    cols = [c for c in rows.columns if c not in KEY]
    picked = rows.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("_row"))
    return picked.select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*rows.columns)


def merge_timed_pieces(decoded: DataFrame) -> DataFrame:
    """Merge stored versions of each session into one timed session.

    ``decoded`` has ``run_id``, the key and ``events`` as an array of (event_ts,
    event). Each distinct (event_ts, event) pair is kept as many times as it occurs
    in the one stored row holding it most often: a restated version adds nothing
    and the parts of a split session add up. Counting happens per (session, pair),
    so even a very long session is spread over many tasks; only the final
    path assembly gathers a session.
    """
    rows = decoded.dropDuplicates(["run_id", *KEY])
    pieces = rows.select("run_id", *KEY, F.explode("events").alias("e")).where(F.col("e.event_ts").isNotNull())
    per_row = pieces.groupBy("run_id", *KEY, "e").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*KEY, "e").agg(F.max("_n").alias("_n"))
    expanded = per_key.select(*KEY, F.col("e"), F.array_repeat(F.col("e"), F.col("_n").cast("int")).alias("_copies"))
    merged = expanded.groupBy(*KEY).agg(
        F.min("e.event_ts").alias("session_min_ts"),
        F.max("e.event_ts").alias("session_max_ts"),
        pt.sorted_events(F.flatten(F.collect_list("_copies"))).alias("events"),
    )
    return merged.select(
        "user_id",
        "session_id",
        F.to_date("session_min_ts").alias("event_dt"),
        "session_min_ts",
        "session_max_ts",
        F.col("events").cast(pt.TIMED_PATH_TYPE).alias("events"),
    )


def rollup_segmented_sessions(events: DataFrame) -> DataFrame:
    """Plain session rows tagged with the device and country of the session's first event.

    ``events`` carries ``device`` and ``country`` per event. The first event is
    the earliest, ties broken by token, then device and country.
    """
    g = events.groupBy(*KEY).agg(
        F.min("event_ts").alias("session_min_ts"),
        F.min(F.struct("event_ts", "event", "device", "country")).alias("_first"),
        pt.sorted_events(F.collect_list(pt.timed_event(F.col("event_ts"), F.col("event")))).alias("_timed"),
    )
    return g.select(
        *KEY,
        F.to_date("session_min_ts").alias("event_dt"),
        F.col("_first.device").alias("device"),
        F.col("_first.country").alias("country"),
        pt.path_text(F.col("_timed")).alias("events"),
    )
