"""Funnel jobs over stored session runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions import steps as st
from clickfunnel.functions.paths import decode_timed_path
from clickfunnel.operators import funnel, ingest, reports, sessions
from clickfunnel.operators.sessions import KEY
from clickfunnel.plans import rollup_jobs
from clickfunnel.plans.common import (
    FIRST_HALF,
    FRAGMENT_FUNNEL,
    ORDERED_RUN,
    SHOP_FUNNEL,
    TIMED_RUN,
    LOG_LINES_CTE,
    decoded_events_sql,
    funnel_counts_sql,
    like_prefix_sql,
    log_lines,
    out_dir,
    sql_text,
    step_times_sql,
    timed_reached_sql,
)
from clickfunnel.sources import storage, tables


def _stored_run(spark: SparkSession, folder: str, name: str, run_id: int) -> DataFrame:
    """One stored run, read with schema merging; the run filter reaches the scan."""
    df = storage.read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", merge_schema=True)
    return df.where(F.col("run_id") == F.lit(int(run_id)))


def _report(spark: SparkSession, result: DataFrame, name: str, report_dir: str | None) -> DataFrame:
    """Write the funnel row as a headerless CSV line into a new run folder and read it back."""
    base = out_dir(spark, name, report_dir)
    path = storage.run_path(base, storage.new_run_id(spark, base))
    storage.write_csv_report(result, path)
    return spark.read.schema(result.schema).csv(path)


def funnel_ordered(
    spark: SparkSession,
    folder: str,
    run_id: int = ORDERED_RUN,
    start: str = FIRST_HALF[0],
    end: str = FIRST_HALF[1],
    steps: Sequence[str] = SHOP_FUNNEL,
    report_dir: str | None = None,
) -> DataFrame:
    """Sessions of a stored run reaching each funnel prefix in order, as one CSV-reported row."""
    result = funnel.ordered_funnel(_stored_run(spark, folder, "session_paths", run_id), steps, start, end)
    return _report(spark, result, "funnel-ordered", report_dir)


def funnel_timed(
    spark: SparkSession,
    folder: str,
    run_id: int = TIMED_RUN,
    start: str = FIRST_HALF[0],
    end: str = FIRST_HALF[1],
    steps: Sequence[str] = SHOP_FUNNEL,
    max_gap_minutes: int = st.DEFAULT_MAX_GAP_MINUTES,
    report_dir: str | None = None,
) -> DataFrame:
    """Sessions of a stored timed run reaching each prefix with every gap within the limit."""
    result = funnel.timed_funnel(
        _stored_run(spark, folder, "timed_paths", run_id), steps, start, end, max_gap_minutes
    )
    return _report(spark, result, "funnel-timed", report_dir)


def funnel_timed_custom_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Timed funnel over the late-April run with a one-day gap limit."""
    return funnel_timed(spark, folder, run_id=1714618800000, start="2024-04-15", end="2024-04-30", max_gap_minutes=1440)


def funnel_partial_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered funnel of token fragments, matched anywhere in the path text."""
    return funnel_ordered(spark, folder, steps=FRAGMENT_FUNNEL)


def funnel_empty_range(
    spark: SparkSession, folder: str, start: str = "2024-06-01", end: str = "2024-06-30"
) -> DataFrame:
    """Both funnels over a range without sessions: total 0, step counts null."""
    ordered = funnel.ordered_funnel(_stored_run(spark, folder, "session_paths", 1714528800000), SHOP_FUNNEL, start, end)
    timed = funnel.timed_funnel(_stored_run(spark, folder, "timed_paths", 1714618800000), SHOP_FUNNEL, start, end)
    return ordered.select(F.lit("ordered").alias("job"), "*").unionByName(timed.select(F.lit("timed").alias("job"), "*"))


def _run_step_times(spark: SparkSession, folder: str, run_id: int, steps: Sequence[str]) -> DataFrame:
    """Last-seen times ``_t`` of the steps per session; repeated rows go once the paths are reduced to them."""
    rows = tables.timed_paths(spark, folder, run_id)
    return rows.select(*KEY, st.step_times_from_text(F.col("events"), steps).alias("_t")).dropDuplicates(KEY)


def match_ordered_steps(spark: SparkSession, folder: str, run_id: int = ORDERED_RUN, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """How many leading funnel steps each session's path holds in order."""
    s = tables.session_paths(spark, folder, run_id)
    return s.select(*KEY, st.ordered_depth(F.col("events"), steps).alias("depth")).dropDuplicates(KEY)


def match_timed_steps(spark: SparkSession, folder: str, run_id: int = TIMED_RUN, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """How many leading funnel steps each timed session passes within the gap limit."""
    times = st.step_times_from_text(F.col("events"), steps)
    s = tables.timed_paths(spark, folder, run_id).select(*KEY, st.timed_depth_from_times(times).alias("depth"))
    return s.dropDuplicates(KEY)


def step_last_seen(spark: SparkSession, folder: str, run_id: int = TIMED_RUN, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """Last time each timed session saw each funnel step's exact token."""
    steps = st.check_steps(steps)
    s = _run_step_times(spark, folder, run_id, steps)
    entries = F.array(
        *[F.struct(F.lit(k).alias("step_index"), F.lit(x).alias("step"), F.col("_t")[k - 1].alias("last_ts")) for k, x in enumerate(steps, 1)]
    )
    return s.select(*KEY, F.explode(entries).alias("e")).select(*KEY, "e.step_index", "e.step", "e.last_ts")


def step_gap_minutes(spark: SparkSession, folder: str, run_id: int = TIMED_RUN, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """Whole minutes between the last-seen times of consecutive funnel steps."""
    steps = st.check_steps(steps)
    s = _run_step_times(spark, folder, run_id, steps)
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("step_index"), st.gap_minutes(F.col("_t")[k - 2], F.col("_t")[k - 1]).alias("gap_minutes"))
            for k in range(2, len(steps) + 1)
        ]
    )
    return s.select(*KEY, F.explode(entries).alias("e")).select(
        *KEY, "e.step_index", F.col("e.gap_minutes").cast("bigint").alias("gap_minutes")
    )


def funnel_by_day(
    spark: SparkSession, folder: str, run_id: int = ORDERED_RUN, start: str = FIRST_HALF[0], end: str = FIRST_HALF[1],
    steps: Sequence[str] = SHOP_FUNNEL,
) -> DataFrame:
    """Ordered funnel counts per session start date."""
    rows = funnel.in_date_range(_stored_run(spark, folder, "session_paths", run_id), start, end).select("event_dt", "events")
    return funnel.funnel_by_day(funnel.with_ordered_depth(rows, steps), len(steps))


def funnel_timed_by_day(
    spark: SparkSession, folder: str, run_id: int = TIMED_RUN, start: str = FIRST_HALF[0], end: str = FIRST_HALF[1],
    steps: Sequence[str] = SHOP_FUNNEL,
) -> DataFrame:
    """Timed funnel counts per session start date."""
    rows = funnel.in_date_range(_stored_run(spark, folder, "timed_paths", run_id), start, end).select("event_dt", "events")
    return funnel.funnel_by_day(funnel.with_timed_depth(rows, steps), len(steps))


def _user_rows(spark: SparkSession, folder: str, steps: Sequence[str]) -> DataFrame:
    rows = funnel.in_date_range(_stored_run(spark, folder, "session_paths", ORDERED_RUN), *FIRST_HALF).select("user_id", "events")
    return funnel.with_ordered_depth(rows, steps)


def funnel_distinct_users(spark: SparkSession, folder: str, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """Ordered funnel in distinct users."""
    return funnel.distinct_user_funnel(_user_rows(spark, folder, steps), len(steps))


def approx_funnel_distinct_users(spark: SparkSession, folder: str, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """Ordered funnel in approximate distinct users (HyperLogLog++)."""
    return funnel.approx_distinct_user_funnel(_user_rows(spark, folder, steps), len(steps))


def funnel_drop_off(spark: SparkSession, folder: str, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """Sessions reached, lost and converted per funnel step."""
    row = funnel.ordered_funnel(_stored_run(spark, folder, "session_paths", ORDERED_RUN), steps, *FIRST_HALF)
    return funnel.drop_off(row, steps)


def funnel_current_sessions(
    spark: SparkSession, folder: str, start: str = "2024-03-01", end: str = "2024-04-30", steps: Sequence[str] = SHOP_FUNNEL
) -> DataFrame:
    """Ordered funnel over each session's latest stored version."""
    rows = funnel.with_ordered_depth(tables.session_paths(spark, folder), steps)
    latest = sessions.latest_version(rows.select("run_id", *KEY, "event_dt", "depth"))
    return funnel.funnel_from_depth(funnel.in_date_range(latest, start, end), len(steps))


def funnel_merged_timed(
    spark: SparkSession, folder: str, start: str = "2024-04-01", end: str = "2024-04-30", steps: Sequence[str] = SHOP_FUNNEL
) -> DataFrame:
    """Timed funnel over sessions merged across stored runs.

    A merged session's date and last-seen times are the extremes over its stored rows, so no
    path needs to be put together.
    """
    steps = st.check_steps(steps)
    events = decode_timed_path(F.col("events"))
    rows = tables.timed_paths(spark, folder).select(
        *KEY,
        F.array_min(F.transform(events, lambda e: e["event_ts"])).alias("_first"),
        st.step_times_from_text(F.col("events"), steps).alias("_t"),
    )
    merged = rows.groupBy(*KEY).agg(
        F.to_date(F.min("_first")).alias("event_dt"), F.array(*[F.max(F.col("_t")[k]) for k in range(len(steps))]).alias("_t")
    )
    depths = funnel.in_date_range(merged, start, end).select(st.timed_depth_from_times(F.col("_t")).alias("depth"))
    return funnel.funnel_from_depth(depths, len(steps))


def sink_funnel_csv(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Write the ordered funnel row as headerless CSV and read back its lines."""
    base = out_dir(spark, "funnel-csv", report_dir)
    result = funnel.ordered_funnel(_stored_run(spark, folder, "session_paths", ORDERED_RUN), SHOP_FUNNEL, *FIRST_HALF)
    storage.write_csv_report(result, base)
    return storage.read_text_lines(spark, base)


def funnel_time_to_convert(
    spark: SparkSession, folder: str, run_id: int = TIMED_RUN, start: str = FIRST_HALF[0], end: str = FIRST_HALF[1],
    steps: Sequence[str] = SHOP_FUNNEL,
) -> DataFrame:
    """Minutes from the first to the last step of completed timed funnels, per start date."""
    rows = funnel.in_date_range(_stored_run(spark, folder, "timed_paths", run_id), start, end)
    decoded = rows.select("event_dt", decode_timed_path(F.col("events")).alias("events"))
    return funnel.conversion_minutes_by_day(decoded, steps)


# Zero-based positions of the segment fields in a raw log line.
SEGMENT_FIELDS = {"country": 12, "device": 14}


def funnel_by_segment(
    spark: SparkSession, folder: str, start: str = FIRST_HALF[0], end: str = FIRST_HALF[1], steps: Sequence[str] = SHOP_FUNNEL
) -> DataFrame:
    """Ordered funnel per device and country, sessions rolled up from the raw lines.

    A session's segment is the device and country of its first event.
    """
    lines = ingest.with_line_fields(log_lines(spark, folder), SEGMENT_FIELDS)
    events = ingest.good_events(lines, keep=["device", "country"])
    return funnel.funnel_by_segment(sessions.rollup_segmented_sessions(events), steps, start, end)


def step_gap_distribution(spark: SparkSession, folder: str, steps: Sequence[str] = SHOP_FUNNEL) -> DataFrame:
    """Histogram of whole-minute gaps between consecutive funnel steps."""
    rows = funnel.in_date_range(_stored_run(spark, folder, "timed_paths", TIMED_RUN), *FIRST_HALF)
    return reports.step_gap_distribution(rows.select(decode_timed_path(F.col("events")).alias("events")), steps)



# Reference SQL (DuckDB) for the funnel jobs.
def _range(run_id: int, start: str, end: str) -> str:
    return f"run_id = {int(run_id)} AND event_dt BETWEEN DATE '{start}' AND DATE '{end}'"


def _ordered_sql(run_id: int, start: str, end: str, steps, group: str = "") -> str:
    sel = funnel_counts_sql(lambda k: f"events LIKE {like_prefix_sql(steps, k)}", len(steps))
    head = f"SELECT {group + ', ' if group else ''}{sel} FROM session_paths WHERE {_range(run_id, start, end)}"
    return head + (f" GROUP BY {group}" if group else "")


def _timed_rows_sql(run_id: int, start: str, end: str, steps, extra: str = "") -> str:
    return (
        f"SELECT {extra + ', ' if extra else ''}{step_times_sql('d', steps)} FROM "
        f"(SELECT {extra + ', ' if extra else ''}{decoded_events_sql('events')} AS d FROM timed_paths "
        f"WHERE {_range(run_id, start, end)})"
    )


def _timed_sql(run_id: int, start: str, end: str, steps, gap: int = st.DEFAULT_MAX_GAP_MINUTES, group: str = "") -> str:
    sel = funnel_counts_sql(lambda k: timed_reached_sql(k, gap), len(steps))
    rows = _timed_rows_sql(run_id, start, end, steps, extra=group)
    return f"SELECT {group + ', ' if group else ''}{sel} FROM ({rows})" + (f" GROUP BY {group}" if group else "")


ORDERED_FUNNEL_SQL = _ordered_sql(ORDERED_RUN, *FIRST_HALF, SHOP_FUNNEL)
TIMED_FUNNEL_SQL = _timed_sql(TIMED_RUN, *FIRST_HALF, SHOP_FUNNEL)
ONE_DAY_GAP_FUNNEL_SQL = _timed_sql(1714618800000, "2024-04-15", "2024-04-30", SHOP_FUNNEL, gap=1440)
FRAGMENT_FUNNEL_SQL = _ordered_sql(ORDERED_RUN, *FIRST_HALF, FRAGMENT_FUNNEL)
EMPTY_RANGE_FUNNELS_SQL = (
    f"SELECT 'ordered' AS job, * FROM ({_ordered_sql(1714528800000, '2024-06-01', '2024-06-30', SHOP_FUNNEL)}) "
    f"UNION ALL SELECT 'timed' AS job, * FROM ({_timed_sql(1714618800000, '2024-06-01', '2024-06-30', SHOP_FUNNEL)})"
)
ORDERED_FUNNEL_BY_DAY_SQL = _ordered_sql(ORDERED_RUN, *FIRST_HALF, SHOP_FUNNEL, group="event_dt")
TIMED_FUNNEL_BY_DAY_SQL = _timed_sql(TIMED_RUN, *FIRST_HALF, SHOP_FUNNEL, group="event_dt")

ORDERED_DEPTH_SQL = (
    "SELECT user_id, session_id, CAST("
    + " + ".join(f"(CASE WHEN events LIKE {like_prefix_sql(SHOP_FUNNEL, k)} THEN 1 ELSE 0 END)" for k in range(1, 4))
    + f" AS INTEGER) AS depth FROM (SELECT DISTINCT user_id, session_id, events FROM session_paths WHERE run_id = {ORDERED_RUN})"
)
TIMED_DEPTH_SQL = (
    "SELECT user_id, session_id, CAST("
    + " + ".join(f"(CASE WHEN {timed_reached_sql(k, 30)} THEN 1 ELSE 0 END)" for k in range(1, 4))
    + f" AS INTEGER) AS depth FROM (SELECT user_id, session_id, {step_times_sql('d', SHOP_FUNNEL)} FROM "
    f"(SELECT DISTINCT ON (user_id, session_id) user_id, session_id, {decoded_events_sql('events')} AS d "
    f"FROM timed_paths WHERE run_id = {TIMED_RUN}))"
)
_TIMED_SESSION_TIMES = (
    f"SELECT user_id, session_id, {step_times_sql('d', SHOP_FUNNEL)} FROM "
    f"(SELECT DISTINCT ON (user_id, session_id) user_id, session_id, {decoded_events_sql('events')} AS d "
    f"FROM timed_paths WHERE run_id = {TIMED_RUN})"
)
STEP_LAST_SEEN_SQL = f"WITH t AS ({_TIMED_SESSION_TIMES}) " + " UNION ALL ".join(
    f"SELECT user_id, session_id, {k} AS step_index, {sql_text(s)} AS step, t{k} AS last_ts FROM t"
    for k, s in enumerate(SHOP_FUNNEL, 1)
)
STEP_GAP_MINUTES_SQL = f"WITH t AS ({_TIMED_SESSION_TIMES}) " + " UNION ALL ".join(
    f"SELECT user_id, session_id, {k} AS step_index, CAST(trunc(date_diff('second', t{k - 1}, t{k}) / 60.0) AS BIGINT) "
    f"AS gap_minutes FROM t"
    for k in range(2, 4)
)
STEP_GAP_HISTOGRAM_SQL = f"WITH t AS ({_timed_rows_sql(TIMED_RUN, *FIRST_HALF, SHOP_FUNNEL)}) " + " UNION ALL ".join(
    f"SELECT {k} AS step_index, CAST(trunc(date_diff('second', t{k - 1}, t{k}) / 60.0) AS BIGINT) AS gap_minutes, "
    f"CAST(count(*) AS BIGINT) AS sessions FROM t WHERE t{k - 1} IS NOT NULL AND t{k} IS NOT NULL GROUP BY 1, 2"
    for k in range(2, 4)
)
DISTINCT_USER_FUNNEL_SQL = (
    "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS total_users, "
    + ", ".join(
        f"CASE WHEN count(*) > 0 THEN CAST(count(DISTINCT CASE WHEN events LIKE {like_prefix_sql(SHOP_FUNNEL, k)} "
        f"THEN user_id END) AS BIGINT) END AS users_step{k}"
        for k in range(1, 4)
    )
    + f" FROM session_paths WHERE {_range(ORDERED_RUN, *FIRST_HALF)}"
)
DROP_OFF_SQL = f"WITH f AS ({ORDERED_FUNNEL_SQL}) " + " UNION ALL ".join(
    f"SELECT {k} AS step_index, {sql_text(s)} AS step, funnel_step{k} AS reached, {prev} AS previous, "
    f"{prev} - funnel_step{k} AS dropped, CASE WHEN {prev} > 0 THEN funnel_step{k} / {prev} END AS rate FROM f"
    for k, s, prev in [(k, s, "total_events" if k == 1 else f"funnel_step{k - 1}") for k, s in enumerate(SHOP_FUNNEL, 1)]
)
CURRENT_SESSIONS_FUNNEL_SQL = (
    "SELECT "
    + funnel_counts_sql(lambda k: f"events LIKE {like_prefix_sql(SHOP_FUNNEL, k)}", 3)
    + " FROM (SELECT DISTINCT run_id, user_id, session_id, event_dt, events FROM session_paths "
    "QUALIFY run_id = max(run_id) OVER (PARTITION BY user_id, session_id)) "
    "WHERE event_dt BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'"
)
FUNNEL_CSV_LINE_SQL = (
    "SELECT concat_ws(',', total_events, coalesce(CAST(funnel_step1 AS VARCHAR), ''), "
    "coalesce(CAST(funnel_step2 AS VARCHAR), ''), coalesce(CAST(funnel_step3 AS VARCHAR), '')) AS line "
    f"FROM ({ORDERED_FUNNEL_SQL})"
)
CONVERSION_MINUTES_SQL = (
    f"SELECT event_dt, CAST(trunc(date_diff('second', t1, t3) / 60.0) AS BIGINT) AS minutes_to_convert, "
    f"CAST(count(*) AS BIGINT) AS sessions FROM ({_timed_rows_sql(TIMED_RUN, *FIRST_HALF, SHOP_FUNNEL, extra='event_dt')}) "
    f"WHERE {timed_reached_sql(3, 30)} GROUP BY 1, 2"
)
MERGED_TIMED_FUNNEL_SQL = (
    "SELECT " + funnel_counts_sql(lambda k: timed_reached_sql(k, 30), len(SHOP_FUNNEL))
    + f" FROM (SELECT {step_times_sql('events', SHOP_FUNNEL)} FROM ({rollup_jobs.MERGED_TIMED_SESSIONS_SQL}) "
    "WHERE event_dt BETWEEN DATE '2024-04-01' AND DATE '2024-04-30')"
)
SEGMENT_FUNNEL_SQL = (
    "WITH "
    + LOG_LINES_CTE.replace(
        "CASE WHEN len(f) >= 28 THEN f[28] END AS session_id",
        "CASE WHEN len(f) >= 28 THEN f[28] END AS session_id, f[13] AS country, f[15] AS device",
    ).replace(
        "category || ':' || action || ':' || event_name AS event\n",
        "category || ':' || action || ':' || event_name AS event, device, country\n",
    )
    + ", s AS (SELECT CAST(min(event_ts) AS DATE) AS event_dt, "
    "arg_min(device, (event_ts, event, device, country)) AS device, "
    "arg_min(country, (event_ts, event, device, country)) AS country, "
    "string_agg(event, ',' ORDER BY event_ts, event) AS events FROM good_lines GROUP BY user_id, session_id) "
    "SELECT device, country, "
    + funnel_counts_sql(lambda k: f"events LIKE {like_prefix_sql(SHOP_FUNNEL, k)}", len(SHOP_FUNNEL))
    + f" FROM s WHERE event_dt BETWEEN DATE '{FIRST_HALF[0]}' AND DATE '{FIRST_HALF[1]}' GROUP BY device, country"
)
