"""Jobs that build, store and maintain session rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions import paths as pt
from clickfunnel.operators import funnel, ingest, sessions
from clickfunnel.operators.sessions import KEY
from clickfunnel.plans.common import (
    FACT_EVENTS_CTE,
    FIRST_HALF,
    LOG_LINES_CTE,
    ORDERED_RUN,
    SHOP_FUNNEL,
    decoded_events_sql,
    funnel_counts_sql,
    good_log_events,
    like_prefix_sql,
    log_lines,
    out_dir,
)
from clickfunnel.sources import logs, storage, tables

ARRIVAL_WEEK_GLOB = "raw/2024-04-1[0-4]/*/*.log.gz"


def _store_run(spark: SparkSession, rows: DataFrame, name: str, root: str | None, in_order: bool = False) -> DataFrame:
    """Write ``rows`` as a new run under ``root``, ``in_order`` if they are sorted, and read that run back."""
    base = out_dir(spark, name, root)
    run_id = storage.write_run(rows, base, keep_layout=in_order)
    return storage.read_run(spark, base, run_id, merge_schema=False).select(
        *[F.col(c).cast("date") if c == "event_dt" else F.col(c) for c in sessions.SESSION_COLUMNS]
    )


def session_rollup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw logs to one stored row per session with its time-ordered token path."""
    rows = sessions.rollup_sessions(good_log_events(spark, folder))
    return _store_run(spark, rows, "session-rollup", root)


def session_rollup_day_bounds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Session rollup with both bounds at midnight, matching older stored runs."""
    rows = sessions.rollup_sessions(good_log_events(spark, folder), bounds="day")
    return _store_run(spark, rows, "session-rollup-day", root)


def timed_session_rollup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw logs to stored timed sessions, each date's files sorted by start then path text."""
    rows = sessions.sort_for_write(sessions.rollup_timed_sessions(good_log_events(spark, folder)))
    return _store_run(spark, rows, "timed-rollup", root, in_order=True)


def session_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: date, first and last event time and event count, from raw logs."""
    return sessions.session_bounds(good_log_events(spark, folder))


def session_rollup_glob(
    spark: SparkSession, folder: str, pattern: str = ARRIVAL_WEEK_GLOB, root: str | None = None
) -> DataFrame:
    """Session rollup over only the log files whose name matches ``pattern``."""
    lines = logs.select_files(log_lines(spark, folder), pattern)
    rows = sessions.rollup_sessions(ingest.good_events(lines))
    return _store_run(spark, rows, "session-rollup-glob", root)


def session_rollup_from_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Session rollup built from the ingested event table."""
    rows = sessions.rollup_sessions(sessions.facts_as_events(tables.click_events(spark, folder)))
    return _store_run(spark, rows, "session-rollup-facts", root)


def timed_sessions_from_facts(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.rollup_timed_sessions(sessions.facts_as_events(tables.click_events(spark, folder)))


def timed_rollup_from_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Timed session rollup built from the ingested event table."""
    rows = sessions.sort_for_write(timed_sessions_from_facts(spark, folder))
    return _store_run(spark, rows, "timed-rollup-facts", root, in_order=True)


def encode_timed_path(spark: SparkSession, folder: str) -> DataFrame:
    """Timed sessions of the event table with their paths in stored text form."""
    s = timed_sessions_from_facts(spark, folder)
    return s.select(*KEY, pt.encode_timed_path(F.col("events")).alias("events_text"))


def decode_timed_path(spark: SparkSession, folder: str) -> DataFrame:
    """Stored timed paths decoded back to arrays, one row per stored session."""
    rows = tables.timed_paths(spark, folder).dropDuplicates(["run_id", *KEY])
    return rows.select("run_id", *KEY, pt.decode_timed_path(F.col("events")).alias("events"))


def logs_to_funnel_csv(
    spark: SparkSession,
    folder: str,
    start: str = "2024-04-08",
    end: str = "2024-04-14",
    steps=SHOP_FUNNEL,
    root: str | None = None,
) -> DataFrame:
    """Raw logs to a stored rollup run, then the ordered funnel over it as a CSV line."""
    base = out_dir(spark, "logs-to-funnel", root)
    run_id = storage.write_run(sessions.rollup_sessions(good_log_events(spark, folder)), f"{base}/rollup")
    stored = storage.read_run(spark, f"{base}/rollup", run_id)
    result = funnel.ordered_funnel(stored, steps, start, end)
    storage.write_csv_report(result, f"{base}/funnel/{run_id}")
    return spark.read.csv(f"{base}/funnel/{run_id}", schema=_funnel_schema(len(steps)))


def _funnel_schema(n: int) -> str:
    return ", ".join(["total_events bigint"] + [f"funnel_step{k} bigint" for k in range(1, n + 1)])


def versioned_runs(spark: SparkSession, folder: str, run_id: int = 1713751200000, root: str | None = None) -> DataFrame:
    """Store every run of the plain rollups in its own directory, then read one run back."""
    base = out_dir(spark, "session-runs", root)
    storage.write_runs(tables.session_paths(spark, folder), base)
    back = storage.read_run(spark, base, run_id)
    return back.select(F.lit(int(run_id)).cast("bigint").alias("run_id"), *sessions.SESSION_COLUMNS).withColumn(
        "event_dt", F.col("event_dt").cast("date")
    )


def latest_run_sessions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the stored runs in run order into one current sessions table.

    Each run replaces the rows of the sessions it holds; the table after each
    merge is written out, which also cuts the plan's lineage.
    """
    base = out_dir(spark, "current-sessions", root)
    stored = tables.session_paths(spark, folder)
    run_ids = [r.run_id for r in stored.select("run_id").distinct().orderBy("run_id").collect()]
    current = spark.createDataFrame([], stored.schema)
    for i, rid in enumerate(run_ids):
        current = sessions.upsert_sessions(current, stored.where(F.col("run_id") == F.lit(rid)))
        path = f"{base}/v{i:06d}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
    return current.select(stored.columns)


def merge_split_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the stored timed versions of each session into one complete timed session."""
    rows = tables.timed_paths(spark, folder).select(
        "run_id", *KEY, pt.decode_timed_path(F.col("events")).alias("events")
    )
    return sessions.merge_timed_pieces(rows).withColumn("events", F.col("events").cast(pt.TIMED_PATH_TYPE))


def sessions_sorted(spark: SparkSession, folder: str, run_id: int = 1713236400000, root: str | None = None) -> DataFrame:
    """Position of each timed session of a run in start-then-path order.

    The run's sessions are also written, partitioned by date, with every file in
    that order.
    """
    rows = tables.timed_paths(spark, folder, run_id).dropDuplicates(KEY)
    storage.write_run(
        sessions.sort_for_write(rows.select(*sessions.SESSION_COLUMNS)), out_dir(spark, "sorted-sessions", root), keep_layout=True
    )
    ordered = sessions.with_global_position(
        rows.select(*KEY, "session_min_ts", "events"), ["session_min_ts", "events", "user_id", "session_id"]
    )
    return ordered.select(*KEY, "session_min_ts", "pos")


def filter_date_range(
    spark: SparkSession, folder: str, run_id: int = ORDERED_RUN, start: str = FIRST_HALF[0], end: str = FIRST_HALF[1]
) -> DataFrame:
    """Sessions of a stored run whose start date lies in the range."""
    return funnel.in_date_range(tables.session_paths(spark, folder, run_id), start, end)


# Reference SQL (DuckDB) for the rollup jobs.
def _rollup_sql(source: str, bounds: str = "second", timed: bool = False, where: str = "") -> str:
    lo, hi = "min(event_ts)", "max(event_ts)"
    if bounds == "day":
        lo, hi = f"CAST(CAST({lo} AS DATE) AS TIMESTAMP)", f"CAST(CAST({hi} AS DATE) AS TIMESTAMP)"
    path = (
        "list({'event_ts': event_ts, 'event': event} ORDER BY event_ts, event)"
        if timed
        else "string_agg(event, ',' ORDER BY event_ts, event)"
    )
    return (
        f"SELECT user_id, session_id, CAST(min(event_ts) AS DATE) AS event_dt, {lo} AS session_min_ts, "
        f"{hi} AS session_max_ts, {path} AS events FROM {source} {where} GROUP BY user_id, session_id"
    )


_WITH_LINES = "WITH " + LOG_LINES_CTE
_WITH_FACTS = "WITH " + FACT_EVENTS_CTE

SESSION_ROLLUP_SQL = _WITH_LINES + _rollup_sql("good_lines")
SESSION_ROLLUP_DAY_BOUNDS_SQL = _WITH_LINES + _rollup_sql("good_lines", bounds="day")
TIMED_SESSION_ROLLUP_SQL = _WITH_LINES + _rollup_sql("good_lines", timed=True)
SESSION_BOUNDS_SQL = _WITH_LINES + (
    "SELECT user_id, session_id, CAST(min(event_ts) AS DATE) AS event_dt, min(event_ts) AS session_min_ts, "
    "max(event_ts) AS session_max_ts, CAST(count(*) AS BIGINT) AS n_events FROM good_lines GROUP BY user_id, session_id"
)
ARRIVAL_WEEK_ROLLUP_SQL = _WITH_LINES + _rollup_sql(
    "good_lines", where=r"WHERE regexp_full_match(file_name, 'raw/2024-04-1[0-4]/[^/]*/[^/]*\.log\.gz')"
)
FACT_SESSION_ROLLUP_SQL = _WITH_FACTS + _rollup_sql("fact_events")
FACT_TIMED_ROLLUP_SQL = _WITH_FACTS + _rollup_sql("fact_events", timed=True)
FACT_TIMED_PATH_TEXT_SQL = _WITH_FACTS + (
    "SELECT user_id, session_id, string_agg('[' || strftime(event_ts, '%Y-%m-%d %H:%M:%S') || ',' || event || ']', ',' "
    "ORDER BY event_ts, event) AS events_text FROM fact_events GROUP BY user_id, session_id"
)
DECODED_TIMED_PATHS_SQL = (
    f"SELECT DISTINCT ON (run_id, user_id, session_id) run_id, user_id, session_id, {decoded_events_sql('events')} AS events "
    "FROM timed_paths"
)
LOGS_TO_FUNNEL_SQL = _WITH_LINES + (
    f", s AS ({_rollup_sql('good_lines')}) SELECT "
    + funnel_counts_sql(lambda k: f"events LIKE {like_prefix_sql(SHOP_FUNNEL, k)}", len(SHOP_FUNNEL))
    + " FROM s WHERE event_dt BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'"
)
STORED_RUN_SQL = (
    "SELECT run_id, user_id, session_id, event_dt, session_min_ts, session_max_ts, events FROM session_paths "
    "WHERE run_id = 1713751200000"
)
LATEST_RUN_SESSIONS_SQL = (
    "SELECT DISTINCT run_id, user_id, session_id, event_dt, session_min_ts, session_max_ts, events FROM session_paths "
    "QUALIFY run_id = max(run_id) OVER (PARTITION BY user_id, session_id)"
)
MERGED_TIMED_SESSIONS_SQL = f"""
WITH rows AS (SELECT DISTINCT ON (run_id, user_id, session_id) run_id, user_id, session_id, events FROM timed_paths),
pieces AS (SELECT run_id, user_id, session_id, unnest({decoded_events_sql('events')}) AS e FROM rows),
per_row AS (
  SELECT run_id, user_id, session_id, e.event_ts AS event_ts, e.event AS event, count(*) AS n
  FROM pieces WHERE e.event_ts IS NOT NULL GROUP BY ALL
),
per_key AS (SELECT user_id, session_id, event_ts, event, max(n) AS n FROM per_row GROUP BY user_id, session_id, event_ts, event),
copies AS (SELECT user_id, session_id, event_ts, event FROM per_key, range(n))
SELECT user_id, session_id, CAST(min(event_ts) AS DATE) AS event_dt, min(event_ts) AS session_min_ts,
       max(event_ts) AS session_max_ts, list({{'event_ts': event_ts, 'event': event}} ORDER BY event_ts, event) AS events
FROM copies GROUP BY user_id, session_id
"""
SORTED_SESSION_POSITIONS_SQL = """
SELECT user_id, session_id, session_min_ts,
       CAST(row_number() OVER (ORDER BY session_min_ts, events, user_id, session_id) AS BIGINT) AS pos
FROM (SELECT DISTINCT user_id, session_id, session_min_ts, events FROM timed_paths WHERE run_id = 1713236400000)
"""
DATE_RANGE_SESSIONS_SQL = (
    "SELECT * FROM session_paths WHERE run_id = 1713146400000 "
    "AND event_dt BETWEEN DATE '2024-04-01' AND DATE '2024-04-14'"
)
