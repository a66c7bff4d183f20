"""Shared parameters and inputs of the standard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.operators import ingest
from clickfunnel.operators.sessions import KEY
from clickfunnel.sources import storage, tables

# The shop's standard purchase funnel.
SHOP_FUNNEL = ("shop:view:product", "shop:click:add_to_cart", "checkout:submit:payment")
# A funnel of token fragments: matched anywhere in the path text.
FRAGMENT_FUNNEL = ("view", "click", "submit")

# Stored runs and date ranges the standard reports read.
ORDERED_RUN = 1713146400000
TIMED_RUN = 1713236400000
FIRST_HALF = ("2024-04-01", "2024-04-14")


def out_dir(spark: SparkSession, name: str, given: str | None) -> str:
    return given or storage.new_scratch_dir(spark, name)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw log lines."""
    return tables.log_lines(spark, folder)


def good_log_events(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Good lines of ``log_lines`` as event rows."""
    return ingest.good_events(log_lines(spark, folder), keep=keep)


def run_sessions(spark: SparkSession, folder: str, run_id: int) -> DataFrame:
    """One row per session of a stored plain run (exact repeats removed)."""
    return tables.session_paths(spark, folder, run_id).dropDuplicates(KEY)


# Reference SQL for DuckDB over the stored tables (views named like the tables),
# used as an independent statement of what the jobs return.

# Good and bad raw log lines, as the ingest defines them.
LOG_LINES_CTE = r"""
split_lines AS (
  SELECT file_name, line_no, value,
         CASE WHEN regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM log_lines
),
named_lines AS (
  SELECT file_name, line_no, value, CAST(len(f) AS INTEGER) AS n_fields, len(f) >= 28 AS ok,
         CASE WHEN len(f) >= 28 THEN f[1] END AS user_id,
         CASE WHEN len(f) >= 28 THEN f[3] END AS time_text,
         CASE WHEN len(f) >= 28 THEN f[4] END AS event_name,
         CASE WHEN len(f) >= 28 THEN f[5] END AS category,
         CASE WHEN len(f) >= 28 THEN f[6] END AS action,
         CASE WHEN len(f) >= 28 THEN f[28] END AS session_id
  FROM split_lines
),
timed_lines AS (
  SELECT *,
    CASE WHEN ok AND regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?') THEN
      CASE WHEN length(time_text) = 10 THEN try_strptime(time_text, '%Y-%m-%d')
           ELSE try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S') END
    END AS event_ts
  FROM named_lines
),
good_lines AS (
  SELECT file_name, line_no, CAST(event_ts AS DATE) AS event_dt, session_id, user_id, event_ts,
         category || ':' || action || ':' || event_name AS event
  FROM timed_lines WHERE ok AND event_ts IS NOT NULL
),
bad_lines AS (
  SELECT file_name, line_no, value, CASE WHEN NOT ok THEN 'short' ELSE 'bad_time' END AS reason
  FROM timed_lines WHERE NOT ok OR event_ts IS NULL
)
"""

# Event table rows ready for a rollup: null times skipped, times cut to the second.
FACT_EVENTS_CTE = """
fact_events AS (
  SELECT user_id, session_id, date_trunc('second', event_ts) AS event_ts, event
  FROM click_events WHERE event_ts IS NOT NULL
)
"""


def sql_text(value: str) -> str:
    """A DuckDB string literal."""
    return "'" + value.replace("'", "''") + "'"


def timed_piece_struct_sql(piece: str) -> str:
    """DuckDB expression decoding one ``time,token`` piece to a struct."""
    t = f"(CASE WHEN strpos({piece}, ',') > 0 THEN substr({piece}, 1, strpos({piece}, ',') - 1) ELSE {piece} END)"
    e = f"(CASE WHEN strpos({piece}, ',') > 0 THEN substr({piece}, strpos({piece}, ',') + 1) ELSE '' END)"
    ts = (
        rf"(CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?') "
        f"THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%d %H:%M:%S') END)"
    )
    return f"{{'event_ts': {ts}, 'event': {e}}}"


def decoded_events_sql(text: str) -> str:
    """DuckDB expression decoding timed path text to a list of (event_ts, event) structs."""
    inner = rf"string_split(regexp_replace(regexp_replace({text}, '^\[', ''), '\]$', ''), '],[')"
    return f"list_transform({inner}, lambda p: {timed_piece_struct_sql('p')})"


def step_times_sql(events: str, steps) -> str:
    """DuckDB select list: ``t1..tN`` last-seen times of exact tokens in a decoded list."""
    return ", ".join(
        f"list_max(list_transform(list_filter({events}, lambda e: e.event = {sql_text(s)}), lambda e: e.event_ts)) AS t{k}"
        for k, s in enumerate(steps, 1)
    )


def timed_reached_sql(k: int, gap: int) -> str:
    """DuckDB condition: step ``k`` reached given columns t1..tk."""
    parts = ["t1 IS NOT NULL"]
    for i in range(2, k + 1):
        parts.append(f"t{i} IS NOT NULL AND trunc(date_diff('second', t{i - 1}, t{i}) / 60.0) BETWEEN 0 AND {gap}")
    return " AND ".join(f"({p})" for p in parts)


def like_prefix_sql(steps, k: int) -> str:
    """DuckDB LIKE pattern reaching step ``k``; backslash is literal in DuckDB LIKE."""
    return sql_text("%" + "%".join(steps[:k]) + "%")


def funnel_counts_sql(reached, n: int) -> str:
    """``count(*)`` and per-step conditional sums, given a condition builder per step."""
    cols = ["CAST(count(*) AS BIGINT) AS total_events"]
    cols += [f"CAST(sum(CASE WHEN {reached(k)} THEN 1 ELSE 0 END) AS BIGINT) AS funnel_step{k}" for k in range(1, n + 1)]
    return ", ".join(cols)
