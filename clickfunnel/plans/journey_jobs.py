"""Jobs on user journeys: retention, funnels across sessions, conversion drivers and drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions import steps as st
from clickfunnel.functions.paths import decode_timed_path
from clickfunnel.operators import funnel, journeys, sessions
from clickfunnel.plans.common import (
    FACT_EVENTS_CTE,
    FIRST_HALF,
    SHOP_FUNNEL,
    TIMED_RUN,
    decoded_events_sql,
    out_dir,
    step_times_sql,
    timed_reached_sql,
)
from clickfunnel.sources import storage, tables

# The whole way from the home page to a confirmed order.
PURCHASE_JOURNEY = (
    "browse:view:home",
    "shop:view:product",
    "shop:view:cart",
    "checkout:view:shipping",
    "checkout:submit:payment",
    "checkout:view:order_confirmation",
)
WEEK_SECONDS = 7 * 24 * 3600


def user_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each first week who come back in every later week."""
    return journeys.weekly_retention(tables.click_events(spark, folder))


def funnel_across_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Users completing the purchase journey within a week, over all their sessions and within one."""
    events = sessions.facts_as_events(tables.click_events(spark, folder))
    depths = {
        name: journeys.funnel_across(events, PURCHASE_JOURNEY, WEEK_SECONDS, keys)
        for name, keys in {"users": ["user_id"], "users_one_session": ["user_id", "session_id"]}.items()
    }
    return journeys.users_per_step(events.select("user_id").distinct(), depths, len(PURCHASE_JOURNEY))


def sessions_by_inactivity(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sessions of the event table cut at pauses of more than 30 minutes, stored as a new run."""
    events = journeys.with_pause_sessions(sessions.facts_as_events(tables.click_events(spark, folder)))
    base = out_dir(spark, "pause-sessions", root)
    run_id = storage.write_run(sessions.rollup_sessions(events), base)
    return storage.read_run(spark, base, run_id, merge_schema=False).select(*sessions.SESSION_COLUMNS)


def _timed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    rows = funnel.in_date_range(tables.timed_paths(spark, folder, TIMED_RUN), *FIRST_HALF)
    return rows.select(decode_timed_path(F.col("events")).alias("events"))


def conversion_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Lift of every event token on completing the timed shop funnel."""
    return journeys.conversion_drivers(_timed_sessions(spark, folder), SHOP_FUNNEL)


def drop_off_next_events(spark: SparkSession, folder: str) -> DataFrame:
    """What sessions did next where they left the timed shop funnel."""
    return journeys.drop_off_next_events(_timed_sessions(spark, folder), SHOP_FUNNEL)


# Reference SQL (DuckDB) for these jobs.
WEEKLY_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_dt) AS DATE) AS week FROM click_events WHERE event_dt IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS users
FROM active JOIN cohorts USING (user_id) GROUP BY ALL
"""

PAUSE_SESSIONS_SQL = f"""
WITH {FACT_EVENTS_CTE},
marked AS (
  SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause FROM fact_events
),
numbered AS (
  SELECT *, sum(CASE WHEN pause IS NULL OR pause > INTERVAL 1800 SECOND THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT user_id, CAST(min(event_ts) AS DATE) AS event_dt, min(event_ts) AS session_min_ts, max(event_ts) AS session_max_ts,
       string_agg(event, ',' ORDER BY event_ts, event) AS events
FROM numbered GROUP BY user_id, n
"""

_TIMED_ROWS_CTE = f"""
decoded AS (
  SELECT {decoded_events_sql("events")} AS d FROM timed_paths
  WHERE run_id = {TIMED_RUN} AND event_dt BETWEEN DATE '{FIRST_HALF[0]}' AND DATE '{FIRST_HALF[1]}'
),
times AS (SELECT d, {step_times_sql("d", SHOP_FUNNEL)} FROM decoded),
depths AS (
  SELECT row_number() OVER () AS id, *, {" + ".join(
      f"CASE WHEN {timed_reached_sql(k, st.DEFAULT_MAX_GAP_MINUTES)} THEN 1 ELSE 0 END" for k in range(1, len(SHOP_FUNNEL) + 1)
  )} AS depth FROM times
)
"""

CONVERSION_DRIVERS_SQL = f"""
WITH {_TIMED_ROWS_CTE},
pieces AS (SELECT id, depth, t3, unnest(d) AS e FROM depths WHERE depth >= 1),
held AS (SELECT DISTINCT id, depth, e.event AS event FROM pieces WHERE e.event_ts IS NOT NULL AND (depth < 3 OR e.event_ts <= t3)),
totals AS (SELECT count(*) AS n, count(*) FILTER (depth = 3) AS c FROM depths WHERE depth >= 1)
SELECT event, count(*) AS sessions, count(*) FILTER (depth = 3) AS converted,
       count(*) FILTER (depth = 3) / count(*) / nullif(any_value(c) / any_value(n), 0) AS lift
FROM held, totals GROUP BY event
"""

DROP_OFF_NEXT_EVENTS_SQL = f"""
WITH {_TIMED_ROWS_CTE},
pieces AS (SELECT id, depth, unnest(d) AS e FROM depths WHERE depth IN (1, 2)),
ordered AS (
  SELECT id, depth, e.event AS event, lead(e.event) OVER (PARTITION BY id ORDER BY e.event_ts, e.event) AS next_event,
         row_number() OVER (PARTITION BY id ORDER BY e.event_ts, e.event) AS n
  FROM pieces WHERE e.event_ts IS NOT NULL
),
last_steps AS (
  SELECT id, depth, arg_max(coalesce(next_event, chr(0)), n) AS next_event FROM ordered
  WHERE event = CASE depth WHEN 1 THEN '{SHOP_FUNNEL[0]}' ELSE '{SHOP_FUNNEL[1]}' END GROUP BY id, depth
)
SELECT CAST(depth AS INTEGER) AS last_step, nullif(next_event, chr(0)) AS next_event, count(*) AS sessions FROM last_steps GROUP BY ALL
"""
