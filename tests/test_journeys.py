"""User journey jobs against reference SQL and brute force."""

from __future__ import annotations

import pytest
from conftest import as_multiset, duck
from pyspark.sql import functions as F

from clickfunnel.operators import journeys
from clickfunnel.plans import journey_jobs
from clickfunnel.sources import tables


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (journey_jobs.user_retention_weekly, journey_jobs.WEEKLY_RETENTION_SQL),
        (journey_jobs.conversion_drivers, journey_jobs.CONVERSION_DRIVERS_SQL),
        (journey_jobs.drop_off_next_events, journey_jobs.DROP_OFF_NEXT_EVENTS_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, small, job, sql):
    df, rel = job(spark, small), duck(small).sql(sql)
    assert df.columns == rel.columns
    assert as_multiset(df.collect()) == as_multiset(rel.fetchall())


def test_pause_sessions_match_reference_sql(spark, small):
    df = journey_jobs.sessions_by_inactivity(spark, small)
    assert df.select("user_id", "session_id").distinct().count() == df.count()
    assert as_multiset(df.drop("session_id").collect()) == as_multiset(duck(small).sql(journey_jobs.PAUSE_SESSIONS_SQL).fetchall())


def test_funnel_across_sessions_matches_trying_every_start(spark, tiny):
    got = [tuple(r) for r in journey_jobs.funnel_across_sessions(spark, tiny).orderBy("step").collect()]
    rows = tables.click_events(spark, tiny).where("event_ts is not null").collect()
    steps, users, one = journey_jobs.PURCHASE_JOURNEY, {}, {}
    for r in rows:
        at = r.event_ts.replace(microsecond=0)
        users.setdefault(r.user_id, []).append((at, r.event))
        one.setdefault((r.user_id, r.session_id), []).append((at, r.event))

    def depth(events):
        best = 0
        for start in {t for t, e in events if e == steps[0]}:
            now, k = start, 1
            while k < len(steps):
                later = [t for t, e in events if e == steps[k] and t >= now and (t - start).total_seconds() <= journey_jobs.WEEK_SECONDS]
                if not later:
                    break
                now, k = min(later), k + 1
            best = max(best, k)
        return best

    deepest: dict = {}
    for (user, _), events in one.items():
        deepest[user] = max(deepest.get(user, 0), depth([x for x in events if x[1] in steps]))
    across = {user: depth([x for x in events if x[1] in steps]) for user, events in users.items()}
    assert got == [(k, sum(d >= k for d in across.values()), sum(d >= k for d in deepest.values())) for k in range(7)]


def test_steps_beyond_the_window_need_a_later_start(spark):
    # Made-up events: the first start is too early, the second one is not.
    rows = [("u", "a", "2024-01-01 00:00:00"), ("u", "a", "2024-01-05 00:00:00"), ("u", "b", "2024-01-09 00:00:00"), ("v", "b", "2024-01-01 00:00:00")]
    events = spark.createDataFrame(rows, "user_id string, event string, t string").select("user_id", "event", F.col("t").cast("timestamp_ntz").alias("event_ts"))
    got = journeys.funnel_across(events, ["a", "b"], 7 * 86400, ["user_id"]).collect()
    assert sorted(map(tuple, got)) == [("u", 2), ("v", 0)]


def test_pauses_across_slices_of_a_user(spark):
    """Sessions over made-up events are the same for any slice length, also where a session spans several slices."""
    minutes = [0, 20, 45, 70, 100, 131, 131, 150, 400, 425, 450, 475, 1000]
    rows = [(user, "x", f"2024-01-01 {m // 60:02d}:{m % 60:02d}:00", "e") for user in ("u", None) for m in minutes]
    events = spark.createDataFrame(rows, "user_id string, session_id string, t string, event string")
    events = events.select("user_id", "session_id", F.col("t").cast("timestamp_ntz").alias("event_ts"), "event")
    for seconds in (600, 3600, 86400):
        got = journeys.with_pause_sessions(events, slice_seconds=seconds).groupBy("user_id", "session_id").count().collect()
        expected = [("2024-01-01 00:00:00", 5), ("2024-01-01 02:11:00", 3), ("2024-01-01 06:40:00", 4), ("2024-01-01 16:40:00", 1)]
        assert sorted(map(str, map(tuple, got))) == sorted(str((user, *x)) for user in ("u", None) for x in expected)
