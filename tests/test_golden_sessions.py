"""Hand-built sessions pin the rollup order and both funnels' step rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import FUNNEL, GOLDEN, golden_lines
from clickfunnel.functions import steps as st
from clickfunnel.functions.paths import decode_timed_path, encode_timed_path
from clickfunnel.operators import funnel, ingest, sessions
from clickfunnel.plans.common import good_log_events


@pytest.fixture(scope="module")
def rolled(spark):
    events = ingest.good_events(golden_lines(spark))
    return sessions.rollup_sessions(events).cache(), sessions.rollup_timed_sessions(events).cache()


def test_depths_per_session(rolled):
    plain, timed = rolled
    ordered = {(r.session_id, r.user_id): r.d for r in plain.select("session_id", "user_id", st.ordered_depth(F.col("events"), FUNNEL).alias("d")).collect()}
    timed_d = {(r.session_id, r.user_id): r.d for r in timed.select("session_id", "user_id", st.timed_depth(F.col("events"), FUNNEL).alias("d")).collect()}
    for session, user, _, want_ordered, want_timed in GOLDEN:
        assert ordered[(session, user)] == want_ordered, session
        assert timed_d[(session, user)] == want_timed, session


@pytest.mark.parametrize(
    "start,end,ordered,timed",
    [
        ("2016-11-19", "2016-11-19", (13, 12, 8, 2), (13, 11, 6, 2)),
        ("2016-11-19", "2016-11-20", (14, 13, 9, 2), (14, 12, 7, 2)),
        ("2016-11-21", "2016-11-22", (0, None, None, None), (0, None, None, None)),
    ],
)
def test_funnel_counts_by_range(rolled, start, end, ordered, timed):
    plain, timed_rows = rolled
    assert tuple(funnel.ordered_funnel(plain, FUNNEL, start, end).first()) == ordered
    assert tuple(funnel.timed_funnel(timed_rows, FUNNEL, start, end).first()) == timed


def test_paths_are_time_ordered_and_dated_by_start(rolled):
    plain, _ = rolled
    rows = {(r.session_id, r.user_id): r for r in plain.collect()}
    assert rows[("s12", "u1")].events == "shop:view:product,shop:click:cart"
    s09 = rows[("s09", "u1")]
    assert str(s09.event_dt) == "2016-11-19" and str(s09.session_max_ts.date()) == "2016-11-20"
    assert rows[("s01", "u2")].events == "shop:view:product"


def test_timed_text_round_trip(rolled):
    _, timed = rolled
    back = timed.select("events", decode_timed_path(encode_timed_path(F.col("events"))).alias("again"))
    for r in back.collect():
        assert r.events == r.again


def test_day_bounds_are_midnight(spark):
    events = ingest.good_events(golden_lines(spark))
    rows = sessions.rollup_sessions(events, bounds="day").where("session_id = 's09'").first()
    assert str(rows.session_min_ts) == "2016-11-19 00:00:00"
    assert str(rows.session_max_ts) == "2016-11-20 00:00:00"


def test_missing_dates_and_empty_steps_are_rejected(rolled):
    plain, _ = rolled
    with pytest.raises(ValueError):
        funnel.ordered_funnel(plain, FUNNEL, None, "2016-11-20")
    with pytest.raises(ValueError):
        funnel.ordered_funnel(plain, FUNNEL + [""], "2016-11-19", "2016-11-20")
    with pytest.raises(ValueError):
        funnel.ordered_funnel(plain, [], "2016-11-19", "2016-11-20")


def test_hour_presorted_rollups_equal_single_pass(spark, small):
    events = good_log_events(spark, small)
    for build in (sessions.rollup_sessions, sessions.rollup_timed_sessions):
        one = sorted(map(tuple, build(events).collect()))
        two = sorted(map(tuple, build(events, presort_by_hour=True).collect()))
        assert one == two


def test_timed_funnel_result_can_be_cached(rolled):
    _, timed = rolled
    row = funnel.timed_funnel(timed, FUNNEL, "2016-11-19", "2016-11-19", cache=True)
    assert row.storageLevel.useMemory and tuple(row.first()) == (13, 11, 6, 2)
    row.unpersist()
