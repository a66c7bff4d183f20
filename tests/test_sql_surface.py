"""The SQL view funnel binds its values, rejects bad input, and the SQL function handles nulls."""

from __future__ import annotations

import pytest

from clickfunnel.sql import TIMED_FUNNEL_FUNCTION, ordered_funnel_sql, register_functions


@pytest.fixture(scope="module")
def view(spark):
    # Made-up stored sessions whose tokens hold quotes, wildcards and backslashes.
    rows = [
        (1, "u1", "s1", "2024-04-01", "a,it's,b"),
        (1, "u2", "s2", "2024-04-01", "a,50%_off,b"),
        (1, "u3", "s3", "2024-04-02", "a\\b,c"),
        (2, "u4", "s4", "2024-04-01", "a,b"),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, user_id string, session_id string, d string, events string")
    df.selectExpr("run_id", "user_id", "session_id", "cast(d as date) as event_dt", "events").createOrReplaceTempView("sql_surface_sessions")
    return "sql_surface_sessions"


def test_values_are_bound_not_spliced(spark, view):
    row = ordered_funnel_sql(spark, view, 1, "2024-04-01", "2024-04-02", ["a", "it's", "b"]).first()
    assert tuple(row) == (3, 3, 1, 1)
    row = ordered_funnel_sql(spark, view, 1, "2024-04-01", "2024-04-02", ["50%_off"]).first()
    assert tuple(row) == (3, 1)
    row = ordered_funnel_sql(spark, view, 1, "2024-04-01", "2024-04-02", ["a\\b"]).first()
    assert tuple(row) == (3, 1)


@pytest.mark.parametrize("start,end,steps", [(None, "2024-04-02", ["a"]), ("2024-04-01", "", ["a"]), ("2024-04-01", "2024-04-02", ["a", ""])])
def test_missing_dates_and_empty_steps_are_rejected(spark, view, start, end, steps):
    with pytest.raises(ValueError):
        ordered_funnel_sql(spark, view, 1, start, end, steps)


def test_function_nulls_and_results(spark):
    register_functions(spark)
    got = spark.sql(
        f"""SELECT {TIMED_FUNNEL_FUNCTION}(NULL, 'a') AS n1, {TIMED_FUNNEL_FUNCTION}('[2024-04-01 10:00:00,a]', NULL) AS n2,
                   {TIMED_FUNNEL_FUNCTION}('[2024-04-01 10:00:00,a],[2024-04-01 10:31:00,b]', 'a,b') AS late,
                   {TIMED_FUNNEL_FUNCTION}('[2024-04-01 10:00:00,a],[2024-04-01 10:30:59,b]', 'a,b') AS in_time"""
    ).first()
    assert (got.n1, got.n2, got.late, got.in_time) == (None, None, 0, 1)
