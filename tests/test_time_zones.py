"""Wall-clock event times give the same results whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickfunnel.functions import steps as st
from clickfunnel.functions import times
from clickfunnel.functions.paths import TIMED_PATH_TYPE, decode_timed_path, encode_timed_path
from clickfunnel.sql import TIMED_FUNNEL_FUNCTION, register_functions


@pytest.fixture(params=["UTC", "America/New_York", "Europe/Berlin"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_time_helpers_ignore_the_session_zone(spark, zone):
    # 02:30 on 2024-03-10 does not exist in New York; 02:30 on 2024-03-31 does not exist in Berlin.
    rows = [
        (dt.datetime(2024, 3, 10, 1, 59, 0), dt.datetime(2024, 3, 10, 2, 30, 15, 500000)),
        (dt.datetime(2024, 3, 31, 1, 59, 0), dt.datetime(2024, 3, 31, 2, 30, 15, 500000)),
    ]
    df = spark.createDataFrame([(a.isoformat(" "), b.isoformat(" ")) for a, b in rows], "a string, b string").select(
        F.col("a").try_cast("timestamp_ntz").alias("a"), F.col("b").try_cast("timestamp_ntz").alias("b")
    )
    out = df.select(
        times.truncate_to_second(F.col("b")).alias("tr"),
        times.whole_minutes_between(F.col("a"), F.col("b")).alias("m"),
        times.whole_seconds_between(F.col("a"), F.col("b")).alias("s"),
        times.time_text(F.col("b")).alias("txt"),
        F.to_date("b").alias("d"),
    ).collect()
    for (a, b), r in zip(rows, out):
        assert r.tr == b.replace(microsecond=0)
        assert r.m == 31 and r.s == 1875
        assert r.txt == b.strftime("%Y-%m-%d %H:%M:%S")
        assert r.d == b.date()


def test_timed_depth_and_codec_ignore_the_session_zone(spark, zone):
    text = "[2024-03-10 02:00:00,a],[2024-03-10 02:30:59,b],[2024-03-10 03:01:00,c]"
    df = spark.createDataFrame([(text,)], "events string")
    row = df.select(
        st.timed_depth(decode_timed_path(F.col("events")), ["a", "b", "c"], 30).alias("d"),
        encode_timed_path(decode_timed_path(F.col("events"))).alias("again"),
    ).first()
    assert row.d == 3 and row.again == text
    register_functions(spark)
    df.createOrReplaceTempView("zone_paths")
    assert spark.sql(f"SELECT {TIMED_FUNNEL_FUNCTION}(events, 'a,b,c') AS p FROM zone_paths").first().p == 1


def test_epoch_micros_is_wall_time(spark, zone):
    df = spark.createDataFrame([([{"event_ts": dt.datetime(2024, 3, 10, 2, 30), "event": "x"}],)], f"e {TIMED_PATH_TYPE}")
    got = df.select(times.epoch_micros(F.col("e")[0]["event_ts"]).alias("u")).first().u
    assert got == (dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
