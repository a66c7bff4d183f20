"""Step matching agrees with plain models on generated paths, including wildcard and backslash steps."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as S
from pyspark.sql import functions as F

from clickfunnel.functions import steps as st
from clickfunnel import sql
from clickfunnel.functions.paths import TIMED_PATH_TYPE, decode_timed_path, encode_timed_path

ALPHABET = "ab:%_\\,é\U0001f600"


def like_model(path: str, pattern: str) -> bool:
    """LIKE where '%' is any text, '_' one character, everything else literal."""
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, path, flags=re.S) is not None


def ordered_model(path: str, steps: list[str]) -> int:
    depth = 0
    for k in range(1, len(steps) + 1):
        if like_model(path, "%" + "%".join(steps[:k]) + "%"):
            depth = k
        else:
            break
    return depth


paths = S.text(alphabet=ALPHABET, max_size=14)
step_lists = S.lists(S.text(alphabet=ALPHABET, min_size=1, max_size=3), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(rows=S.lists(paths, min_size=1, max_size=12), steps=step_lists)
def test_ordered_depth_matches_like_model(spark, rows, steps):
    df = spark.createDataFrame([(p,) for p in rows], "events string")
    literal = df.select("events", st.ordered_depth(F.col("events"), steps).alias("d")).collect()
    dynamic = df.select(
        st.ordered_depth(F.col("events"), F.array(*[F.lit(s) for s in steps])).alias("d")
    ).collect()
    sql.register_functions(spark)
    in_sql = df.select(F.call_function(sql.ORDERED_DEPTH_FUNCTION, "events", F.array(*[F.lit(s) for s in steps])).alias("d")).collect()
    for r, dyn, by_sql in zip(literal, dynamic, in_sql):
        want = ordered_model(r.events, steps)
        assert r.d == want, (r.events, steps)
        assert dyn.d == want, (r.events, steps)
        assert by_sql.d == want, (r.events, steps)


def test_wildcard_steps_count_emoji_as_one_character(spark):
    path = "\U0001f600\U0001f600\U0001f600aXb,c"
    df = spark.createDataFrame([(path,)], "events string")
    assert df.select(st.ordered_depth(F.col("events"), ["a_b", ",c"])).first()[0] == 2
    assert df.select(st.ordered_depth(F.col("events"), ["_", "_a", "_b", ",c", "c"])).first()[0] == 4


def timed_model(events, steps, gap):
    last = {}
    for ts, tok in events:
        if ts is not None and (tok not in last or ts > last[tok]):
            last[tok] = ts
    depth, prev = 0, None
    for s in steps:
        t = last.get(s)
        if t is None:
            break
        if prev is not None:
            secs = (t - prev).total_seconds()
            minutes = int(secs / 60)
            if not 0 <= minutes <= gap:
                break
        depth, prev = depth + 1, t
    return depth


BASE = dt.datetime(2024, 4, 1, 10, 0, 0)
timed_events = S.lists(
    S.tuples(S.one_of(S.none(), S.integers(0, 7200).map(lambda s: BASE + dt.timedelta(seconds=s))), S.sampled_from(["a", "b", "c"])),
    max_size=8,
)


@settings(max_examples=25, deadline=None)
@given(rows=S.lists(timed_events, min_size=1, max_size=10), steps=S.lists(S.sampled_from(["a", "b", "c"]), min_size=1, max_size=3), gap=S.integers(0, 40))
def test_timed_depth_matches_model(spark, rows, steps, gap):
    df = spark.createDataFrame([([{"event_ts": t, "event": e} for t, e in r],) for r in rows], f"events {TIMED_PATH_TYPE}")
    got = [r.d for r in df.select(st.timed_depth(F.col("events"), steps, gap).alias("d")).collect()]
    assert got == [timed_model(r, steps, gap) for r in rows]


piece_times = S.sampled_from(["2024-04-01 10:00:00", "2024-04-01 10:31:00.250", "2024-03-32 10:00:00", "2024-04-01", "x"])
piece_tokens = S.sampled_from(["a", "b", "a,b", "c]", "b "])


@settings(max_examples=25, deadline=None)
@given(paths=S.lists(S.lists(S.tuples(piece_times, piece_tokens), min_size=1, max_size=6), min_size=1, max_size=8))
def test_times_from_text_equal_decoded_times(spark, paths):
    texts = [",".join(f"[{t},{e}]" for t, e in p) for p in paths]
    df = spark.createDataFrame([(t,) for t in texts], "events string")
    steps = ["a", "b", "c]"]
    rows = df.select(
        st.step_times_from_text(F.col("events"), steps).alias("fast"),
        st.step_times(decode_timed_path(F.col("events")), steps).alias("slow"),
    ).collect()
    for r in rows:
        assert r.fast == r.slow


codec_tokens = S.text(alphabet="ab,][:% ", min_size=0, max_size=6).filter(lambda t: "],[" not in t)
codec_times = S.integers(0, 10**6).map(lambda s: BASE + dt.timedelta(seconds=s))


@settings(max_examples=30, deadline=None)
@given(paths=S.lists(S.lists(S.tuples(codec_times, codec_tokens), min_size=1, max_size=6), min_size=1, max_size=6))
def test_encode_then_decode_gives_the_array_back(spark, paths):
    rows = [([{"event_ts": t, "event": e} for t, e in p],) for p in paths]
    df = spark.createDataFrame(rows, f"events {TIMED_PATH_TYPE}")
    back = df.select("events", decode_timed_path(encode_timed_path(F.col("events"))).alias("again")).collect()
    for r in back:
        assert r.again == r.events


def test_twenty_steps(spark):
    steps = [f"s{i}" for i in range(20)]
    df = spark.createDataFrame([(",".join(steps),), (",".join(steps[:7] + steps[8:]),)], "events string")
    assert [r.d for r in df.select(st.ordered_depth(F.col("events"), steps).alias("d")).collect()] == [20, 7]
